"""Logistic regression on sparse binary features, for a bounded sample of documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.arrays import lengths_to_offsets, unpack

# Candidates are the top features by chi-squared that are significant at p < 0.001.
_MAX_CANDIDATE_FEATURES = 4096
_CHI2_CRITICAL_VALUE = 10.83

# Minimum precision and maximum p-value for a marker, a feature that strongly predicts a positive.
_MARKER_PRECISION, _MARKER_CHANCE = 0.75, 1e-3
_MARKER_COUNTS = np.array([1, 2])

_LASSO, _RIDGE = 0.3, 0.03
_SWEEPS, _FULL_SWEEP_EVERY = 24, 6


class LogisticScorer(NamedTuple):
    """A model whose log-odds are ``bias`` plus the weights of a document's features.

    The two ``pooled`` weights are added for at least one and at least two markers, respectively.
    """

    features: np.ndarray
    is_marker: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    bias: float

    def log_odds(self, rows: pa.Array) -> np.ndarray:
        """Score a column of feature sets."""
        row_idx, feature_idx = _match_features(rows, self.features)
        marker_counts = np.bincount(row_idx, self.is_marker[feature_idx], len(rows))
        pooled = (marker_counts[:, None] >= _MARKER_COUNTS) @ self.pooled
        return (
            self.bias
            + pooled
            + np.bincount(row_idx, self.weights[feature_idx], len(rows))
        )

    def calibrated(self, rows: pa.Array, labels: np.ndarray) -> LogisticScorer:
        """Apply Platt scaling on held-out rows, with a prior that stabilizes small samples."""
        inputs = np.stack([self.log_odds(rows), np.ones(len(rows))], axis=1)
        prior_mean = np.array([1.0, 0.0])
        params = prior_mean.copy()
        for _ in range(40):
            probs = sigmoid(inputs @ params)
            gradient = inputs.T @ (probs - labels) + params - prior_mean
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            params -= step / max(1, 4 * np.abs(step).max())
        scale, shift = params
        weights = scale * self.weights
        pooled = scale * self.pooled
        return self._replace(
            weights=weights, pooled=pooled, bias=scale * self.bias + shift
        )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def base_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_scorer(rows: pa.Array, labels: np.ndarray) -> LogisticScorer:
    """Fit a weight for each selected feature, plus pooled weights shared by all markers.

    Insults tend to co-occur, so a plain fit splits the weight between them and underestimates each
    on its own. Pooling also lets rare markers benefit from the evidence for common ones.
    """
    features, postings = _select_features(rows, labels)
    is_marker, marker_counts = _find_markers(postings, labels)
    pooled_postings = [
        np.flatnonzero(marker_counts >= count) for count in _MARKER_COUNTS
    ]
    coefficients, bias = _fit_elastic_net([*pooled_postings, *postings], labels)
    pooled, weights = np.split(coefficients, [len(pooled_postings)])
    active = is_marker | (weights != 0)
    return LogisticScorer(
        features[active], is_marker[active], weights[active], pooled, bias
    )


def _find_markers(
    postings: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the high-precision features (markers) and the marker count per row.

    Each feature is tested excluding the rows of the stronger marker it co-occurs with most. This
    stops harmless words in a heavily duplicated text from becoming markers along with its insults.
    """
    is_marker = np.zeros(len(postings), bool)
    candidates = np.flatnonzero(
        [labels[rows].mean() >= _MARKER_PRECISION for rows in postings]
    )
    incidence = np.zeros((len(candidates), len(labels)), bool)
    base_rate = sigmoid(base_log_odds(labels))
    n_markers = 0
    for feature_idx in candidates:
        rows = postings[feature_idx]
        overlap = incidence[: n_markers + 1, rows]
        if _is_significantly_positive(
            labels[rows[~overlap[overlap.sum(axis=1).argmax()]]], base_rate
        ):
            is_marker[feature_idx] = incidence[n_markers, rows] = True
            n_markers += 1
    return is_marker, incidence[:n_markers].sum(axis=0)


def _is_significantly_positive(labels: np.ndarray, base_rate: float) -> bool:
    """Check that the positive rate meets the marker precision and is well above ``base_rate``.

    Significance is tested with a Chernoff bound.
    """
    counts = np.array([labels.sum(), (~labels).sum()])
    if counts[0] <= base_rate * len(labels) or counts[0] < _MARKER_PRECISION * len(
        labels
    ):
        return False
    expected = len(labels) * np.array([base_rate, 1 - base_rate])
    return counts @ np.log(np.maximum(counts, 1) / expected) >= -np.log(_MARKER_CHANCE)


def _fit_elastic_net(
    postings: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by cyclic coordinate descent, given each feature's row indices."""
    columns = [*postings, np.arange(len(labels))]
    penalties = [_LASSO] * len(postings) + [0]
    weights = np.append(np.zeros(len(postings)), base_log_odds(labels))
    scores = np.full(len(labels), weights[-1])
    positives = [labels[column].sum() for column in columns]
    for sweep in range(_SWEEPS if any(map(len, postings)) else 0):
        for j in np.flatnonzero((weights != 0) | (sweep % _FULL_SWEEP_EVERY == 0)):
            probs = sigmoid(scores[columns[j]])
            old_weight = weights[j]
            hessian = probs @ (1 - probs)
            rho = hessian * old_weight + positives[j] - probs.sum()
            new_weight = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0) / (hessian + _RIDGE)
            )
            weights[j] = min(max(new_weight, old_weight - 1), old_weight + 1)
            scores[columns[j]] += weights[j] - old_weight
    return weights[:-1], weights[-1]


def _select_features(
    rows: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the candidate features by descending chi-squared, and their postings (row indices)."""
    n, n_pos = len(labels), float(labels.sum())
    features, doc_freqs = np.unique(unpack(rows, np.int32)[0], return_counts=True)
    features = features[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    pos_features = np.sort(unpack(rows.filter(labels), np.int32)[0])
    pos_freqs = pos_features.searchsorted(
        features, "right"
    ) - pos_features.searchsorted(features)
    denominator = doc_freqs * (n - doc_freqs) * n_pos * (n - n_pos)
    chi_squared = (
        n * (pos_freqs * n - doc_freqs * n_pos) ** 2 / np.maximum(denominator, 1)
    )
    top_indices = np.argsort(-chi_squared, kind="stable")[:_MAX_CANDIDATE_FEATURES]
    selected = top_indices[chi_squared[top_indices] > _CHI2_CRITICAL_VALUE]
    row_idx, feature_idx = _match_features(rows, features[selected])
    postings = row_idx[np.argsort(feature_idx, kind="stable")]
    return (
        features[selected],
        np.split(postings, lengths_to_offsets(doc_freqs[selected])[1:])[:-1],
    )


def _match_features(
    rows: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of every occurrence of ``features`` in ``rows``."""
    values, offsets = unpack(rows, np.int32)
    matches = pc.index_in(values, pa.array(features))
    positions = pc.indices_nonzero(matches.is_valid()).to_numpy().astype(np.int64)
    return (
        np.searchsorted(offsets, positions, "right") - 1,
        matches.drop_null().to_numpy(),
    )
