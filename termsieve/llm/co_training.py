"""Document quality classifier based on two-view co-training (Blum and Mitchell, 1998)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    inline,
    lit,
    struct,
    xxhash64,
)

from termsieve.llm.arrays import record
from termsieve.llm.execution import (
    prepare_for_udf,
    checkpoint_and_release_shuffles,
    text_or_empty,
    with_struct_fields,
)
from termsieve.llm.quality_views import VIEWS, build_views, metadata_features
from termsieve.llm.sparse_logistic import (
    LogisticScorer,
    base_log_odds,
    fit_scorer,
    sigmoid,
)

_OTHER_VIEW = dict(zip(VIEWS, reversed(VIEWS)))
_HELD_OUT_SHARE = 0.2

# Minimum log-odds margin over the base rate for a pseudo-label. A view that only predicts the base
# rate adds no information, however imbalanced the classes are.
_MIN_EVIDENCE = 1.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sample limits and input columns for co-training.

    ``max_labelled`` caps the labelled sample. In each of up to ``exchanges`` rounds over the
    remaining documents, each view gives the other at most ``pseudo_labels`` pseudo-labels per
    fault. These follow the labelled class proportions and must meet the ``confidence`` threshold.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 500
    confidence: float = 0.95
    metadata_cols: tuple[str, ...] = ("source", "lang", "n_chars")
    id_col: str = "doc_id"
    text_col: str = "text"


class FaultModel(NamedTuple):
    """Model for one fault: each view's calibrated scorer and number of pseudo-labels received."""

    views: dict[str, LogisticScorer]
    taught: dict[str, int]
    base: float

    def chance(self, features: dict[str, pa.Array]) -> np.ndarray:
        """Return the fault probability, assuming the views are independent given the label."""
        evidence = sum(
            self.views[view].log_odds(features[view]) - self.base for view in VIEWS
        )
        return sigmoid(self.base + evidence)


class QualityModel(NamedTuple):
    """One model for each quality fault that disqualifies a document."""

    faults: dict[str, FaultModel]
    settings: CoTrainingConfig


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Fit a model on ``labels``, which has the id column and one column per fault (true if present).

    Only the labelled sample and the pseudo-labelled documents are collected to the driver for
    fitting. Feature extraction and pseudo-label selection run over the whole table. A fifth of the
    sample is held out to calibrate each view.

    Null labels and labels with no matching document are ignored. Duplicate texts count once and are
    positive for a fault if any of their labels is. A fault with no labels has probability 0.5.
    Ties in pseudo-label confidence are broken by lowest text hash.
    """
    faults = labels.drop(settings.id_col).columns

    @arrow_udf(", ".join(f"{view} binary" for view in VIEWS))
    def extract_views(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return record(**build_views(texts, metadata))

    text = text_or_empty(settings.text_col)
    features = checkpoint_and_release_shuffles(
        prepare_for_udf(documents)
        .select(
            col(settings.id_col).alias("id"),
            xxhash64(text).alias("key"),
            extract_views(
                text, metadata_features(documents, settings.metadata_cols)
            ).alias("views"),
        )
        .select("id", "key", "views.*")
    ).filter("length(content) > 0")

    examples = _TrainingExamples(features)
    examples.add(_sample_labelled(features, labels, faults, settings))
    models = {fault: examples.fit(fault) for fault in faults}
    for _ in range(settings.exchanges):
        if not examples.add(_select_pseudo_labels(examples.others(), models, settings)):
            break
        models = {fault: examples.fit(fault, models[fault]) for fault in faults}
    return QualityModel(models, settings)


def score_documents(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``p_<fault>`` probability per fault and ``kept``, true if none exceeds ``threshold``.

    Texts that are null or have no words are scored but never kept. Null metadata is treated as a
    regular value. All rows are preserved, including duplicates, and existing columns with the
    output names are overwritten. Texts are never truncated, ``threshold`` is inclusive, and empty
    input yields empty output.
    """

    @arrow_udf(
        "".join(f"`p_{fault}` double, " for fault in model.faults) + "kept boolean"
    )
    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        features = build_views(texts, metadata)
        probs = {
            f"p_{fault}": fault_model.chance(features)
            for fault, fault_model in model.faults.items()
        }
        has_words = pc.binary_length(features["content"]).to_numpy() > 0
        keep_mask = np.logical_and.reduce(
            [has_words, *(p <= threshold for p in probs.values())]
        )
        return record(**probs, kept=keep_mask)

    text = text_or_empty(model.settings.text_col)
    metadata = metadata_features(documents, model.settings.metadata_cols)
    return with_struct_fields(prepare_for_udf(documents), score_batch(text, metadata))


def _sample_labelled(
    features: DataFrame,
    labels: DataFrame,
    faults: list[str],
    settings: CoTrainingConfig,
) -> DataFrame:
    """Return ``key``, ``fault`` and ``label`` for the labelled texts with the lowest hashes."""
    label_cols = [f"fault_{index}" for index in range(len(faults))]
    bool_labels = labels.select(
        settings.id_col, *[col(fault).cast("boolean") for fault in faults]
    )
    label_structs = [
        struct(lit(fault).alias("fault"), F.max(label_col).alias("label"))
        for fault, label_col in zip(faults, label_cols)
    ]
    return (
        features.join(
            bool_labels.toDF("id", *label_cols)
            .dropna("all", subset=label_cols)
            .distinct(),
            "id",
        )
        .groupBy("key")
        .agg(array(*label_structs).alias("labels"))
        .orderBy("key")
        .limit(settings.max_labelled)
        .select("key", inline("labels"), lit("").alias("teacher"))
        .dropna()
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, models: dict[str, FaultModel], settings: CoTrainingConfig
) -> DataFrame:
    """Select the most confident positive and negative predictions per fault and ``teacher`` view."""
    min_log_odds = np.log(settings.confidence / (1 - settings.confidence))

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fault, model in models.items():
                for view, scorer in model.views.items():
                    log_odds = scorer.log_odds(batch[view])
                    is_informative = (
                        np.sign(log_odds) * (log_odds - model.base) >= _MIN_EVIDENCE
                    )
                    columns = {
                        "key": batch["key"],
                        "fault": pa.repeat(fault, len(log_odds)),
                        "label": log_odds > 0,
                        "teacher": pa.repeat(view, len(log_odds)),
                        "odds": np.abs(log_odds),
                    }
                    yield pa.record_batch(columns).filter(
                        is_informative & (np.abs(log_odds) >= min_log_odds)
                    )

    schema = "key bigint, fault string, label boolean, teacher string, odds double"
    candidates = checkpoint_and_release_shuffles(
        unlabelled.mapInArrow(generate_candidates, schema)
        .groupBy("key", "fault", "label", "teacher")
        .agg(F.max("odds").alias("odds"))
    )
    selected_dfs = []
    for fault, model in models.items():
        positive_quota = max(round(settings.pseudo_labels * sigmoid(model.base)), 1)
        for view, label in product(VIEWS, (True, False)):
            in_group = (
                (col("fault") == fault)
                & (col("teacher") == view)
                & (col("label") == label)
            )
            quota = (
                positive_quota
                if label
                else max(settings.pseudo_labels - positive_quota, 1)
            )
            selected_dfs.append(
                candidates.filter(in_group).orderBy(desc("odds"), "key").limit(quota)
            )
    return reduce(DataFrame.union, selected_dfs).drop("odds")


class _TrainingExamples:
    """Driver-side labelled and pseudo-labelled examples with features, bounded by the settings."""

    def __init__(self, features: DataFrame):
        self._features = features
        self._labels: list[pa.Table] = []
        self._views: list[pa.Table] = []

    def add(self, labels_df: DataFrame) -> int:
        """Collect rows of ``key``, ``fault``, ``label`` and ``teacher``; return the row count."""
        labels = labels_df.toArrow()
        matched_features = self._features.join(self._keys(labels), "key", "left_semi")
        views = matched_features.groupBy("key").agg(
            *[F.min(view).alias(view) for view in VIEWS]
        )
        self._labels.append(
            labels.sort_by([(name, "ascending") for name in labels.column_names])
        )
        self._views.append(views.toArrow().combine_chunks())
        return len(labels)

    def others(self) -> DataFrame:
        """Return the features of all texts not yet added as examples."""
        return self._features.join(self._keys(*self._views), "key", "left_anti")

    def fit(self, fault: str, previous_model: FaultModel | None = None) -> FaultModel:
        """Fit each view on the labels and the other view's pseudo-labels; reuse it if none are new."""
        is_ground_truth = (pc.field("fault") == fault) & (pc.field("teacher") == "")
        is_held_out = pc.less(
            pc.bit_wise_and(pc.field("key"), 0xFFFF), _HELD_OUT_SHARE * 0xFFFF
        )
        scorers, pseudo_label_counts = {}, {}
        for view in VIEWS:
            is_pseudo_label = (pc.field("fault") == fault) & (
                pc.field("teacher") == _OTHER_VIEW[view]
            )
            pseudo_label_counts[view] = sum(
                len(labels.filter(is_pseudo_label)) for labels in self._labels
            )
            if (
                previous_model
                and previous_model.taught[view] == pseudo_label_counts[view]
            ):
                scorers[view] = previous_model.views[view]
                continue
            scorer = fit_scorer(
                *self._rows(is_pseudo_label | (is_ground_truth & ~is_held_out), view)
            )
            scorers[view] = scorer.calibrated(
                *self._rows(is_ground_truth & is_held_out, view)
            )
            pa.default_memory_pool().release_unused()
        return FaultModel(
            scorers,
            pseudo_label_counts,
            base_log_odds(self._rows(is_ground_truth, "metadata")[1]),
        )

    def _rows(self, predicate: pc.Expression, view: str) -> tuple[pa.Array, np.ndarray]:
        feature_chunks, labels = [], []
        for label_table, view_table in zip(self._labels, self._views):
            selected = label_table.filter(predicate)
            feature_chunks += (
                view_table[view]
                .take(pc.index_in(selected["key"], view_table["key"]))
                .chunks
            )
            labels += selected["label"].to_pylist()
        return pa.chunked_array(feature_chunks, pa.binary()).combine_chunks(), np.array(
            labels, bool
        )

    def _keys(self, *tables: pa.Table) -> DataFrame:
        keys = np.unique(np.concatenate([table["key"].to_numpy() for table in tables]))
        return broadcast(
            self._features.sparkSession.createDataFrame(pa.table({"key": keys}))
        )
