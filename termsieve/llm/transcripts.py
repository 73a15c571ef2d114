"""Parse raw chat transcripts into turns with a hidden Markov model and render them as ChatML.

A line's hidden state encodes the speaker and whether the line starts a turn (``2 * role``) or
continues one (``2 * role + 1``). The observations are the features from ``transcript_lines``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    format_string,
    make_valid_utf8,
    regexp_replace,
    struct,
    transform,
    when,
)

from termsieve.llm.arrays import lengths_to_offsets, owners, run_offsets
from termsieve.llm.execution import prepare_for_udf, text_or_empty, with_struct_fields
from termsieve.llm.transcript_lines import (
    FEATURE_SIZES,
    NUM_GAP_BUCKETS,
    ROLES,
    extract_line_features,
)

_NUM_STATES = 2 * len(ROLES)
_FEATURE_OFFSETS = lengths_to_offsets(FEATURE_SIZES)

# The count matrix has one row per state plus one for the start state. Its columns hold transition
# counts (one per next state), followed by emission counts (one per value of each feature).
_COUNTS_SHAPE = (_NUM_STATES + 1, _NUM_STATES + _FEATURE_OFFSETS[-1])

# Prior pseudocounts for plausible and implausible events.
_POSSIBLE, _UNHEARD_OF = 0.05, 1e-9

# Fraction of lines whose length and format are assumed to be independent of the speaker.
_OUTLIER_LINE_RATE = 0.02

_TURNS_SCHEMA = "array<struct<role:string,text:string>>"
_TURN_ARROW_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})


class SpeakerModel(NamedTuple):
    """Initial, transition and emission log-probabilities of the hidden Markov model."""

    first: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def likeliest_states(self, features: np.ndarray) -> list[int]:
        """Return the Viterbi path. Requires at least one line; ties go to the earlier role."""
        emission_scores = sum(
            self.emissions.T[column] for column in (features + _FEATURE_OFFSETS[:-1]).T
        )
        scores = self.first + emission_scores[0]
        backpointers = np.zeros(emission_scores.shape, np.int8)
        for i in range(1, len(emission_scores)):
            candidates = scores[:, None] + self.moves
            scores, backpointers[i] = candidates.max(axis=0) + emission_scores[
                i
            ], candidates.argmax(axis=0)
        path = [int(scores.argmax())]
        for prev_states in backpointers[:0:-1].tolist():
            path.append(prev_states[path[-1]])
        return path[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return each turn's role and text, stripped of its marker and surrounding whitespace."""
        lines, line_numbers, marker_ends, features = extract_line_features(transcript)
        states = self.likeliest_states(features) if line_numbers else []
        starts = [i for i, state in enumerate(states) if state % 2 == 0]
        ends = [line_numbers[i] for i in starts[1:]] + [len(lines)]
        return [
            (
                ROLES[states[i] // 2],
                "\n".join(lines[line_numbers[i] : end])[marker_ends[i] :].strip(),
            )
            for i, end in zip(starts, ends)
        ]


def fit_speaker_model(
    annotated_df: DataFrame, segments_col: str = "segments"
) -> SpeakerModel:
    """Fit the model from transition and emission counts over all annotated transcripts.

    ``segments_col`` holds a transcript's turns as structs of ``role`` and ``raw``. ``raw`` is the
    turn's original text including its marker, so joining the values with newlines reproduces the
    transcript. Null arrays, null segments and roles outside ``ROLES`` are not counted. With no
    training data, only role keywords start a turn.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTS_SHAPE, np.int64)
        for segments in (
            row for batch in batches for row in batch[0].to_pylist() if row
        ):
            _update_counts([segment for segment in segments if segment], counts)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    def sanitize_utf8(segment: Column) -> Column:
        fields = [
            make_valid_utf8(segment[name]).alias(name) for name in ("role", "raw")
        ]
        return when(segment.isNotNull(), struct(*fields))

    segments_df = prepare_for_udf(annotated_df).select(
        transform(segments_col, sanitize_utf8).alias("segments")
    )
    partial_counts = segments_df.mapInArrow(count_partition, "cell bigint, n bigint")
    counts = np.zeros(_COUNTS_SHAPE)
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        counts.flat[cell] = n
    counts += _prior_counts(is_seen=counts.any(axis=1))

    state, next_state = np.indices((_NUM_STATES + 1, _NUM_STATES))
    is_valid_transition = (next_state % 2 == 0) | (next_state // 2 == state // 2)
    transitions = _log_probabilities(counts[:, :_NUM_STATES] * is_valid_transition)
    feature_counts = np.split(
        counts[:_NUM_STATES, _NUM_STATES:], _FEATURE_OFFSETS[1:-1], axis=1
    )
    smoothed = [
        x + _OUTLIER_LINE_RATE * x.mean(axis=1, keepdims=True)
        for x in feature_counts[1:]
    ]
    return SpeakerModel(
        transitions[-1],
        transitions[:-1],
        np.hstack([*map(_log_probabilities, feature_counts[:1] + smoothed)]),
    )


def parse_transcripts(
    transcripts: DataFrame, model: SpeakerModel, transcript_col: str = "transcript"
) -> DataFrame:
    """Add ``turns`` (each turn's ``role`` and ``text``) and ``chat`` (the turns as ChatML).

    Every non-blank line is assigned to a turn, so no text is lost. A null, empty or blank
    transcript yields no turns and an empty ``chat``. All rows are preserved, including duplicates,
    and existing columns with the output names are overwritten. Transcripts are never truncated,
    empty input gives empty output, and ties go to the earlier role in ``ROLES``. Does not shuffle.
    """

    @arrow_udf(_TURNS_SCHEMA)
    def parse_turns(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.turns(text) for text in texts.to_pylist()],
            pa.list_(_TURN_ARROW_TYPE),
        )

    turns = struct(parse_turns(text_or_empty(transcript_col)).alias("turns"))
    return with_struct_fields(prepare_for_udf(transcripts), turns).withColumn(
        "chat", render_chat("turns")
    )


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping embedded tags with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<(?=\|im_(?:start|end)\|>)", "< ")
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return array_join(transform(turns, render_turn), "")


def _prior_counts(is_seen: np.ndarray) -> np.ndarray:
    """Build prior pseudocounts under which a role keyword starts a turn for that role.

    For roles absent from the training data, nothing else starts a turn.
    """
    prior = np.full(_COUNTS_SHAPE, _POSSIBLE)
    marker_prior = prior[:, _NUM_STATES : _NUM_STATES + FEATURE_SIZES[0]]
    marker_prior[:, : NUM_GAP_BUCKETS * len(ROLES)] = _UNHEARD_OF
    for role in range(len(ROLES)):
        if not is_seen[2 * role]:
            marker_prior[2 * role] = _UNHEARD_OF
        marker_prior[
            2 * role, NUM_GAP_BUCKETS * role : NUM_GAP_BUCKETS * (role + 1)
        ] = 1
    return prior


def _update_counts(segments: list[dict], counts: np.ndarray) -> None:
    raw_texts = [segment["raw"] or "" for segment in segments]
    observations = extract_line_features("\n".join(raw_texts))
    segment_ids = owners([text.count("\n") + 1 for text in raw_texts])[
        observations.numbers
    ]
    role_ids = [
        ROLES.index(segment["role"]) if segment["role"] in ROLES else -1
        for segment in segments
    ]
    states = 2 * np.array(role_ids, np.int64)[segment_ids] + 1
    states[run_offsets(segment_ids)[:-1]] -= 1
    prev_states = np.append(_NUM_STATES, states)[:-1]
    is_known = states >= 0
    is_known_transition = is_known & (prev_states >= 0)
    np.add.at(
        counts, (prev_states[is_known_transition], states[is_known_transition]), 1
    )
    emission_columns = (
        _NUM_STATES + _FEATURE_OFFSETS[:-1] + observations.features[is_known]
    )
    np.add.at(counts, (states[is_known, None], emission_columns), 1)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=1, keepdims=True)
    return np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)
