"""Exact substring deduplication of a corpus (based on Lee et al., 2022)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    substring,
    when,
    xxhash64,
)

from termsieve.llm.arrays import (
    to_list_array,
    numbers,
    lengths_to_offsets,
    pack,
    record,
    run_offsets,
)
from termsieve.llm.execution import (
    digest,
    prepare_for_udf,
    map_groups,
    checkpoint_and_release_shuffles,
    with_lookup,
)
from termsieve.llm.minimizers import explode_runs, minimizer_runs
from termsieve.llm.prefix_doubling import (
    BUCKET_POSITIONS,
    SEED_BYTES,
    find_repeat_starts,
)
from termsieve.llm.words import hash_strings, split_words
from termsieve.runtime import join_totals, partition_by

MIN_BYTES = 400
REGION_STARTS = 1 << 14

_POSITIONS_PER_PARTITION = 1 << 40
_SPANS = "array<struct<start:bigint,end:bigint>>"


class _Alphabet(NamedTuple):
    """A fixed-width encoding: ``spell`` converts text to binary at ``width`` bytes per symbol."""

    spell: Callable[[Column], Column]
    width: int


_BYTES = _Alphabet(lambda text: text.cast("binary"), 1)
_WORDS = _Alphabet(lambda text: arrow_udf(_hash_words, "binary")(text), 8)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    text_col: str = "text",
    seed_bytes: int = SEED_BYTES,
    region_starts: int = REGION_STARTS,
    bucket_positions: int = BUCKET_POSITIONS,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are read as UTF-8. A substring never crosses documents, but its duplicate may be in the
    same document and overlap it. Duplicates are detected on the original input, and all occurrences
    are removed. Adds these columns:

    - ``removed``: the maximal removed spans, as ``start`` and ``end`` byte offsets;
    - ``kept_bytes``: exactly the remaining bytes;
    - ``clean_text``: the remaining bytes as text, without characters split by a span boundary.

    Byte matching misses passages that consist of many short words or have been rewrapped. Setting
    ``min_words`` also adds ``repeated_words``: the maximal spans, as ``start`` and ``end`` word
    offsets, covered by duplicated sequences of that many words. These are reported, not removed.
    Words are split on ASCII whitespace and compared by their 64-bit hashes.

    A window whose minimizer occurs only once is unique and is pruned before ranking. The suffixes
    of all other windows are ranked by prefix doubling, which alone determines the duplicates.
    ``seed_bytes``, ``region_starts`` and ``bucket_positions`` only control how that work is
    partitioned; the result is exact for any of their values.

    Every row is returned, and ids are ignored. Null text is treated as empty. Duplicate rows count
    as separate occurrences, so their whole text is removed if it is long enough. Input columns with
    the same names as the added ones are overwritten. Texts are never truncated, and empty input
    gives empty output. Invalid UTF-8 bytes are compared like any others.
    """
    if (
        min(min_bytes, seed_bytes, region_starts, 1 if min_words is None else min_words)
        < 1
    ):
        raise ValueError("All lengths must be at least 1.")
    text = coalesce(col(text_col).cast("string"), lit(""))
    texts = prepare_for_udf(documents).select(text.alias("text"))

    def find_spans(alphabet: _Alphabet, window: int, seed_length: int) -> DataFrame:
        width = alphabet.width
        candidates = _find_candidate_spans(texts, alphabet, window)
        regions = _build_regions(texts, alphabet, candidates, window, region_starts)
        starts = find_repeat_starts(
            regions, window, seed_length * width, bucket_positions, width
        )
        # The stride never exceeds the window size, so a run's repeats cover one contiguous span.
        windows = starts.join(
            regions.select("region", "key", "start"), "region"
        ).selectExpr(
            "key",
            "start + position - region AS first",
            "(repeats - 1) * stride + length AS count",
        )
        return _covered_spans(windows, window)

    spans = find_spans(_BYTES, min_bytes, seed_bytes).toDF("key", "removed")
    if min_words is not None:
        passages = find_spans(_WORDS, min_words, (min_words + 1) // 2).toDF(
            "key", "repeated_words"
        )
        spans = checkpoint_and_release_shuffles(spans.join(passages, "key", "full"))
    remove_udf = arrow_udf(_remove_spans, "content binary, text string")

    def build_columns(match: Column) -> dict[str, Column]:
        cleaned = remove_udf(
            when(match["removed"].isNotNull(), text.cast("binary")), match["removed"]
        )
        return {
            **{
                name: coalesce(match[name], array().cast(_SPANS))
                for name in spans.columns[1:]
            },
            "kept_bytes": coalesce(cleaned["content"], text.cast("binary")),
            "clean_text": coalesce(cleaned["text"], text),
        }

    return with_lookup(documents, digest(text), spans, build_columns)


def _hash_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    return pack(hash_strings(words.vocabulary)[words.codes], words.offsets)


def _find_candidate_spans(
    texts: DataFrame, alphabet: _Alphabet, window: int
) -> DataFrame:
    """Return spans covering all repeated windows, by text hash. May include false positives."""
    runs = minimizer_runs(
        alphabet.spell(col("text")), window, (window + 1) // 2, alphabet.width
    )
    labelled = checkpoint_and_release_shuffles(
        texts.select(xxhash64("text").alias("key"), runs.alias("runs"))
    )
    labelled = labelled.select("key", explode_runs("runs"))
    repeated = (
        labelled.groupBy("label").agg(F.sum("repeats").alias("runs")).filter("runs > 1")
    )
    candidate_runs = join_totals(labelled, repeated, ["label"], "left_semi")
    windows = candidate_runs.selectExpr("key", "first", "count * repeats AS count")
    return _covered_spans(windows.distinct(), window)


def _covered_spans(windows: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent runs of windows into maximal ``spans`` per text ``key``."""

    def merge_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        first, count = (
            column.astype(np.int64) for column in numbers(batch, "first", "count")
        )
        text_idx = batch["key"].dictionary_encode().indices.to_numpy().astype(np.int64)
        max_end = np.maximum.accumulate(text_idx << 32 | first + count + window - 1)
        start_rows = np.flatnonzero(
            np.append(True, (text_idx << 32 | first)[1:] > max_end[:-1])
        )
        ends = max_end[np.append(start_rows[1:], len(text_idx)) - 1] & 0xFFFFFFFF
        offsets = run_offsets(text_idx[start_rows])
        spans = to_list_array(record(start=first[start_rows], end=ends), offsets)
        yield pa.record_batch(
            {"key": batch["key"].take(start_rows[offsets[:-1]]), "spans": spans}
        )

    schema = f"key {windows.schema['key'].dataType.simpleString()}, spans {_SPANS}"
    return checkpoint_and_release_shuffles(
        map_groups(windows, "key", ["first"], merge_spans, schema)
    )


def _build_regions(
    texts: DataFrame,
    alphabet: _Alphabet,
    candidates: DataFrame,
    window: int,
    region_starts: int,
) -> DataFrame:
    """Split each distinct text's candidate spans into bounded regions with unique positions.

    Regions of a long span overlap by ``window - 1`` symbols, so each window is in exactly one.
    """

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = TaskContext.get().partitionId() * _POSITIONS_PER_PARTITION
        for batch in batches:
            positions = offset + lengths_to_offsets(
                pc.binary_length(batch["content"]).to_numpy() + 1
            )
            offset = positions[-1]
            yield batch.append_column("region", pa.array(positions[:-1]))

    starts = expr(f"sequence(span.start, span.end - {window}, {region_starts})")
    length = least(col("span.end") - col("start"), lit(region_starts + window - 1))
    content = substring(
        "text", col("start") * alphabet.width + 1, length * alphabet.width
    )
    regions = (
        texts.join(candidates, xxhash64("text") == col("key"))
        .withColumns({"key": digest(col("text")), "text": alphabet.spell(col("text"))})
        .select("key", "text", explode("spans").alias("span"))
        .withColumn("start", explode(starts))
        .groupBy("key", "start", content.alias("content"))
        .agg(least(F.count("*"), lit(2)).alias("weight"))
    )
    schema = "key binary, start bigint, content binary, weight bigint, region bigint"
    return checkpoint_and_release_shuffles(
        partition_by(regions, "key", "start").mapInArrow(assign_positions, schema)
    )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for content, removed in zip(contents.to_pylist(), spans.to_pylist()):
        if content is None:
            rows.append((None, None))
            continue
        bounds = [
            0,
            *(bound for span in removed for bound in span.values()),
            len(content),
        ]
        parts = [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        rows.append(
            (b"".join(parts), "".join(part.decode(errors="ignore") for part in parts))
        )
    return pa.array(rows, pa.struct({"content": pa.binary(), "text": pa.string()}))
