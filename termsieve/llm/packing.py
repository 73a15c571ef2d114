"""Pack tokenized documents into training sequences using online, bounded-space bin packing."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from termsieve.llm.execution import (
    prepare_for_udf,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from termsieve.llm.token_cache import ID_TYPE, broadcast_file
from termsieve.llm.tokenizing import TextEncoder

CAPACITY = 1024
MAX_OPEN_WINDOWS = 128

# Open windows are merged in groups of this many partitions to bound the size of each merge task.
_MERGED_PARTITIONS = 16
_SEQUENCES_PER_PARTITION = 1 << 36

_NUMERIC_COLUMNS = ("doc_id", "start", "doc_tokens", "length", "sequence_id", "offset")
_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS)
    + ", ids binary, is_open boolean"
)
_ROW_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "is_open": pa.bool_(),
    }
)

_get_free_capacity = attrgetter("free")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, begin: int, end: int) -> Piece:
        """Return the tokens in ``[begin, end)`` as a new piece of the same document."""
        ids = self.ids[begin * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + begin, self.doc_tokens, ids)


@dataclass
class Window:
    """A training sequence with ``free`` tokens of remaining capacity."""

    sequence_id: int
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece. The caller must ensure that it fits."""
        self.pieces.append(piece)
        self.free -= piece.length


class BestFitPacker:
    """Best-fit bin packer with at most ``limit`` open windows (Csirik and Johnson, 2001)."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.open: list[Window] = []
        self._capacity = capacity
        self._limit = limit
        self._ids = count(first_id)

    def place(self, document: Piece) -> Iterator[Window]:
        """Pack a document, splitting it only if it exceeds capacity, and yield closed windows."""
        for begin in range(0, document.length, self._capacity):
            piece = document.part(begin, begin + self._capacity)
            best_fit_idx = bisect_left(self.open, piece.length, key=_get_free_capacity)
            if best_fit_idx < len(self.open):
                window = self.open.pop(best_fit_idx)
            else:
                window = Window(next(self._ids), self._capacity)
            window.add(piece)
            if not window.free:
                yield window
                continue
            if len(self.open) == self._limit:
                yield self.open.pop(0)
            insort(self.open, window, key=_get_free_capacity)


def merge_partial_windows(windows: Iterable[Window], capacity: int) -> list[Window]:
    """Repack the least-filled windows into the others to minimize the number of windows.

    Uses best-fit decreasing. A piece that fits in no window is split to fill the largest gap.
    """
    windows = sorted(windows, key=attrgetter("free", "sequence_id"))
    min_windows = len(windows) - sum(map(_get_free_capacity, windows)) // capacity
    targets = windows[:min_windows]
    pending_pieces = [
        piece for window in windows[min_windows:] for piece in window.pieces
    ]
    for piece in sorted(pending_pieces, key=attrgetter("length"), reverse=True):
        while piece.length:
            window = targets.pop(
                min(
                    bisect_left(targets, piece.length, key=_get_free_capacity),
                    len(targets) - 1,
                )
            )
            head, piece = piece.part(0, window.free), piece.part(
                window.free, piece.length
            )
            window.add(head)
            insort(targets, window, key=_get_free_capacity)
    return targets


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    open_windows: int = MAX_OPEN_WINDOWS,
    separator_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``separator_id`` and pack the tokens into sequences.

    Each partition keeps up to ``open_windows`` sequences of ``capacity`` tokens open. Pieces are
    assigned by best fit. If none fits, a new window is opened, and the fullest is emitted when
    needed to stay within the limit. Only the windows still open at the end are shuffled and merged.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document),
    ``doc_tokens``, ``length``, ``sequence_id`` (unique, not consecutive), ``offset`` (in the
    sequence, contiguous from 0) and ``ids`` (little-endian uint32).

    Every token belongs to exactly one piece. A null or empty text produces only the separator.
    Duplicate rows and rows with a null ID are packed normally, and other columns are ignored.
    Sequence assignment depends on row order, so it is checkpointed. Texts are never truncated,
    best-fit ties go to the least recently updated window, and empty input gives empty output.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError(
            "The capacity and the number of open windows must be at least 1."
        )
    tokenizer_broadcast = broadcast_file(documents.sparkSession, tokenizer_file)
    separator = np.array([separator_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        packer = BestFitPacker(capacity, open_windows, first_id)
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.ids(batch["text"])
            closed_windows = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                closed_windows += packer.place(
                    Piece(
                        doc_id, 0, len(token_ids) + 1, token_ids.tobytes() + separator
                    )
                )
            yield _rows(closed_windows)
        yield _rows(packer.open, is_open=True)

    def merge_open_windows(table: pa.Table) -> pa.Table:
        windows = {}
        for row in table.sort_by("offset").to_pylist():
            window = windows.setdefault(
                row["sequence_id"], Window(row["sequence_id"], capacity)
            )
            window.add(Piece(*(row[name] for name in Piece._fields)))
        return pa.Table.from_batches(
            [_rows(merge_partial_windows(windows.values(), capacity))]
        )

    texts = prepare_for_udf(documents).select(
        col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    packed = checkpoint_and_release_shuffles(texts.mapInArrow(pack_partition, _SCHEMA))
    merge_key = expr(f"sequence_id div {_SEQUENCES_PER_PARTITION * _MERGED_PARTITIONS}")
    merge_groups = (
        packed.filter("is_open").withColumn("team", merge_key).groupBy("team")
    )
    return (
        packed.filter("NOT is_open")
        .union(merge_groups.applyInArrow(merge_open_windows, _SCHEMA))
        .drop("is_open")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``offsets`` and padded ``ids``.

    ``offsets`` holds the start of each piece, for building attention masks. A sequence is padded
    to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    concatenated_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    padded_ids = rpad(
        concatenated_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .withColumns({"offsets": col("parts.offset"), "ids": padded_ids})
        .drop("parts")
    )


def _rows(windows: Iterable[Window], is_open: bool = False) -> pa.RecordBatch:
    rows = []
    for window in windows:
        offset = 0
        for piece in window.pieces:
            rows.append(
                (
                    *piece[:3],
                    piece.length,
                    window.sequence_id,
                    offset,
                    piece.ids,
                    is_open,
                )
            )
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, _ROW_ARROW_TYPE))
