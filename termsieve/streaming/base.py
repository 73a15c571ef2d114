"""Base class for streaming jobs, providing checkpointing and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termsieve.sources.files import join_path, list_names
from termsieve.sources.incremental import IncrementalTable


class StreamJob(ABC):
    """Merges a line stream (see ``sources.lines.stream_lines``) into tables under ``output_dir``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Table writes are
    idempotent per batch ID, so every line is applied exactly once. The tables are the only state:
    they can be queried at any time and do not need to fit in executor memory.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._output = output_dir
        self._tables: list[IncrementalTable] = []

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``; if it is unset, process the backlog and stop."""
        checkpoint_dir = join_path(self._output, "progress")
        if not list_names(self._spark, checkpoint_dir) and any(
            table.holds(1) for table in self._tables
        ):
            raise RuntimeError(
                f"Without {checkpoint_dir}, new batches would be taken for applied ones."
            )
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            lines.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, lines: DataFrame) -> DataFrame:
        """Process all currently available files and return the result."""
        self.start(lines).awaitTermination()
        return self.result()

    def prepare(self) -> None:
        """Initialize table version 0 from static input, unless it already exists."""

    @abstractmethod
    def apply(self, lines: DataFrame, version: int) -> None:
        """Merge one micro-batch of lines into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""

    def _table(
        self, name: str, combine: Callable[[DataFrame], DataFrame] | None = None
    ) -> IncrementalTable:
        self._tables.append(
            IncrementalTable(self._spark, join_path(self._output, name), combine)
        )
        return self._tables[-1]
