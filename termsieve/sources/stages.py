"""Persist intermediate results with completion markers to detect interrupted writes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from termsieve.sources.files import (
    join_path,
    list_names,
    read_text_file,
    write_text_file,
)

REPORT_FILE = "report.txt"

_COMPLETION_MARKER = "_FINISHED"
_RUN_METADATA_FILE = "_RUN"

# File and directory name prefixes that identify job output.
_OUTPUT_PREFIXES = ("part-", "run_id=", "_", ".", REPORT_FILE)


class UnfinishedStageError(RuntimeError):
    """Raised when a stage's output is missing or was only partially written."""


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites all output at ``path``; raise if unrelated files exist."""
    unexpected_files = [
        name
        for name in list_names(df.sparkSession, path)
        if not name.startswith(_OUTPUT_PREFIXES)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds {unexpected_files[0]}, which is not the output of a job."
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def materialize(df: DataFrame, path: str, run_id: str = "") -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output, and read it back.

    The completion marker is written last, so an interrupted write has no valid marker.
    """
    spark = df.sparkSession
    if is_finished(spark, path):
        write_text_file(spark, join_path(path, _COMPLETION_MARKER), "")
    get_overwrite_writer(df, path).parquet(path)
    metadata = {"run": run_id, "schema": df.schema.jsonValue()}
    write_text_file(spark, join_path(path, _COMPLETION_MARKER), json.dumps(metadata))
    return spark.read.schema(df.schema).parquet(path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`materialize` completed at ``path``."""
    return bool(_read_json(spark, join_path(path, _COMPLETION_MARKER)))


def load_stage(spark: SparkSession, path: str, *additional_paths: str) -> DataFrame:
    """Read one or more completed stage outputs with the same schema."""
    paths = (path, *additional_paths)
    markers = [
        _read_json(spark, join_path(stage_path, _COMPLETION_MARKER))
        for stage_path in paths
    ]
    if not all(markers):
        raise UnfinishedStageError(
            f"{paths[markers.index({})]} holds no finished save."
        )
    return spark.read.schema(StructType.fromJson(markers[0]["schema"])).parquet(*paths)


class StagedRun:
    """A resumable pipeline run whose stage outputs are saved in one directory.

    Each new run generates a unique ID and tags its stages with it. Resuming reuses only stages
    with the current ID, so stale output from an older run is never mixed in. A new run is started
    if the ``settings`` have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_dir: str,
        settings: Mapping[str, object],
        resume: bool,
    ) -> None:
        self._spark = spark
        self._folder = run_dir
        metadata = (
            _read_json(spark, join_path(run_dir, _RUN_METADATA_FILE)) if resume else {}
        )
        if metadata.get("settings") != json.loads(json.dumps(settings)):
            metadata = {"run": uuid.uuid4().hex, "settings": settings}
            write_text_file(
                spark, join_path(run_dir, _RUN_METADATA_FILE), json.dumps(metadata)
            )
        self._name = metadata["run"]

    def has(self, stage: str) -> bool:
        """Return whether this run has completed ``stage``."""
        marker_path = join_path(join_path(self._folder, stage), _COMPLETION_MARKER)
        return _read_json(self._spark, marker_path).get("run") == self._name

    def save(self, stage: str, df: DataFrame) -> None:
        """Save ``stage``, overwriting any output from a previous run."""
        materialize(df, join_path(self._folder, stage), self._name)

    def load(self, stage: str) -> DataFrame:
        """Load the saved output of ``stage``."""
        return load_stage(self._spark, join_path(self._folder, stage))


def _read_json(spark: SparkSession, path: str) -> dict:
    try:
        return json.loads(read_text_file(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}
