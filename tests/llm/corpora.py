"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne tu ra si po dé vü ze ba fi go hu ja".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key Match fields node path size host label rank count region runs views vector block "
    "a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "\n\nline\r\nline\r\n\nline\n",
    "no\u00a0break\u2003space \x1c\x85 \u3000 end  ",
    "naïve 漢字 🙂🙂 İ\u212a e\u0301 \x00 it's they'LL 12.5%",
    "<|endoftext|> #*$%&|<> a<|endoftext|>b",
]


def words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random words of one to four syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n: int) -> str:
    """Generate one line of ``n`` random words."""
    return " ".join(words(rng, n))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, defaulting to sequential IDs from 0 and a single source."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(sources or ["site"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' columns, each set to ``"mine"``."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], lit("mine"))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that column names are unique and the ``CONFLICTING_COLUMNS`` are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).collect()
    assert {value for row in rows for value in row} == {"mine"}


def stored(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
