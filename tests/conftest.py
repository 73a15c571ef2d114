"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from termsieve import TermRule, WordList, build_session
from tests import odd_tables
from tests.examples import SIX_DOCUMENTS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Avoid UTC and UTF-8 to expose any dependence on the platform defaults.
            "spark.sql.session.timeZone": "Pacific/Pago_Pago",
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir() -> str | None:
    """Return the path of the dataset with nulls and duplicate rows, or None if it is missing."""
    return path if os.path.isdir(path := _get_test_data_path("odd")) else None


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rule() -> TermRule:
    return TermRule(WordList(["the"]))


@pytest.fixture
def make_corpus(spark):
    def make(documents=SIX_DOCUMENTS):
        columns = {
            "doc_id": pa.array(range(len(documents)), pa.int64()),
            "category": pa.array([category for category, _ in documents], pa.string()),
            "text": pa.array([text for _, text in documents], pa.string()),
        }
        return spark.createDataFrame(pa.table(columns))

    return make


@pytest.fixture
def wordy(spark):
    """Return 5,000 synthetic ten-word documents (1,000-word vocabulary) in two partitions."""
    word_expr = "translate(string(1000 + pmod(xxhash64(id, n), 1000)), '0123456789', 'abcdefghij')"
    text_expr = f"array_join(transform(sequence(1, 10), n -> {word_expr}), ' ') AS text"
    return spark.range(5000).repartition(2).selectExpr("'any' AS category", text_expr)


@pytest.fixture
def stopword_file(tmp_path) -> str:
    path = tmp_path / "stop.txt"
    path.write_text("the\n")
    return str(path)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
