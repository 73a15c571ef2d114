"""End-to-end pipeline tests on the sample dataset, with synthetic cases injected."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from termsieve.llm import queries
from termsieve.llm.pseudonyms import rewrite_pii
from termsieve.llm.token_cache import ID_TYPE, tokenizer_file
from tests.llm import corpora

PSEUDONYMIZATION_KEY = "a made-up key"


@pytest.fixture(autouse=True)
def secret(settings):
    settings({queries.KEY_SETTING: PSEUDONYMIZATION_KEY})


def unpack_documents(pieces):
    """Decode packed pieces into a mapping of document ID to text."""
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    tokens_by_doc = {}
    for row in pieces.orderBy("start").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, ID_TYPE).tolist()
        )
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }


def test_each_stage_affects_only_its_target_documents(spark, medium_dir, tmp_path):
    rng = random.Random(19)
    source_df = queries.load(spark, medium_dir, "documents")
    clean_labels = queries.fault_labels(spark, medium_dir).filter(
        "NOT low_quality AND NOT toxic"
    )
    clean_df = source_df.filter("lang = 'en' AND NOT text RLIKE '[0-9=]|AKIA'").join(
        clean_labels, "doc_id"
    )
    word_pool = [
        word for row in sorted(clean_df.collect()) for word in row.text.split()
    ]

    def sample_text(n):
        return " ".join(rng.choices(word_pool, k=n))

    original = sample_text(300)
    passage = sample_text(51)
    head = sample_text(200)
    tail = sample_text(200)
    injected = {
        5000: original,
        5001: original,
        5002: f"{original} {sample_text(5)}",
        5003: f"{head}\n{passage}",
        5004: f"{passage}\n{tail}",
        5005: f"{sample_text(200)} jo.doe@mail.example.com 4111111111111111 {sample_text(50)}",
        5006: f"{sample_text(80)} idiot {sample_text(40)} stupid {sample_text(40)} moron {sample_text(40)} scum",
        5007: sample_text(200).replace(" ", "### "),
        5008: None,
        5009: "",
        None: sample_text(150),
    }
    injected_df = corpora.documents(
        spark, [*injected.values(), original], [*injected, 5000]
    )
    docs, remaining_ids = source_df.union(injected_df), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        assert docs.filter("n_chars <> length(text)").isEmpty()
        stage(spark, corpora.with_conflicting_columns(docs), medium_dir).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        remaining_ids.append(
            sorted(
                {row.doc_id - 5000 for row in docs.filter("doc_id >= 5000").collect()}
            )
        )
    assert remaining_ids == [[0, 1, 2, 3, 4, 5], *[[0, 3, 4, 5]] * 4]
    assert unpack_documents(docs.filter("doc_id >= 5000 OR doc_id IS NULL")) == {
        5000: original,
        5003: f"{head}\n",
        5004: f"\n{tail}",
        5005: rewrite_pii(injected[5005], PSEUDONYMIZATION_KEY.encode())[0],
        None: injected[None],
    }


def test_run_packs_distinct_texts(spark, small_dir):
    texts = unpack_documents(corpus_pipeline.run(spark, small_dir))
    assert 120 < len(set(texts.values())) == len(texts) < 180


def test_empty_tables(spark, folder_of):
    labels = spark.createDataFrame([], queries.SCHEMAS["labels"])
    data_dir = folder_of(documents=corpora.documents(spark, []), labels=labels)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
