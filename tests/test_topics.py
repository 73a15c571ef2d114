"""Tests for topic model training: shuffle size and empty vocabulary handling."""

from termsieve.models.topics import learn_topics
from tests.support import shuffling_at_most


def test_shuffle_size_scales_with_vocabulary_not_document_count(
    spark, settings, wordy, rule
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    with shuffling_at_most(spark, 4_000_000):
        top_terms = learn_topics(wordy, rule, passes=3).terms.collect()
    assert len(top_terms) == 20 * 10


def test_corpus_without_terms_has_no_topics(make_corpus, rule):
    topics = learn_topics(make_corpus([("x", None), ("x", "the")]), rule, passes=1)
    assert topics.terms.isEmpty() and topics.mixes.isEmpty()
