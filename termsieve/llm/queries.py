"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from termsieve.llm.byte_bpe import decode_ids, encode_texts
from termsieve.llm.co_training import fit_quality_model, score_documents
from termsieve.llm.jaccard_join import link_documents
from termsieve.llm.line_frequency import filter_frequent_lines
from termsieve.llm.main_text import extract_main_text
from termsieve.llm.packing import pack_documents
from termsieve.llm.pseudonyms import pseudonymize
from termsieve.llm.suffix_dedup import remove_repeats
from termsieve.llm.token_cache import tokenizer_file
from termsieve.llm.vector_search import quantize, top_inner_products
from termsieve.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

KEY_SETTING = "spark.termsieve.pseudonym.secret"
_PUBLIC_KEY = "termsieve demonstration key"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key configured in ``KEY_SETTING``, or warn and use the public demo key."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anyone can undo the pseudonyms.",
            stacklevel=2,
        )
    return (key or _PUBLIC_KEY).encode()


def fault_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels as the quality classifier's targets, ``low_quality`` and ``toxic``."""
    labels = load(spark, data_dir, "labels")
    return labels.selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic = 1 AS toxic"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return link_documents(load(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each id divisible by 20.

    Embeddings are quantized in steps of 1/64 before scoring.
    """
    vectors = load(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 64)
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII replaced."""
    return pseudonymize(
        load(spark, data_dir, "documents"), pseudonym_key(spark)
    ).select(
        "doc_id",
        "text",
        size("replaced").cast("bigint").alias("n_replaced"),
        array_join(sort_array(array_distinct("replaced.kind")), ",").alias("kinds"),
    )


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it is kept after boilerplate removal."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    return filter_frequent_lines(documents).drop("text", "source", "clean_text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        load(spark, data_dir, "documents"), tokenizer_file(TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return per-document statistics.

    ``kept_sha256`` is a digest of the remaining bytes. ``n_repeated_words`` counts the words in
    repeated passages of over 50 words, whether or not they were removed.
    """
    deduplicated = remove_repeats(load(spark, data_dir, "documents"), min_words=51)
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        expr(
            "aggregate(repeated_words, 0L, (n, s) -> n + s.end - s.start) AS n_repeated_words"
        ),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks_path = tokenizer_file(RANKS)
    decoded = decode_ids(
        encode_texts(load(spark, data_dir, "documents"), ranks_path), ranks_path
    )
    decimal_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities and whether it is kept."""
    documents = load(spark, data_dir, "documents")
    model = fit_quality_model(documents, fault_labels(spark, data_dir))
    return score_documents(documents, model).select(
        "doc_id", "kept", "p_low_quality", "p_toxic"
    )
