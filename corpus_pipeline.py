"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is written as Parquet to the
shared directory and read back, so losing an executor only recomputes the current stage.

Every stage processes full texts of any length, accepts nulls in any column, ignores columns other
than ``COLUMNS`` and returns empty output for empty input. Duplicate rows are classified identically
in the first stage and deduplicated in the second; when a stage is run on its own, duplicate
handling depends on its operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from termsieve.llm.co_training import fit_quality_model, score_documents
from termsieve.llm.jaccard_join import drop_near_duplicates
from termsieve.llm.packing import pack_documents
from termsieve.llm.pseudonyms import pseudonymize
from termsieve.llm.queries import TOKENIZER, fault_labels, load, pseudonym_key
from termsieve.llm.suffix_dedup import remove_repeats
from termsieve.llm.token_cache import tokenizer_file
from termsieve.runtime import evaluate_once, new_scratch_path
from termsieve.sources.files import join_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Approximate lower bound on the size of 50 words of prose (typically about 300 bytes).
PASSAGE_BYTES = 240


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk, toxic and wordless documents using the co-trained quality classifier."""
    docs = docs.select(*COLUMNS)
    model = fit_quality_model(docs, fault_labels(spark, sf_dir))
    return score_documents(docs, model).filter("kept").select(*COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID per cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that end up blank."""
    deduplicated_df = remove_repeats(docs.select(*COLUMNS), PASSAGE_BYTES)
    cleaned_df = evaluate_once(deduplicated_df, rest=col("clean_text"))
    return _with_text(cleaned_df.filter(col("rest").rlike(r"\S")), col("rest"))


def replace_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII. No documents are dropped, and null texts pass through unchanged."""
    return _with_text(
        pseudonymize(docs.select(*COLUMNS), pseudonym_key(spark)), col("text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with position, token IDs and checksum."""
    return pack_documents(docs, tokenizer_file(TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("pseudonyms", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed chunks."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(join_path(scratch_dir, name))
        docs = spark.read.schema(result.schema).parquet(join_path(scratch_dir, name))
    return docs


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_columns = {"text": text, "n_chars": length(text).cast("bigint")}
    return docs.withColumns(updated_columns).select(*COLUMNS)
