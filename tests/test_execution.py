"""Tests for physical plan properties that affect scalability."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from termsieve import runtime
from termsieve.operators.dictionary import (
    build_tfidf_vectors,
    build_indexed_dictionary,
    build_term_category_lookup,
    suggest_categories,
)
from termsieve.plans import dictionary, dictionary_sql
from termsieve.plans.catalog import QUERIES
from termsieve.plans.inputs import load_reviews_and_selection
from termsieve.sources.reviews import read_reviews
from tests.support import assert_matches_sql


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its physical plan, omitting AQE's initial plans."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :]*", line).end()
        if initial_plan_depth is not None and depth > initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.mark.parametrize(
    "name",
    [
        "distinctive_terms",
        "distinctive_terms_by_product",
        "distinctive_phrases",
        "emerging_terms",
        "stopword_list_comparison",
    ],
)
def test_selections_tokenize_once_in_jvm_and_apply_top_k_before_shuffle(
    spark, odd_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, odd_dir))
    assert plan.count("regexp_extract_all") == 1 and plan.count("FileScan") == 2
    assert re.search(r"WindowGroupLimit .* Partial", plan) and "partial_count" in plan
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoopJoin|reviewer_name", plan
    )


def test_filters_do_not_reparse_json(spark, odd_dir):
    reviews = read_reviews(spark, f"{odd_dir}/review_feed.parquet", strict=False)
    parses = re.findall(
        r"from_json\(StructField\((\w+)", get_final_plan(reviews.filter("overall > 1"))
    )
    # Every line is parsed once; strings in non-ASCII lines are parsed a second time.
    assert sorted(parses) == ["items", "reviewerID"]
    assert (
        get_final_plan(QUERIES["check_count_files"](spark, odd_dir)).count("parseJson")
        == 1
    )


def test_join_totals_uses_skew_join_when_totals_cannot_be_broadcast(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    joined_df = runtime.join_totals(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert "skew=true" in get_final_plan(joined_df.agg(F.sum(col("id") * col("count"))))


def test_terms_by_product_apply_partial_top_k_without_broadcast(
    spark, odd_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(QUERIES["distinctive_terms_by_product"](spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_selection_over_broadcast_limit_falls_back_to_shuffle(
    spark, odd_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 10)
    coverage = dictionary.dictionary_coverage(spark, odd_dir)
    assert "Broadcast" not in get_final_plan(coverage)
    assert_matches_sql(coverage, dictionary_sql.DICTIONARY_COVERAGE, odd_dir)


def test_repartitions_only_inputs_with_too_few_files(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, num_cores):
        path = f"{tmp_path}/{num_files}"
        spark.range(100_000, numPartitions=num_files).write.mode("overwrite").parquet(
            path
        )
        df = spark.read.parquet(path)
        assert (runtime.repartition_small_input(df) is df) == (num_files == num_cores)


def test_cluster_never_falls_back_to_local_directory():
    def make_yarn_session(conf: dict[str, str]):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        context.setCheckpointDir = lambda path: None
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_yarn_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(session, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_yarn_session({}))


def test_dictionary_lookup_avoids_shuffles_joins_and_python_udfs(spark, odd_dir):
    corpus, selection, rule = load_reviews_and_selection(spark, odd_dir)
    vectors = build_tfidf_vectors(corpus, build_indexed_dictionary(selection), rule)
    for result in (
        vectors,
        suggest_categories(corpus, build_term_category_lookup(selection, rule)),
    ):
        plan = get_final_plan(result)
        assert plan.count("regexp_extract_all") == 1
        assert not re.search("hashpartitioning|Join|Python", plan)


def test_join_reuses_partitioning_of_cached_table(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    checkpointed_df = runtime.checkpoint(
        spark.range(1000).selectExpr("id AS node", "0L AS part")
    )
    with runtime.cached(
        runtime.repartition_for_joins(checkpointed_df, "node", "part")
    ) as cached_df:
        other_df = spark.range(10).selectExpr("id AS node", "id % 1 AS part")
        other_df = other_df.repartition(
            cached_df.rdd.getNumPartitions(), "node", "part"
        )
        plan = get_final_plan(
            cached_df.join(other_df.hint("shuffle_hash"), ["node", "part"])
        )
    assert "ShuffledHashJoin" in plan and "ENSURE_REQUIREMENTS" not in plan
