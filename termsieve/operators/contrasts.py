"""Term selection for comparisons other than the standard category-versus-corpus contrast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from termsieve.operators.batches import aggregate_in_batches, batch_count
from termsieve.operators.counts import (
    count_documents_by_category,
    count_documents_by_category_term,
)
from termsieve.operators.ordering import top_per_group, with_position
from termsieve.operators.scoring import (
    compute_label_sizes,
    with_marginals,
    score,
    compute_term_marginals,
    with_category_totals,
)
from termsieve.operators.selection import DEFAULT_TOP_K, select_terms, top_terms
from termsieve.operators.terms import TermRule, explode_terms
from termsieve.runtime import checkpoint

_DOCUMENTS_PER_SLICE = 100


def select_overused_terms(
    corpus: DataFrame,
    rule: TermRule,
    label: str,
    within: Sequence[str],
    k: int,
    many_labels: bool = False,
) -> DataFrame:
    """Select each label's ``k`` most overrepresented terms relative to its ``within`` group.

    With ``many_labels``, a partial top-k runs in small batches first, so that no task sorts many
    pairs. Each label is salted by term hash, with a bucket count proportional to its document count.
    """
    pair_counts = compute_term_marginals(corpus, rule, label, within, many_labels)
    if many_labels:
        salt = pmod(xxhash64("term"), ceil(col("nc") / _DOCUMENTS_PER_SLICE))
        # Sorting a pair takes about a third of the memory needed to count it.
        pair_counts = pair_counts.repartition(
            batch_count(corpus, scale=3), label, *within, salt
        )
    return top_terms(score(pair_counts).filter("excess > 0"), k, [label, *within])


def select_terms_per_period(
    corpus: DataFrame, rule: TermRule, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select terms per integer ``period``, adding each term's rank in the previous period."""
    selection = select_terms(
        corpus.filter("period IS NOT NULL"), rule, k, within=["period"]
    )
    return selection.withColumn(
        "previous_rank", F.max("rank").over(_previous_period_window("category"))
    )


def emerging_terms(corpus: DataFrame, rule: TermRule, k: int) -> DataFrame:
    """Select the ``k`` terms with the most significant increase in each integer ``period``.

    Each period is pooled with the previous one and scored as a category of that combined corpus.
    """
    dated_docs = corpus.filter("period IS NOT NULL")
    pooled_totals = (
        count_documents_by_category(dated_docs, ["period"])
        .selectExpr("stack(2, period, nc, period + 1, 0L) AS (period, later)", "nc")
        .groupBy("period")
        .agg(F.sum("later").alias("nc"), F.sum("nc").alias("n"))
    )
    pair_counts = count_documents_by_category_term(
        dated_docs, rule, ["period"]
    ).withColumn(
        "nt", col("a") + zeroifnull(F.max("a").over(_previous_period_window()))
    )
    scores = score(with_category_totals(pair_counts, pooled_totals, label="period"))
    return top_terms(scores.filter("excess > 0"), k, ["period"])


def select_terms_by_author_count(
    corpus: DataFrame, rule: TermRule, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select terms, counting all texts by one ``author`` in a category as a single document.

    Texts with a null author count separately. Terms are deduplicated per author in small batches.
    Only the most prolific authors' terms are shuffled, by term, which spreads them over all tasks.
    """
    fallback_id = when(col("author").isNull(), col("doc_id")).alias("alone")
    texts = corpus.select("category", "author", fallback_id, "text")
    author_keys = ["category", "author", "alone"]
    # Halve the batch size because each task holds both pair counts and deduplicated author terms.
    author_terms = aggregate_in_batches(
        texts,
        author_keys,
        lambda df: explode_terms(df, rule).distinct(),
        scale=0.5,
        sort=False,
    )
    pair_counts = author_terms.groupBy("category", "term").agg(count("*").alias("a"))
    category_sizes = compute_label_sizes(texts.drop("text").distinct())
    return top_terms(score(with_marginals(pair_counts, category_sizes)), k)


def select_underused_terms(corpus: DataFrame, rule: TermRule, k: int) -> DataFrame:
    """Select each category's ``k`` most underrepresented terms, including terms it never uses.

    The score of an unused term grows with its corpus frequency, so only a category's ``k`` most
    frequent unused terms are needed. This avoids a cross join with the full vocabulary.
    """
    pair_counts = checkpoint(count_documents_by_category_term(corpus, rule))
    frequencies = pair_counts.groupBy("term").agg(F.sum("a").alias("nt"))
    ranked_terms = with_position(frequencies, [desc("nt"), "term"], "place", start=0)
    used_terms = pair_counts.filter("category IS NOT NULL").join(ranked_terms, "term")
    category_sizes = compute_label_sizes(corpus).filter("category IS NOT NULL")
    unused_terms = _find_first_unused_positions(
        used_terms, category_sizes.select("category"), k
    ).join(ranked_terms, "place")
    candidates = used_terms.unionByName(unused_terms.withColumn("a", lit(0)))
    return top_terms(
        score(with_category_totals(candidates, category_sizes)).filter("excess < 0"), k
    )


def _find_first_unused_positions(
    used_terms: DataFrame, categories: DataFrame, k: int
) -> DataFrame:
    """Return unused ``place`` values for each category, including at least the lowest ``k``.

    Positions are grouped into blocks of ``k``. One empty block already has enough unused positions,
    so only the first block, the used blocks and their successors need to be checked.
    """
    candidate_blocks = used_terms.selectExpr(
        "category",
        f"stack(2, place DIV {k}, place, place DIV {k} + 1, NULL) AS (block, place)",
    )
    blocks = (
        candidate_blocks.unionByName(
            categories.withColumn("block", lit(0)), allowMissingColumns=True
        )
        .groupBy("category", "block")
        .agg(collect_list("place").alias("taken"))
    )
    blocks_with_gaps = top_per_group(
        blocks.filter(size("taken") < k), ["category"], ["block"], k
    )
    positions = sequence(col("block") * k, col("block") * k + (k - 1))
    return blocks_with_gaps.select(
        "category", explode(array_except(positions, "taken")).alias("place")
    )


def _previous_period_window(*keys: str) -> WindowSpec:
    """Return a window over the same term's row in the previous period, if there is one."""
    return Window.partitionBy(*keys, "term").orderBy("period").rangeBetween(-1, -1)
