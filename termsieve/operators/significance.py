"""Statistical significance, direction of association and effect size for term scores."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, log10, signum, sqrt

from termsieve.functions.statistics import (
    excess,
    g_score,
    log10_p_value,
    margin_product,
)
from termsieve.operators.ordering import with_running_totals
from termsieve.operators.scoring import compute_term_marginals
from termsieve.operators.terms import TermRule
from termsieve.runtime import checkpoint


def filter_significant_pairs(
    scores: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the pairs that are significant under Benjamini-Hochberg, with their ``log10_p``.

    The p-value decreases as the score increases, so the procedure reduces to a score threshold.
    Only distinct scores that would be significant without correction need to be searched.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("The false discovery rate must lie between 0 and 1.")
    checkpointed = checkpoint(scores)
    chi2 = col("chi2")
    uncorrected_threshold = math.floor(
        NormalDist().inv_cdf(false_discovery_rate / 2) ** 2
    )
    score_counts = (
        checkpointed.filter(chi2 >= uncorrected_threshold).groupBy("chi2").count()
    )
    ranked = with_running_totals(score_counts, [chi2.desc()], place=col("count"))
    num_tests = checkpointed.agg(count("*")).scalar()
    max_log10_p = log10(false_discovery_rate * col("place") / num_tests)
    threshold = (
        ranked.filter(log10_p_value(chi2) <= max_log10_p).agg(F.min("chi2")).scalar()
    )
    return checkpointed.filter(chi2 >= threshold).withColumn(
        "log10_p", log10_p_value(chi2)
    )


def with_association_measures(scores: DataFrame) -> DataFrame:
    """Add the signed correlation ``phi``, ``lift``, the smoothed ``odds_ratio`` and ``g_score``."""
    a, nc, nt, n = (col(name) for name in ("a", "nc", "nt", "n"))
    b, c, d = nt - a, nc - a, n - nc - nt + a
    return scores.withColumns(
        {
            "phi": signum("excess") * sqrt(col("chi2") / n),
            "lift": (a.cast("double") * n) / (nc.cast("double") * nt),
            "odds_ratio": (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)),
            "g_score": g_score(a, nc, nt, n, col("excess")),
        }
    )


def compute_overall_term_scores(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Compute each term's chi-squared score across all categories, with Cramer's V as ``effect``.

    Categories that lack a term contribute in proportion to their size alone, so their combined
    contribution is computed in closed form without materializing zero-count rows.
    """
    pairs = compute_term_marginals(corpus.filter("category IS NOT NULL"), rule).filter(
        "nt < n"
    )
    nt, n = col("nt"), col("n")
    present_sum = F.sum(F.pow(expr(excess("a", "nc", "nt", "n")), 2) / col("nc"))
    absent_sum = (n - F.sum("nc")) * F.pow(nt, 2)
    term_scores = pairs.groupBy("term", "nt", "n").agg(
        count("*").alias("categories"),
        ((present_sum + absent_sum) / expr(margin_product("nt", "n"))).alias("chi2"),
    )
    effect = least(sqrt(col("chi2") / n), lit(1.0))
    return term_scores.select(
        "term", nt.alias("docs"), "categories", "chi2", effect.alias("effect")
    )
