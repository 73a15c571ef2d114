"""DuckDB reference SQL for the queries in ``contrasts``."""

from termsieve.plans.inputs_sql import (
    REVIEW_DATE,
    REVIEWS,
    best,
    chi_squared_sql,
    term_scores_sql,
    selection_ctes,
    terms_ctes,
)

_DOCS_BY_SENTIMENT = """
SELECT * FROM (
  SELECT review_id AS doc_id, category AS shelf, review_text AS text,
         CASE WHEN overall IN (4, 5) THEN 'praise' WHEN overall IN (1, 2) THEN 'complaint' END
           AS category
  FROM reviews)
WHERE shelf IS NOT NULL AND category IS NOT NULL
"""

PRAISE_AND_COMPLAINT_TERMS = f"""{terms_ctes(_DOCS_BY_SENTIMENT)}
SELECT corpus AS category, category AS side, rank, term, a AS docs, chi2
FROM ({best(term_scores_sql(corpus="shelf"), 25, "corpus, category", "excess > 0")})
"""

_DOCS_BY_PRODUCT = """
SELECT review_id AS doc_id, r.category AS shelf, product_id AS category, review_text AS text
FROM reviews r WHERE r.category IS NOT NULL AND product_id IS NOT NULL
"""

DISTINCTIVE_TERMS_BY_PRODUCT = f"""{terms_ctes(_DOCS_BY_PRODUCT)}
SELECT corpus AS category, category AS product_id, rank, term, a AS docs, chi2
FROM ({best(term_scores_sql(corpus="shelf"), 10, "corpus, category", "excess > 0")})
"""

_REVIEWS_WITH_YEAR = f"SELECT *, year({REVIEW_DATE})::INT AS year FROM ({REVIEWS})"

DISTINCTIVE_TERMS_PER_YEAR = f"""{terms_ctes(_REVIEWS_WITH_YEAR)},
yearly AS ({best(term_scores_sql(corpus="year"), group="corpus, category")})
SELECT y.corpus AS review_year, y.category, y.rank, y.term, y.chi2, p.rank AS previous_rank
FROM yearly y
LEFT JOIN yearly p ON p.corpus = y.corpus - 1 AND p.category = y.category AND p.term = y.term
"""

EMERGING_TERMS = f"""{terms_ctes(_REVIEWS_WITH_YEAR)},
pooled AS (SELECT doc_id, year AS pool, 'later' AS category FROM docs
           UNION ALL SELECT doc_id, year + 1, NULL FROM docs)
SELECT corpus AS review_year, rank, term, a AS docs, nt - a AS previous_docs, chi2
FROM ({best(term_scores_sql(docs="pooled", corpus="pool"), 20, "corpus", "excess > 0")})
"""

RANKING_STABILITY = f"""{selection_ctes(_REVIEWS_WITH_YEAR)},
years AS (SELECT DISTINCT year AS left_out FROM docs WHERE year IS NOT NULL),
remaining AS (SELECT doc_id, category, left_out
              FROM docs JOIN years ON year IS DISTINCT FROM left_out),
retried AS ({best(term_scores_sql(docs="remaining", corpus="left_out"), group="corpus, category")})
SELECT category, term, s.rank, (SELECT count(*) FROM years) AS trials, count(r.rank) AS kept,
       max(r.rank) AS worst_rank
FROM selection s LEFT JOIN retried r USING (category, term)
GROUP BY category, term, s.rank
"""

_DOCS_BY_AUTHOR = """
SELECT min(review_id) AS doc_id, category, string_agg(review_text, ' ') AS text
FROM reviews GROUP BY category, reviewer_id, CASE WHEN reviewer_id IS NULL THEN review_id END
"""

DISTINCTIVE_TERMS_ONE_VOTE_PER_REVIEWER = f"""{selection_ctes(_DOCS_BY_AUTHOR)}
SELECT category, rank, term, a AS reviewers, chi2 FROM selection
"""

_ALL_PAIR_MARGINALS = """
SELECT category, term, coalesce(a, 0) AS a, nc, nt, (SELECT count(*) FROM docs) AS n
FROM (SELECT category, count(*) AS nc, unnest((SELECT list(DISTINCT term) FROM terms)) AS term
      FROM docs WHERE category IS NOT NULL GROUP BY category)
JOIN (SELECT term, count(*) AS nt FROM terms GROUP BY term) USING (term)
LEFT JOIN (SELECT category, term, count(*) AS a FROM terms GROUP BY ALL) USING (category, term)
"""

UNDERUSED_TERMS = f"""{terms_ctes(REVIEWS)}
SELECT category, rank, term, a AS docs, nc * nt / n AS expected_docs, chi2
FROM ({best(chi_squared_sql(_ALL_PAIR_MARGINALS), 25, where="excess < 0")})
"""

_BIGRAMS = """
SELECT x.doc_id, x.term AS first_term, y.term AS second_term, x.term || ' ' || y.term AS term
FROM uses x JOIN uses y ON y.doc_id = x.doc_id AND y.place = x.place + 1
"""

DISTINCTIVE_PHRASES = f"""{terms_ctes(REVIEWS)},
phrases AS (SELECT DISTINCT doc_id, term FROM ({_BIGRAMS}))
SELECT category, rank, term AS phrase, a AS docs, chi2 FROM ({best(term_scores_sql("phrases"))})
"""

COLLOCATIONS = f"""{terms_ctes(REVIEWS)},
margins AS (SELECT first_term, second_term, count(*) AS a,
                   sum(count(*)) OVER (PARTITION BY first_term) AS nc,
                   sum(count(*)) OVER (PARTITION BY second_term) AS nt, sum(count(*)) OVER () AS n
            FROM ({_BIGRAMS}) GROUP BY first_term, second_term)
SELECT row_number() OVER (ORDER BY chi2 DESC, first_term, second_term) AS rank,
       first_term, second_term, a AS occurrences, chi2
FROM ({chi_squared_sql("FROM margins")}) WHERE a >= 5 AND excess > 0 QUALIFY rank <= 1000
"""

ALL_CATEGORY_TERM_SCORES = f"""{terms_ctes(f"{REVIEWS} WHERE category IS NOT NULL")}
SELECT term, nt AS docs, count(*) FILTER (a > 0) AS categories,
       sum(pow(a * n - nc * nt, 2) / (nc * nt * (n - nt))) AS chi2, sqrt(chi2 / n) AS effect
FROM ({_ALL_PAIR_MARGINALS}) WHERE nt < n GROUP BY term, nt, n
"""

ASSOCIATION_MEASURES = f"""{selection_ctes(REVIEWS)}
SELECT category, term, chi2, sign(excess) * sqrt(chi2 / n) AS phi, a * n / (nc * nt) AS lift,
       (a + 0.5e0) * (d + 0.5e0) / ((b + 0.5e0) * (c + 0.5e0)) AS odds_ratio,
       2 * (a * ln(a * n / (nc * nt))
            + b * ln(greatest(b, 1) * n / ((n - nc) * nt))
            + c * ln(greatest(c, 1) * n / (nc * (n - nt)))
            + d * ln(greatest(d, 1) * n / ((n - nc) * (n - nt)))) AS g_score
FROM (SELECT *, nt - a AS b, nc - a AS c, n - nc - nt + a AS d FROM selection)
"""
