"""DuckDB reference SQL for the naive Bayes queries in ``models``."""

from termsieve.plans.inputs_sql import REVIEWS, best, term_scores_sql, terms_ctes


def _predictions_ctes(k_values: list[int]) -> str:
    return f"""{terms_ctes(REVIEWS)},
training AS (SELECT * FROM docs WHERE category IS NOT NULL AND unix_review_time < 1704067200),
lengths AS (SELECT unnest({k_values}) AS k),
others AS (SELECT doc_id, category, unnest({k_values}) AS k
           FROM docs ANTI JOIN training USING (doc_id)),
dictionary AS (SELECT DISTINCT k, term
               FROM ({best(term_scores_sql(docs="training"), max(k_values))})
               JOIN lengths ON rank <= k),
pairs AS (SELECT k, category, term, count(*) AS a
          FROM terms SEMI JOIN training USING (doc_id) JOIN dictionary USING (term) GROUP BY ALL),
classes AS (
  SELECT k, category, ln(nc / (SELECT count(*) FROM training)) AS prior,
         (SELECT coalesce(sum(a), 0) FROM pairs p WHERE p.k = c.k AND p.category = c.category)
           + (SELECT count(*) FROM dictionary d WHERE d.k = c.k) AS total
  FROM (SELECT category, count(*) AS nc, unnest({k_values}) AS k
        FROM training GROUP BY category) c),
held AS (SELECT k, doc_id, term FROM terms JOIN dictionary USING (term)),
standings AS (
  SELECT o.k, o.doc_id, o.category, c.category AS predicted,
         prior + coalesce(sum(CASE WHEN h.term IS NOT NULL
                                   THEN ln((coalesce(a, 0) + 1) / total) END), 0) AS log_score
  FROM others o
  LEFT JOIN classes c ON c.k = o.k
  LEFT JOIN held h ON h.k = o.k AND h.doc_id = o.doc_id
  LEFT JOIN pairs p ON p.k = o.k AND p.category = c.category AND p.term = h.term
  GROUP BY o.k, o.doc_id, o.category, c.category, prior),
predictions AS (
  SELECT * FROM standings
  QUALIFY row_number() OVER (PARTITION BY k, doc_id
                             ORDER BY log_score::DECIMAL(18, 9) DESC, predicted) = 1)"""


NAIVE_BAYES_CATEGORIES = f"""{_predictions_ctes([75])}
SELECT doc_id AS review_id, predicted, log_score FROM predictions
"""

DICTIONARY_SIZE_TUNING = f"""{_predictions_ctes([5, 25, 75, 200])}
SELECT k, (SELECT count(*) FROM dictionary d WHERE d.k = l.k) AS dictionary_size,
       count(category) AS tested, count(*) FILTER (predicted = category) AS correct
FROM lengths l LEFT JOIN predictions USING (k) GROUP BY k
"""
