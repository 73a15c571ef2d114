"""DuckDB reference SQL for the queries in ``dictionary``."""

from termsieve.plans.inputs_sql import REVIEWS, selection_ctes

DICTIONARY_COVERAGE = f"""{selection_ctes(REVIEWS)},
hits AS (SELECT DISTINCT doc_id, t.category, s.category AS selector
         FROM terms t JOIN selection s USING (term))
SELECT category, docs,
       (SELECT count(*) FROM hits h WHERE h.category = c.category AND selector = c.category)
         AS own_docs,
       (SELECT count(DISTINCT doc_id) FROM hits h WHERE h.category = c.category) AS dictionary_docs,
       (SELECT count(*) FROM hits h
        WHERE selector = c.category AND h.category IS DISTINCT FROM selector) AS foreign_docs
FROM (SELECT category, count(*) AS docs FROM docs WHERE category IS NOT NULL GROUP BY category) c
"""

EXAMPLE_REVIEWS_PER_TERM = f"""{selection_ctes(REVIEWS)}
SELECT category, term,
       row_number() OVER (PARTITION BY category, term ORDER BY helpful_votes DESC, doc_id) AS place,
       doc_id AS review_id, helpful_votes, summary
FROM terms JOIN selection USING (category, term)
JOIN (SELECT doc_id, coalesce(helpful[1], 0) AS helpful_votes, summary FROM docs) USING (doc_id)
QUALIFY place <= 3
"""

DICTIONARY_FEATURE_VECTORS = f"""{selection_ctes(REVIEWS)},
dictionary AS (SELECT term, ln(n / nt) AS idf, row_number() OVER (ORDER BY term) - 1 AS feature
               FROM selection GROUP BY term, n, nt)
SELECT doc_id AS review_id, feature, term, count(*) AS occurrences,
       count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
FROM uses JOIN dictionary USING (term) GROUP BY doc_id, feature, term, idf
"""

SELECTED_TERM_COOCCURRENCE = f"""{selection_ctes(REVIEWS)},
held AS (SELECT doc_id, category, term, a FROM terms JOIN selection USING (category, term))
SELECT x.category, x.term AS term_a, y.term AS term_b, count(*) AS docs,
       count(*) / (x.a + y.a - count(*)) AS overlap
FROM held x JOIN held y ON x.doc_id = y.doc_id AND x.term < y.term
GROUP BY x.category, x.term, y.term, x.a, y.a
"""

CATEGORY_SIMILARITY = f"""{selection_ctes(REVIEWS)},
pairs AS (SELECT category, term, count(*) AS a, any_value(rank) IS NOT NULL AS selected
          FROM terms LEFT JOIN selection USING (category, term) GROUP BY category, term),
lengths AS (SELECT category, sqrt(sum(a * a)) AS length FROM pairs GROUP BY category),
shared AS (SELECT x.category AS one, y.category AS two, sum(x.a * y.a) AS product,
                  count(*) AS terms, count(*) FILTER (x.selected AND y.selected) AS selected
           FROM pairs x JOIN pairs y USING (term) GROUP BY ALL)
SELECT x.category AS category_a, y.category AS category_b,
       coalesce(product, 0) / (x.length * y.length) AS cosine,
       coalesce(terms, 0) AS shared_terms, coalesce(selected, 0) AS shared_selected
FROM lengths x JOIN lengths y ON x.category < y.category
LEFT JOIN shared ON one = x.category AND two = y.category
"""
