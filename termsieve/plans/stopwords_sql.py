"""DuckDB reference SQL for the queries in ``stopwords``."""

from termsieve.plans.inputs_sql import (
    REVIEWS,
    STOPWORD_ENTRIES,
    selection_ctes,
    stopwords,
    terms_ctes,
)

LOAD_STOPWORD_LISTS = f"""
SELECT list_name, entry, count(*) AS copies,
       regexp_full_match(entry, '[a-z<>^|]{{2,}}') AS can_match
FROM ({STOPWORD_ENTRIES}) GROUP BY list_name, entry
"""

STOPWORD_IMPACT = f"""{terms_ctes(REVIEWS)}
SELECT list_name, entry, count(term) AS occurrences, count(DISTINCT doc_id) AS docs
FROM (SELECT DISTINCT * FROM ({STOPWORD_ENTRIES}))
LEFT JOIN (SELECT * FROM words WHERE length(term) > 1) ON term = entry
GROUP BY list_name, entry
"""

STOPWORD_CANDIDATES = f"""{selection_ctes(REVIEWS)},
common AS (SELECT term, count(*) AS docs FROM terms GROUP BY term
           HAVING 100 * count(*) >= (SELECT count(*) FROM docs))
SELECT row_number() OVER (ORDER BY max_chi2, term) AS rank, *
FROM (SELECT term, docs, coalesce(max(chi2), 0) AS max_chi2
      FROM common LEFT JOIN scores USING (term) GROUP BY term, docs)
QUALIFY rank <= 50
"""

STOPWORD_LIST_COMPARISON = f"""
WITH usual AS ({selection_ctes(REVIEWS)} SELECT * FROM selection),
extended AS ({selection_ctes(REVIEWS, stopwords("extended"))} SELECT * FROM selection)
SELECT category, term, coalesce(u.chi2, e.chi2) AS chi2,
       u.rank AS default_rank, e.rank AS extended_rank,
       CASE WHEN u.rank IS NULL THEN 'entered' WHEN e.rank IS NULL THEN 'left'
            WHEN u.rank = e.rank THEN 'same' ELSE 'moved' END AS movement
FROM usual u FULL JOIN extended e USING (category, term)
"""
