"""DuckDB reference SQL for the queries in ``feed``."""

from termsieve.plans.inputs_sql import (
    FEED,
    FEED_LINES,
    corpus_counts_sql,
    json_integer,
    json_number,
    json_string,
    selection_ctes,
    terms_ctes,
)

TERM_REPORT_JOB = f"""{selection_ctes(FEED)}
SELECT dense_rank() OVER (ORDER BY category) AS line_no, rank AS position, category, term, chi2
FROM selection
UNION ALL
SELECT (SELECT count(DISTINCT category) + 1 FROM selection), row_number() OVER (ORDER BY term),
       NULL, term, NULL
FROM selection GROUP BY term
"""

CORPUS_COUNTS_JOB = corpus_counts_sql(FEED)

VALIDATE_REVIEW_FILES = rf"""
SELECT file_id, count(*) AS total_lines,
       count(*) FILTER (class = 'blank') AS blank,
       count(*) FILTER (class = 'bad_json') AS bad_json,
       count(*) FILTER (class = 'no_text') AS no_text,
       count(*) FILTER (class = 'no_category') AS no_category,
       count(*) FILTER (class = 'good') AS good,
       min(line_id) FILTER (class IN ('bad_json', 'no_text')) AS first_bad_line_id,
       first_bad_line_id IS NULL AS loadable
FROM (SELECT *, CASE WHEN regexp_full_match(line, '[\s\v]*') THEN 'blank'
                     WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                     WHEN text IS NULL THEN 'no_text'
                     WHEN category IS NULL THEN 'no_category' ELSE 'good' END AS class
      FROM ({FEED_LINES}))
GROUP BY file_id
"""

LOAD_REVIEWS_TABLE = f"""
SELECT line_id, {json_string("j", "$.reviewerID")} AS reviewer_id,
       {json_string("j", "$.asin")} AS product_id,
       {json_string("j", "$.reviewerName")} AS reviewer_name,
       CASE WHEN is_pair THEN one END AS helpful_votes,
       CASE WHEN is_pair THEN two END AS total_votes,
       text AS review_text, {json_number("j", "$.overall")} AS overall,
       {json_string("j", "$.summary")} AS summary,
       {json_integer("j", "$.unixReviewTime")} AS unix_review_time,
       {json_string("j", "$.reviewTime")} AS review_time, category
FROM (SELECT *, {json_integer("j", "$.helpful[0]")} AS one,
             {json_integer("j", "$.helpful[1]")} AS two,
             json_array_length(j, '$.helpful') = 2 AND one IS NOT NULL AND two IS NOT NULL
               AS is_pair
      FROM ({FEED}))
"""

_CHANGES = f"""
SELECT reviewer_id, product_id, category, text, line_id
FROM (SELECT *, {json_string("j", "$.reviewerID")} AS reviewer_id,
             {json_string("j", "$.asin")} AS product_id
      FROM ({FEED}))
WHERE reviewer_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reviewer_id, product_id
                           ORDER BY delivered_at DESC, line_id DESC) = 1
"""

UPSERT_REVIEWS = f"""
SELECT reviewer_id, product_id, if(line_id IS NULL, s.category, c.category) AS category,
       coalesce(text, review_text) AS review_text,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN review_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (SELECT * FROM reviews WHERE reviewer_id IS NOT NULL AND product_id IS NOT NULL
      QUALIFY review_id = max(review_id) OVER (PARTITION BY reviewer_id, product_id)) s
FULL JOIN ({_CHANGES}) c USING (reviewer_id, product_id)
"""

_DOCS_BEFORE_AND_AFTER_UPSERT = f"""
SELECT 'stored ' || review_id AS doc_id, r.category, review_text AS text, true AS was_there,
       line_id IS NULL AS is_there
FROM reviews r LEFT JOIN ({_CHANGES}) USING (reviewer_id, product_id)
UNION ALL SELECT 'change ' || line_id, category, text, false, true FROM ({_CHANGES})
"""

REFRESH_COUNTS_AFTER_EDITS = f"""{terms_ctes(_DOCS_BEFORE_AND_AFTER_UPSERT)}
SELECT t.category, term, count(*) FILTER (was_there) AS docs_before,
       count(*) FILTER (is_there) AS docs_after
FROM terms t JOIN docs USING (doc_id) GROUP BY ALL HAVING docs_before <> docs_after
"""


def _selection_without_stopwords_sql(suffix: str, doc_filter: str) -> str:
    ctes = selection_ctes(
        f"FROM ({_DOCS_BEFORE_AND_AFTER_UPSERT}) WHERE {doc_filter}", stop="SELECT ''"
    )
    return f"""{ctes}
SELECT category, term, rank AS rank_{suffix}, chi2 AS chi2_{suffix} FROM selection"""


REFRESH_REPORT_JOB = f"""
FROM ({_selection_without_stopwords_sql("before", "was_there")}) b
FULL JOIN ({_selection_without_stopwords_sql("after", "is_there")}) a USING (category, term)
"""
