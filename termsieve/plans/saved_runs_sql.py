"""DuckDB reference SQL for the queries in ``saved_runs``."""

from termsieve.plans.inputs_sql import best, json_integer, json_number, json_string


def _parse_keyed_sql(table: str) -> str:
    return f"""
SELECT run_id, line_no, CASE WHEN json_valid(head) THEN head::JSON END AS k,
       CASE WHEN json_valid(rest) THEN rest::JSON END AS v
FROM (SELECT *, split_part(line, chr(9), 1) AS head, substr(line, length(head) + 2) AS rest
      FROM {table})"""


def _latest_per_key_sql(records_sql: str, key_cols: str) -> str:
    return f"FROM ({records_sql}) QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, {key_cols})"


_COUNT_RECORDS = f"""
SELECT run_id, line_no, kind, CASE WHEN kind IN ('category', 'pair') THEN second END AS category,
       CASE kind WHEN 'term' THEN second WHEN 'pair' THEN third END AS term, amount
FROM (SELECT *, {json_string("k", "$[0]")} AS tag, {json_string("k", "$[1]")} AS second,
             {json_string("k", "$[2]")} AS third, {json_integer("v", "$")} AS amount,
             json_array_length(k) AS parts, json_type(k, '$[1]') IN ('VARCHAR', 'NULL') AS named,
             CASE WHEN tag = '_n_' AND parts = 1 THEN 'corpus'
                  WHEN tag = '_cat_' AND parts = 2 AND named THEN 'category'
                  WHEN tag = '_w_' AND parts = 2 AND second IS NOT NULL THEN 'term'
                  WHEN tag = '_A_' AND parts = 3 AND named AND third IS NOT NULL THEN 'pair'
             END AS kind
      FROM ({_parse_keyed_sql("count_lines")}))
WHERE kind IS NOT NULL AND amount >= 0
"""

_SCORE_RECORDS = f"""
SELECT run_id, line_no, {json_string("k", "$[0]")} AS category, {json_string("k", "$[1]")} AS term,
       {json_number("v", "$.chi2")} AS chi2
FROM ({_parse_keyed_sql("score_lines")})
WHERE json_array_length(k) = 2 AND category IS NOT NULL AND term IS NOT NULL AND isfinite(chi2)
"""

_TOPLIST_RECORDS = f"""
SELECT run_id, line_no, {json_string("k", "$")} AS category,
       [{{'chi2': {json_number("p", "$[0]")}, 'term': {json_string("p", "$[1]")},
          'parts': json_array_length(p)}} FOR p IN json_extract(v, '$[*]')] AS entries
FROM ({_parse_keyed_sql("toplist_lines")})
WHERE category IS NOT NULL AND json_type(v) = 'ARRAY'
  AND len([e FOR e IN entries IF e.parts = 2 AND isfinite(e.chi2) AND e.term IS NOT NULL])
      = json_array_length(v)
"""

_WORD_RECORDS = f"""
SELECT run_id, line_no, {json_string("k", "$")} AS term, {json_integer("v", "$")} AS amount
FROM ({_parse_keyed_sql("word_count_lines")}) WHERE term IS NOT NULL AND amount >= 0
"""

_COUNTS = f"""
WITH counts AS ({_latest_per_key_sql(_COUNT_RECORDS, "kind, category, term")}),
corpora AS (SELECT run_id, amount AS n FROM counts WHERE kind = 'corpus'),
categories AS (SELECT run_id, category, amount AS nc FROM counts WHERE kind = 'category'),
terms AS (SELECT run_id, term, amount AS nt FROM counts WHERE kind = 'term'),
pairs AS (SELECT run_id, category, term, amount AS a FROM counts WHERE kind = 'pair')"""

CORPUS_TOTALS_JOB = f"""{_COUNTS}
SELECT run_id, category, nc AS category_docs, n AS corpus_docs
FROM categories JOIN corpora USING (run_id) WHERE category IS NOT NULL
"""

CHI_SQUARED_JOB = f"""{_COUNTS}
SELECT run_id, category, term,
       n * pow(a::HUGEINT * n - nc::HUGEINT * nt, 2) / (nc::DOUBLE * nt * (n - nc) * (n - nt))
         AS chi2
FROM pairs JOIN terms USING (run_id, term) JOIN categories USING (run_id, category)
JOIN corpora USING (run_id)
WHERE nc NOT IN (0, n) AND nt NOT IN (0, n)
"""

# Rank scores on 13 significant digits so that floating-point error does not break ties.
REPORT_FROM_COUNTS_JOB = f"""
WITH runs AS (
    SELECT run_id, min(line_no) FILTER (line <> '' AND kind IS NULL) AS bad_line_no,
           CASE WHEN bad_line_no IS NOT NULL THEN 'malformed'
                WHEN bool_or(kind = 'corpus') THEN 'done' ELSE 'no_total' END AS status
    FROM count_lines LEFT JOIN ({_COUNT_RECORDS}) USING (run_id, line_no) GROUP BY run_id
), ranked AS (
    SELECT *, 'done' AS status, row_number() OVER (
               PARTITION BY run_id, category ORDER BY printf('%.12e', chi2)::DOUBLE DESC, term
           ) AS rank
    FROM ({CHI_SQUARED_JOB}) QUALIFY rank <= 75
)
SELECT run_id, status, bad_line_no, category, rank, term, chi2
FROM runs LEFT JOIN ranked USING (run_id, status)
"""

TOP_TERMS_JOB = f"""
SELECT run_id, category, rank, term, chi2 FROM ({best(_SCORE_RECORDS, group="run_id, category")})
"""

IMPORT_STAGE_FILES = f"""
SELECT layout, run_id, line_no, coalesce(position, 1) AS position, kind, category, term, amount,
       chi2
FROM (SELECT 'count_lines' AS layout, * FROM ({_COUNT_RECORDS})
      UNION ALL BY NAME SELECT 'score_lines' AS layout, * FROM ({_SCORE_RECORDS})
      UNION ALL BY NAME SELECT 'word_count_lines' AS layout, * FROM ({_WORD_RECORDS})
      UNION ALL BY NAME
      SELECT 'toplist_lines' AS layout, run_id, line_no, category,
             generate_subscripts(entries, 1) AS position, unnest(entries, recursive := true)
      FROM ({_TOPLIST_RECORDS}))
"""

MERGE_COUNT_FILES = f"""{_COUNTS}
SELECT kind, category, term, sum(amount)::BIGINT AS docs, count(*) AS runs
FROM counts SEMI JOIN corpora USING (run_id) GROUP BY kind, category, term
"""

MERGE_WORD_COUNT_FILES = f"""
SELECT term AS word, sum(amount)::BIGINT AS occurrences, count(*) AS runs
FROM ({_latest_per_key_sql(_WORD_RECORDS, "term")}) GROUP BY term
"""

CHECK_COUNT_FILES = f"""{_COUNTS},
checks AS (
  SELECT run_id, 'corpus' AS rule, any_value(n) AS stated, coalesce(sum(nc), 0) AS derived
  FROM (SELECT DISTINCT run_id FROM count_lines)
  LEFT JOIN corpora USING (run_id) LEFT JOIN categories USING (run_id) GROUP BY run_id
  UNION ALL BY NAME
  SELECT run_id, 'term' AS rule, term, any_value(nt) AS stated, coalesce(sum(a), 0) AS derived
  FROM terms FULL JOIN pairs USING (run_id, term) GROUP BY run_id, term
  UNION ALL BY NAME
  SELECT p.run_id, 'category' AS rule, p.category, any_value(nc) AS stated, max(a) AS derived
  FROM pairs p
  LEFT JOIN categories c ON c.run_id = p.run_id AND c.category IS NOT DISTINCT FROM p.category
  GROUP BY p.run_id, p.category)
SELECT run_id, rule, category, term, stated, derived::DECIMAL(38, 0) AS derived FROM checks c
WHERE stated IS NULL OR if(rule = 'category', stated < c.derived, stated <> c.derived)
"""

_REPORTS = r"""
WITH split AS (
  SELECT *, regexp_extract_all(line, '[^\s\v]+') AS fields,
         line_no = max(line_no) OVER (PARTITION BY run_id, edition) AS is_dictionary
  FROM report_lines),
lines AS (SELECT *, fields[1] AS category FROM split WHERE NOT is_dictionary AND len(fields) > 0),
all_entries AS (
  SELECT *, split_part(field, ':', 1) AS term, try_cast(split_part(field, ':', 2) AS DOUBLE) AS chi2
  FROM (SELECT run_id, edition, line_no, category, unnest(fields[2:]) AS field,
               generate_subscripts(fields[2:], 1) AS rank
        FROM lines)
  WHERE regexp_full_match(field, '[^:]+:-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(chi2)),
rankings AS (
  SELECT run_id, edition, category, rank, term, chi2 FROM all_entries
  SEMI JOIN (SELECT run_id, edition, max(line_no) AS line_no FROM lines
             GROUP BY run_id, edition, category) USING (run_id, edition, line_no))"""

PARSE_SAVED_REPORTS = f"{_REPORTS} SELECT * FROM rankings"

COMPARE_SAVED_REPORTS = f"""{_REPORTS}
SELECT run_id, category, rank,
       CASE WHEN c.term IS NULL THEN 'missing' WHEN b.term IS NULL THEN 'extra'
            WHEN abs(b.chi2 - c.chi2) > 1e-9 THEN 'score' WHEN b.term <> c.term THEN 'term'
       END AS problem,
       b.term AS baseline_term, b.chi2 AS baseline_chi2,
       c.term AS candidate_term, c.chi2 AS candidate_chi2
FROM (FROM rankings WHERE edition = 'baseline') b
FULL JOIN (FROM rankings WHERE edition = 'candidate') c USING (run_id, category, rank)
WHERE problem IS NOT NULL
"""

CHECK_REPORT_FILES = f"""{_REPORTS},
by_line AS (
  SELECT run_id, edition, line_no, l.category, len(fields) - 1 AS written, count(term) AS good,
         list((-chi2, term) ORDER BY rank) = list((-chi2, term) ORDER BY -chi2, term) AS in_order
  FROM lines l LEFT JOIN all_entries USING (run_id, edition, line_no) GROUP BY ALL),
by_report AS (
  SELECT run_id, edition, count(*) AS lines, sum(good) AS good, sum(written - good) AS bad,
         list(category ORDER BY line_no) = list(DISTINCT category ORDER BY category) AS rising,
         bool_and(in_order) AS in_order, max(good) AS longest
  FROM by_line GROUP BY ALL),
named AS (SELECT run_id, edition, list(DISTINCT term ORDER BY term) AS terms
          FROM all_entries GROUP BY ALL)
SELECT run_id, edition, coalesce(lines, 0) AS category_lines, coalesce(good, 0)::BIGINT AS entries,
       coalesce(bad, 0)::BIGINT AS bad_fields, coalesce(rising, true) AS categories_sorted,
       coalesce(in_order, true) AS entries_sorted, coalesce(longest, 0) <= 75 AS within_limit,
       fields = coalesce(terms, []) AS dictionary_ok
FROM split LEFT JOIN by_report USING (run_id, edition) LEFT JOIN named USING (run_id, edition)
WHERE is_dictionary
"""
