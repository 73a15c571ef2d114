"""DuckDB reference SQL for the queries in ``counts``."""

from termsieve.plans.inputs_sql import (
    REVIEW_DATE,
    REVIEWS,
    corpus_counts_sql,
    terms_ctes,
)

TOKENIZE_REVIEWS = """
SELECT review_id, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token
FROM (SELECT review_id, coalesce(review_text, '') AS text,
             string_split(regexp_replace(text, '[^A-Za-z<>^|]+', ' ', 'g'), ' ') AS tokens
      FROM reviews)
"""

CLEAN_REVIEW_TEXT = f"""{terms_ctes(REVIEWS)}
SELECT d.doc_id AS review_id, count(w.term) AS words,
       count(*) FILTER (length(w.term) = 1) AS short_words,
       count(*) FILTER (length(w.term) > 1 AND u.term IS NULL) AS stop_words,
       coalesce(string_agg(u.term, ' ' ORDER BY u.place), '') AS clean_text
FROM docs d
LEFT JOIN words w ON w.doc_id = d.doc_id
LEFT JOIN uses u ON u.doc_id = w.doc_id AND u.place = w.place
GROUP BY d.doc_id
"""

DOCUMENT_TERMS = (
    f"{terms_ctes(REVIEWS)} SELECT doc_id AS review_id, term, category FROM terms"
)

CATEGORY_DOCUMENT_COUNTS = f"""{terms_ctes(REVIEWS)}
SELECT category, count(*) AS category_docs,
       count(*) FILTER (doc_id NOT IN (SELECT doc_id FROM terms)) AS empty_docs,
       (SELECT count(*) FROM docs) AS corpus_docs
FROM docs GROUP BY category
"""

DOCUMENT_FREQUENCY = (
    f"{terms_ctes(REVIEWS)} SELECT term, count(*) AS docs FROM terms GROUP BY term"
)

CATEGORY_TERM_COUNTS = f"""{terms_ctes(REVIEWS)}
SELECT category, term, count(*) AS docs FROM terms GROUP BY category, term
"""

REVIEW_CORPUS_COUNTS = corpus_counts_sql(REVIEWS)

VOCABULARY_PROFILE = f"""{terms_ctes(REVIEWS)},
lengths AS (SELECT d.category, count(term) AS uses, count(DISTINCT term) AS terms
            FROM docs d LEFT JOIN uses USING (doc_id) GROUP BY d.doc_id, d.category),
pairs AS (SELECT category, count(*) AS a, count(*) OVER (PARTITION BY term) AS categories
          FROM terms GROUP BY category, term)
SELECT s.category, s.docs, s.occurrences, count(a) AS vocabulary,
       count(*) FILTER (a = 1) AS rare_terms,
       count(*) FILTER (categories = 1) AS exclusive_terms, s.median_terms
FROM (SELECT category, count(*) AS docs, sum(uses)::BIGINT AS occurrences,
             median(terms) AS median_terms
      FROM lengths GROUP BY category) s
LEFT JOIN pairs p ON p.category IS NOT DISTINCT FROM s.category
GROUP BY ALL
"""

_MONTHLY_REVIEWS = f"""
SELECT *, strftime({REVIEW_DATE}, '%Y-%m') AS month FROM ({REVIEWS}) WHERE month IS NOT NULL
"""

VOCABULARY_GROWTH = f"""{terms_ctes(_MONTHLY_REVIEWS)},
dated AS (SELECT DISTINCT month, t.category, term FROM terms t JOIN docs USING (doc_id)),
totals AS (
  SELECT month, docs,
         (SELECT count(*) FROM docs d WHERE d.month <= m.month) AS total_docs,
         (SELECT count(DISTINCT term) FROM dated d WHERE d.month <= m.month) AS total_terms,
         (SELECT count(DISTINCT (category, term)) FROM dated d WHERE d.month <= m.month)
           AS total_pairs
  FROM (SELECT month, count(*) AS docs FROM docs GROUP BY month) m)
SELECT month AS review_month, docs,
       total_terms - lag(total_terms, 1, 0) OVER (ORDER BY month) AS new_terms,
       total_docs, total_terms, total_pairs
FROM totals
"""

WORD_COUNT = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(regexp_replace(line, '[^A-Za-z<>^|]+', ' ', 'g'), ' ')) AS word
      FROM text_lines)
GROUP BY word
"""

WORD_RANK_COVERAGE = f"""
SELECT word, occurrences, row_number() OVER ranked AS rank,
       sum(occurrences) OVER ranked / sum(occurrences) OVER () AS coverage
FROM ({WORD_COUNT}) WHERE word <> ''
WINDOW ranked AS (ORDER BY occurrences DESC, word)
"""
