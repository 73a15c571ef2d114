"""DuckDB reference SQL for the queries in ``selection``."""

from termsieve.plans.inputs_sql import (
    REVIEWS,
    best,
    term_scores_sql,
    selection_ctes,
    stopwords,
)

_FUNCTION_WORDS = """
SELECT unnest(string_split('the and of to in is it for on with as by that this are be', ' '))
"""

_RANKING = "SELECT category, rank, term, chi2 FROM selection"

CONTINGENCY_TABLES = f"""{selection_ctes(REVIEWS)}
SELECT category, term, a, nt - a AS b, nc - a AS c, n - nc - nt + a AS d FROM scores
"""

CHI_SQUARED_SCORES = (
    f"{selection_ctes(REVIEWS)} SELECT category, term, chi2 FROM scores"
)

DISTINCTIVE_TERMS = f"{selection_ctes(REVIEWS)} {_RANKING}"

MERGED_DICTIONARY = f"""{selection_ctes(REVIEWS)}
SELECT term, row_number() OVER (ORDER BY term) AS position, count(*) AS categories,
       max(chi2) AS best_chi2
FROM selection GROUP BY term
"""

RERANK_SAVED_COUNTS = f"""{selection_ctes(REVIEWS)}
SELECT category, rank, term, a AS docs, chi2
FROM ({best("FROM scores", 25, where=f"a >= 5 AND term NOT IN ({stopwords('extended')})")})
"""

_DOCS_BY_RATING = """
SELECT review_id AS doc_id, CASE WHEN overall IN (1, 2, 3, 4, 5) THEN overall::INT END AS category,
       concat_ws(' ', summary, review_text) AS text
FROM reviews
"""

DISTINCTIVE_TERMS_BY_RATING = f"""{selection_ctes(_DOCS_BY_RATING)}
SELECT category AS stars, rank, term, chi2 FROM selection
"""

_DOCS_BY_LANGUAGE = "SELECT doc_id, lang AS category, text FROM documents"

DISTINCTIVE_TERMS_BY_LANGUAGE = (
    f"{selection_ctes(_DOCS_BY_LANGUAGE, _FUNCTION_WORDS)} {_RANKING}"
)

DISTINCTIVE_TERMS_CUSTOM_TOKENS = rf"""
WITH docs AS (SELECT doc_id, source AS category, text FROM documents),
words AS (SELECT doc_id, unnest(regexp_extract_all(text, '\p{{L}}{{3,}}')) AS word FROM docs),
terms AS (SELECT DISTINCT doc_id,
                 lower(regexp_replace(replace(word, 'İ', 'i' || chr(775)), 'Σ$', 'ς')) AS term
          FROM words)
SELECT category, rank() OVER (PARTITION BY category ORDER BY chi2 DESC) AS rank, term, chi2
FROM ({term_scores_sql()}) QUALIFY rank <= 20
"""

_DOCS_BY_QUALITY = """
SELECT doc_id, quality::VARCHAR AS category, text FROM documents JOIN labels USING (doc_id)
"""

DISTINCTIVE_TERMS_BY_JOINED_LABEL = (
    f"{selection_ctes(_DOCS_BY_QUALITY, _FUNCTION_WORDS)} {_RANKING}"
)
