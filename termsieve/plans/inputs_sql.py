"""Shared SQL fragments for the DuckDB reference queries.

They favour readability over performance and share no logic with the Spark code.
"""

REVIEWS = "SELECT *, review_id AS doc_id, review_text AS text FROM reviews"

WORDS = "[lower(w) FOR w IN regexp_extract_all(coalesce(text, ''), '[A-Za-z<>^|]+')]"

REVIEW_DATE = """CASE WHEN unix_review_time BETWEEN 0 AND 253402300799
                      THEN DATE '1970-01-01' + (unix_review_time // 86400)::INT END"""

STOPWORD_ENTRIES = r"""
SELECT list_name, regexp_replace(line, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS entry
FROM stopword_lines WHERE entry <> ''
"""


def stopwords(list_name: str = "default") -> str:
    """Build a query for the entries of the named stopword list."""
    return f"SELECT entry FROM ({STOPWORD_ENTRIES}) WHERE list_name = '{list_name}'"


def json_string(value: str, path: str) -> str:
    """Build SQL that extracts the string at ``path`` from a JSON value, or null."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN ({value} ->> '{path}') END"


def json_integer(value: str, path: str) -> str:
    """Build SQL that extracts the 64-bit integer at ``path`` from a JSON value, or null."""
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast({value} ->> '{path}' AS BIGINT) END"""


def json_number(value: str, path: str) -> str:
    """Build SQL that extracts the number at ``path`` from a JSON value, or null."""
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast({value} ->> '{path}' AS DOUBLE) END"""


FEED_LINES = f"""
SELECT *, line_id AS doc_id,
       {json_string("j", "$.reviewText")} AS text, {json_string("j", "$.category")} AS category
FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM review_feed)
"""

FEED = f"SELECT * FROM ({FEED_LINES}) WHERE text IS NOT NULL"


def terms_ctes(docs: str, stop: str = stopwords()) -> str:
    """Build the ``docs``, ``words``, ``uses`` (term occurrences) and ``terms`` CTEs."""
    return f"""
WITH docs AS ({docs}),
words AS (SELECT * EXCLUDE (list), unnest(list) AS term, generate_subscripts(list, 1) AS place
          FROM (SELECT doc_id, category, {WORDS} AS list FROM docs)),
uses AS (SELECT * FROM words WHERE length(term) > 1 AND term NOT IN ({stop})),
terms AS (SELECT DISTINCT doc_id, category, term FROM uses)"""


def chi_squared_sql(marginals: str) -> str:
    """Add ``excess`` and ``chi2`` to a marginals query, reducing the fraction to preserve ties."""
    return f"""
SELECT *, (top // gcd(top, bottom))::DOUBLE / (bottom // gcd(top, bottom))::DOUBLE AS chi2
FROM (SELECT *, a::HUGEINT * n - nc::HUGEINT * nt AS excess, n * excess * excess AS top,
             nc::HUGEINT * nt * (n - nc) * (n - nt) AS bottom
      FROM ({marginals}))
WHERE bottom <> 0"""


def term_scores_sql(terms: str = "terms", docs: str = "docs", corpus: str = "0") -> str:
    """Build a query scoring ``terms`` by the category of ``docs``, per value of ``corpus``."""
    return chi_squared_sql(f"""
WITH d AS (SELECT doc_id, category, {corpus} AS corpus FROM {docs}),
t AS (SELECT corpus, d.category, term FROM {terms} JOIN d USING (doc_id))
SELECT * FROM (SELECT corpus, category, term, count(*) AS a FROM t GROUP BY ALL)
JOIN (SELECT corpus, term, count(*) AS nt FROM t GROUP BY ALL) USING (corpus, term)
JOIN (SELECT corpus, category, count(*) AS nc FROM d GROUP BY ALL) USING (corpus, category)
JOIN (SELECT corpus, count(*) AS n FROM d GROUP BY ALL) USING (corpus)""")


def best(scores: str, k: int = 75, group: str = "category", where: str = "true") -> str:
    """Build a query for the top ``k`` scores per group, with their ``rank``."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY chi2 DESC, term) AS rank
FROM ({scores}) WHERE {where} QUALIFY rank <= {k}"""


def selection_ctes(docs: str, stop: str = stopwords()) -> str:
    """Extend :func:`terms_ctes` with the ``scores`` and ``selection`` CTEs."""
    return f"""{terms_ctes(docs, stop)},
scores AS ({term_scores_sql()}),
selection AS ({best("FROM scores")})"""


def corpus_counts_sql(docs: str) -> str:
    """Build a query for the corpus, category, term and pair counts."""
    return f"""{terms_ctes(docs)}
SELECT 'pair' AS kind, category, term, count(*) AS docs FROM terms GROUP BY category, term
UNION ALL SELECT 'term', NULL, term, count(*) FROM terms GROUP BY term
UNION ALL SELECT 'category', category, NULL, count(*) FROM docs GROUP BY category
UNION ALL SELECT 'corpus', NULL, NULL, count(*) FROM docs"""
