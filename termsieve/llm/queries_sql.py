"""DuckDB equivalents of the predefined queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""

LINE_FREQUENCY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, count(*) OVER (PARTITION BY source) AS host_documents,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT id, source, host_documents, unnest(string_split(text, chr(10))) AS line FROM texts)
), counted AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY source, normal)
              > greatest(4, 0.005 * host_documents) AS frequent
    FROM lines WHERE len(words) > 0
), by_line AS (
    SELECT id, count(*) - count(DISTINCT line) AS doubled, count_if(frequent) AS removed,
           sum(len(words)) FILTER (frequent) AS lost
    FROM counted GROUP BY id
), windows AS (
    SELECT id, place, list(word) OVER (
               PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), by_window AS (
    SELECT id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY id, five) > 1),
         range(5) steps(step)
    GROUP BY id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(t.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(t.text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(doubled, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(removed, 0)::BIGINT AS n_lines_removed, coalesce(lost, 0)::BIGINT AS gone,
           gone > 0 AND (2 * gone > n_words OR n_words - gone < 10) AS depleted
    FROM documents d
    JOIN texts t ON d.source IS NOT DISTINCT FROM t.source AND coalesce(d.text, '') = t.text
    LEFT JOIN by_line USING (id) LEFT JOIN by_window USING (id)
)
SELECT * EXCLUDE (n_lines_removed, gone, depleted), NOT (base_failed OR depleted) AS kept,
       n_lines_removed, gone AS n_words_removed, depleted
FROM measured
"""
