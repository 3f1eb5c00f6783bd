"""Brute-force DuckDB reference queries for the corpus queries whose full result can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)),
windows AS (
    SELECT *, CASE WHEN place + 35 <= n_words THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM judged),
edges AS (
    SELECT *, concat(
        CASE WHEN gone AND NOT lag(gone, 1, false) OVER in_text THEN place || ':' END,
        CASE WHEN gone AND NOT lead(gone, 1, false) OVER in_text THEN (place + 1) || ',' END) AS edge
    FROM marked
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       rtrim(coalesce(string_agg(edge, '' ORDER BY place), ''), ',') AS removed
FROM documents LEFT JOIN edges USING (doc_id)
GROUP BY doc_id"""

SIMILAR_DOCUMENT_GROUPS = r"""
WITH RECURSIVE folded AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded)),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT *, string_agg(word, ' ') OVER ahead AS shingle FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING))
    WHERE place = 1 OR place + 3 <= n_words),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS group_size
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles"""


def _terms_sql(table: str, key: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return rf"""(
    SELECT {key}, unnest(regexp_extract_all({lowercased}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM {table})"""


BENCHMARK_MATCHES = f"""
WITH postings AS MATERIALIZED (SELECT doc_id, term, count(*) AS tf FROM {_terms_sql("documents", "doc_id")} GROUP BY ALL),
     lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
     norms AS (SELECT doc_id, 50 + 50 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
     weights AS (
         SELECT term, CAST(floor(1000 * ln((SELECT 2 * count(*) + 2 FROM lengths) / (2 * count(*) + 1))) AS BIGINT) AS w
         FROM postings GROUP BY term),
     scores AS (
         SELECT item_id, doc_id, CAST(sum(w * (1000000000 * tf // (1000 * tf + 20 * m))) AS BIGINT) AS score
         FROM (SELECT DISTINCT * FROM {_terms_sql("benchmark", "item_id")})
         JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""
