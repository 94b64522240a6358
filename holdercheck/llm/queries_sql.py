"""DuckDB SQL reference implementations of some of ``queries``, written for clarity rather than scale."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LINES_SQL = f"""
SELECT doc_id, source, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
       unnest(string_split({_LOWERCASE_TEXT_SQL}, chr(10))) AS lowered,
       generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
FROM documents"""


def _word_windows_sql(table: str, key_col: str) -> str:
    """Build a subquery that returns every n-gram (``passage``) of each row's ``words``, with its position (``place``)."""
    return f"""(
    SELECT {key_col}, n, place, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT {key_col}, n, row, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT *, row_number() OVER () AS row FROM {table}))
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = n)"""


DEDUPLICATED_LINES = rf"""
WITH
keyed AS (SELECT *, regexp_replace(lowered, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM ({_LINES_SQL})),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH texts AS (SELECT *, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
windows AS {_word_windows_sql("(SELECT *, 3 AS n FROM texts)", "doc_id")},
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(3) steps(step) GROUP BY doc_id),
lines AS (SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), {_WORD_PATTERN}) AS words,
                 count(DISTINCT doc_id) OVER (PARTITION BY source) AS on_host FROM ({_LINES_SQL})),
held AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, words) AS holders FROM lines WHERE len(words) > 0),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (removed) AS removed_lines,
           sum(len(words)) FILTER (removed) AS removed_words
    FROM (SELECT *, holders > 100 OR holders >= 5 AND 100 * holders > on_host AS removed FROM held) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_words, 0) <= n_words AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""

_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark),
texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
wanted AS {_word_windows_sql("items", "item")},
present AS {_word_windows_sql("texts, (SELECT DISTINCT n FROM items WHERE n > 0)", "doc_id")},
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(p.place, p.place + n)) AS word
          FROM present p JOIN wanted USING (n, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def _duplicate_groups_sql(threshold_percent: int) -> str:
    """Build a query that labels each document with the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingles is at least ``threshold_percent``.
    """
    return f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words, least(len(words), 5) AS n FROM documents),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, passage AS shingle FROM {_word_windows_sql("texts", "doc_id")}),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= {threshold_percent} * (x.n + y.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


NEAR_DUPLICATE_GROUPS = _duplicate_groups_sql(75)

CLOSE_COPY_GROUPS = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_duplicate_groups_sql(85)})"
)

BEST_MATCHING_DOCUMENTS = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_PLAIN_WORDS_SQL}) AS term FROM documents)
    GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n) AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus
    GROUP BY term, docs),
factors AS (SELECT doc_id, 50 + 50 * n * docs // terms AS m FROM lengths, corpus),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_PLAIN_WORDS_SQL}) AS term FROM benchmark)
    JOIN counts USING (term) JOIN weights USING (term) JOIN factors USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def _kmeans_step_sql(step: int) -> str:
    """Build the CTEs that assign each vector to its nearest centroid in ``centroids_<step>`` and update the centroids."""
    return f"""
nearest_{step} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance FROM components JOIN centroids_{step} USING (i)
    GROUP BY vec_id, cluster QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1),
centroids_{step + 1} AS MATERIALIZED (
    SELECT cluster, i, coalesce(((total - (total % n + n) % n) // n)::BIGINT, c) AS c
    FROM centroids_{step}
    LEFT JOIN (SELECT cluster, i, sum(x) AS total, count(*) AS n FROM nearest_{step} JOIN components USING (vec_id)
               GROUP BY ALL) USING (cluster, i))"""


EMBEDDING_CLUSTERS = f"""
WITH usable AS (
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS i, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable),
centroids_0 AS (
    SELECT cluster, i, x AS c
    FROM (SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster FROM usable)
    JOIN components USING (vec_id) WHERE cluster < 16),
{",".join(map(_kmeans_step_sql, range(4)))}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest_3
JOIN (SELECT cluster, sha256(string_agg(c, ',' ORDER BY i)) AS centroid_sha256 FROM centroids_3 GROUP BY cluster)
USING (cluster)
"""
