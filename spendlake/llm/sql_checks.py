"""Brute-force DuckDB SQL reference implementations used to validate the exact queries."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) WHERE x.doc_id <> y.doc_id GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH
words AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w,
        least(len(w), 13) AS n
    FROM benchmark
),
wanted AS (
    SELECT item_id::VARCHAR AS item,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS s
    FROM items WHERE n > 0
),
windows AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS s
    FROM words, (SELECT DISTINCT n FROM items WHERE n > 0)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + n)) AS word
          FROM windows JOIN wanted USING (s))
    GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(hits.items), 0) AS n_items,
    sha256(coalesce(array_to_string(hits.items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

REPEATED_PASSAGES_SQL = r"""
WITH
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 11)) AS start,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, len(w) - 11)]) AS s
    FROM texts
),
later AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY s)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM later)
        USING (doc_id, place)
    GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

TEXTS_WITHOUT_REPEATED_LINES_SQL = """
WITH
lines AS (
    SELECT doc_id, unnest(l) AS line, unnest(range(len(l))) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS l FROM documents)
),
filled AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(13)) AS s FROM lines WHERE s <> ''
),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER own AS final,
        [s, lead(s) OVER own, lead(s, 2) OVER own] AS three
    FROM filled WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY final IS NOT NULL
),
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, final + 1)) AS place, 1 AS gone FROM later),
rebuilt AS (
    SELECT doc_id, count(gone) AS n,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY 1
)
SELECT doc_id, rest AS text, coalesce(n, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
