"""Reference DuckDB SQL for `queries`, covering the output columns that do not depend on a trained model.

The statements assume unique ids. They check every window and pair by brute force, so use them on small tables only.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _substring_dedup_sql(window_size: int) -> str:
    return f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total FROM docs),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING
        ) AS content
    FROM words QUALIFY place + {window_size} <= total
),
repeats AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
covered AS (SELECT doc_id, unnest(range(place, place + {window_size})) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


SUBSTRING_DEDUP = _substring_dedup_sql(20)

PASSAGE_DEDUP_COUNTS = _substring_dedup_sql(50)

URL_RULE_MATCHES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
),
urls AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
originals AS (
    SELECT *, nullif(if(payload_bytes >= 100, min(page_id) OVER alike, page_id), page_id) AS original
    FROM payloads WINDOW alike AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
    original AS refers_to
FROM originals
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, {_ascii_lower("text")} AS text FROM documents)),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total FROM docs),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 0 OR place + 3 <= total
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_BASE_COUNTS = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS content, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (SELECT * FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""
