"""DuckDB SQL equivalents of the corpus queries, limited to the columns expressible in SQL."""

_lower_ascii_sql = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TEXT_SQL = "coalesce(text, '')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORDS_SQL = rf"regexp_extract_all({_lower_ascii_sql(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_NGRAMS_SQL = "unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)])"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS w, least(len(w), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, {_NGRAMS_SQL} AS gram
    FROM items WHERE size > 0),
places AS (
    SELECT doc_id, unnest(range(1, len(w) - size + 2)) AS place, {_NGRAMS_SQL} AS gram
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
        FROM places JOIN windows USING (gram))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
        unnest(list_append(regexp_extract_all({_lower_ascii_sql(_TEXT_SQL)}, {_NON_WHITESPACE_PATTERN}), ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n"""

REPETITION_METRICS = f"""
WITH docs AS (
    SELECT doc_id, {_TEXT_SQL} AS body, regexp_extract_all(body, {_NON_WHITESPACE_PATTERN}) AS w,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS place,
        unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, len(w) - 1)]) AS gram
    FROM docs),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)"""

LICENSE_PHRASE_POSITIONS = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
phrases (label, words) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])),
places AS (
    SELECT doc_id, label,
        unnest([i - 1 FOR i IN range(1, len(w)) IF w[i:i + len(words) - 1] = words]) AS place
    FROM docs, phrases WHERE list_has_all(w, words))
SELECT doc_id, any_value(len(w)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, NULL::VARCHAR AS error
FROM originals"""

_url_part_sql = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})".format

URL_VERDICTS = f"""
WITH rules (domain, stem, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
urls AS (SELECT page_id, {_lower_ascii_sql(_url_part_sql(1))} AS host, {_url_part_sql(2)} AS path FROM pages)
SELECT page_id, host, path, domain || stem AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, stem)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
