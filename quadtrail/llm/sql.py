"""DuckDB reference implementations of the exact corpus queries, for use in tests on small tables."""

_WORDS_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_OR_EMPTY = "coalesce(text, '')"
_LOWER_ASCII_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DOCUMENT_QUALITY_SQL = rf"""
WITH split AS (
    SELECT doc_id, source AS host, {_WORDS_TEMPLATE.format(_TEXT_OR_EMPTY)} AS words,
        len(regexp_extract_all({_TEXT_OR_EMPTY}, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split({_TEXT_OR_EMPTY}, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS words
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words, n_symbols, coalesce(n, 0) AS n_repeat_words,
        coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * n_lines
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS size, avg(failed::INT) AS rate, sum(sum(failed::INT)) OVER () / sum(size) OVER () AS mean
    FROM measured WHERE host IS NOT NULL GROUP BY host
), spread AS (
    SELECT sum(size * (rate - mean) ** 2) / nullif(count(*) - 1, 0) AS among,
        sum(size * rate * (1 - rate)) / nullif(sum(size) - count(*), 0) AS inside,
        (sum(size) - sum(size ** 2) / sum(size)) / nullif(count(*) - 1, 0) AS typical,
        if(among > inside, least(greatest(typical * inside / (among - inside), 1), 1000), 1000) AS strength
    FROM hosts
), shrunk AS (
    SELECT host, (size * rate + strength * mean) / (size + strength) AS host_rate FROM hosts, spread
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept,
    n_lines, host, host_rate, coalesce(host_rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN shrunk USING (host)
"""

BOILERPLATE_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split({_TEXT_OR_EMPTY}, chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER_ASCII_TEMPLATE.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS_TEMPLATE.format(_LOWER_ASCII_TEMPLATE.format(_TEXT_OR_EMPTY))} AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed QUALIFY place < n_words OR n_words = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""
