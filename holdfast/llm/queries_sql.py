"""DuckDB reference SQL for the corpus queries, covering the implementation-independent columns."""

_WORDS = r"""
worded AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""


def _windows(width: int) -> str:
    """Build CTEs for each word and each `width`-word `passage`, with start position as `place`."""
    ngram_expr = " || ' ' || ".join(
        f"lead(word, {offset}) OVER w" for offset in range(width)
    )
    return f"""
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, place, {ngram_expr} AS passage
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY passage IS NOT NULL)"""


BASE_COUNTS = rf"""
WITH {_WORDS}, {_windows(3)},
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(3) steps(step) GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM worded),
counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n_repeat_words, 0) AS n_repeat_words
    FROM lined LEFT JOIN covered USING (doc_id))
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counted"""

SPAN_REMOVALS = f"""
WITH {_WORDS}, {_windows(20)},
later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
gone AS (SELECT DISTINCT doc_id, place + step AS place FROM later, range(20) steps(step)),
remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN gone USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM worded LEFT JOIN remains USING (doc_id)"""

# Water-filling: sources saturate in order of cap / weight. The level is the max over all cutoffs.
MIX_TARGETS = f"""
WITH {_WORDS},
sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
           [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM worded GROUP BY source),
levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER w - source_size))
           / (sum(weight) OVER () - sum(weight) OVER w + weight) AS level
    FROM sources WINDOW w AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, len(words) AS size, source_size,
       least(weight * (SELECT max(level) FROM levels), 2 * source_size)::DOUBLE AS target
FROM worded JOIN sources ON worded.source IS NOT DISTINCT FROM sources.source"""

URL_RULE_MATCHES = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
known(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN known ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""

_LOWERED_WORDS = r"""
regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_LEAKS = f"""
WITH worded AS (SELECT doc_id, {_LOWERED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWERED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, width, words[start] AS word,
           array_to_string(words[start:start + width - 1], ' ') || ' ' AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)),
ahead AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM worded)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, place + unnest(range(width)) AS hit
          FROM ahead JOIN windows USING (word) WHERE starts_with(next_ten, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)"""
