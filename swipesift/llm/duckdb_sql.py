"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), rules (verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, longest.rule,
       coalesce(longest.verdict,
                if(regexp_matches(host, 'casino|poker|-bets[.]|-pills[.]'), 'block', 'allow')
       ) AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT site || prefix AS rule, verdict
    FROM rules
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    ORDER BY length(site || prefix) DESC
    LIMIT 1
) AS longest ON true
"""

QUALITY_BASE_RULES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER own AS second, lead(word, 2) OVER own AS third
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""
