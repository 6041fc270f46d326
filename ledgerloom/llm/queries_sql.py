"""Reference DuckDB SQL for the audit and benchmark contamination queries."""

BENCHMARK_OVERLAPS = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, is_item, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda i: {'start': i, 'content': array_to_string(words[i:i + size - 1], ' ')}
    ), recursive := true)
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i USING (content) WHERE i.is_item AND NOT d.is_item
), summed AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN summed USING (id) WHERE NOT is_item
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, concat(
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), fates AS (
    SELECT *, contains(fails, filter_order[step]) AS failing,
           translate(fails, filter_order[:step - 1], '') <> fails AS gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT gone AND NOT failing) AS kept,
           count(*) FILTER (NOT gone AND failing) AS removed,
           count(*) FILTER (gone AND failing) AS redundant,
           count(*) FILTER (fails = filter_order[step]) AS unique_fails,
           count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
           count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
"""

SOURCE_DIVERGENCES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), tokens AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term FROM tokens GROUP BY ALL HAVING count(DISTINCT document) >= 3
), owners AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM owners JOIN kept USING (lang) LEFT JOIN tokens USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 1)
               // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang, source)) AS q
    FROM counts
), addends AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS f
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source
    UNION ALL SELECT lang, a.source, 'pair', b.source, 0
    FROM owners a JOIN owners b USING (lang) WHERE a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares WHERE n > 0 AND p > q
)
SELECT *,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM (SELECT lang, source, part, item, sum(f)::BIGINT AS value FROM addends GROUP BY ALL)
QUALIFY part = 'pair' OR rank <= 200
"""
