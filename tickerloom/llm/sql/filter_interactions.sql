-- What each of five filters removes from each source, at each step of each of their 120 orders.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
), marked AS (
    SELECT part, failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM failures
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS places(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([n FOR n IN range(1, 6) IF contains(failed, filter_order[n])]), 6) AS gone_at
    FROM marked, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (gone_at > step) AS kept,
           count(*) FILTER (gone_at = step) AS removed,
           count(*) FILTER (gone_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (gone_at = step AND good) AS good_lost,
           count(*) FILTER (gone_at = step AND toxic) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
