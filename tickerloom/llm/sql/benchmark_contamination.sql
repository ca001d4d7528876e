WITH texts AS (
  SELECT 'document' AS kind, doc_id AS id, text FROM documents
  UNION ALL
  SELECT 'item', item_id, text FROM benchmark
), split AS (
  SELECT kind, id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), widths AS (
  SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), runs AS (
  SELECT kind, id, width, unnest(range(len(words) - width + 1)) AS start,
         unnest([array_to_string(words[n + 1:n + width], ' ')
                 FOR n IN range(len(words) - width + 1)]) AS run
  FROM split, widths
  WHERE kind = 'document' OR width = least(len(words), 13)
), hits AS (
  SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
  FROM runs d JOIN runs i USING (run)
  WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
GROUP BY doc_id, n_words
