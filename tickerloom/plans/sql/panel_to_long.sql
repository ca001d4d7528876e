WITH lines AS (
  SELECT file_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
  FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS parts FROM panel_files)
), cells AS (
  SELECT file_id, line_no, parts[1] AS first_cell,
         generate_subscripts(parts, 1) AS column_no, unnest(parts) AS cell
  FROM (SELECT *, string_split(line, ',') AS parts FROM lines)
), wanted AS (
  SELECT *, unnest(['Open', 'High', 'Low', 'Close', 'Volume']) AS field
  FROM (SELECT file_id, len(tickers) = 1 AS lone, unnest(list_distinct(tickers)) AS ticker
        FROM panel_files)
), places AS (
  SELECT file_id, ticker, field, min(column_no) AS column_no
  FROM wanted JOIN cells USING (file_id)
  WHERE line_no = 0 AND column_no > 1 AND (cell = ticker || '_' || field OR (lone AND cell = field))
  GROUP BY ALL
), typed AS (
  SELECT file_id, line_no, ticker, field,
         CASE WHEN regexp_full_match(first_cell, '\d{4}-\d\d-\d\d')
              THEN try_cast(first_cell AS DATE) END AS date,
         CASE WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN cell::DOUBLE END AS number
  FROM places JOIN cells USING (file_id, column_no)
  WHERE line_no > 0 AND cell <> ''
)
SELECT file_id, line_no::INT AS line_no, ticker, date,
       max(number) FILTER (field = 'Open') AS open,
       max(number) FILTER (field = 'High') AS high,
       max(number) FILTER (field = 'Low') AS low,
       max(number) FILTER (field = 'Close') AS close,
       max(number) FILTER (field = 'Volume') AS volume,
       date IS NOT NULL AND count(number) = count(*) AS readable
FROM typed
GROUP BY file_id, line_no, ticker, date
