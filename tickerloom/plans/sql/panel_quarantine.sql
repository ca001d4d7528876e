SELECT file_id, ticker,
       count(line_no) AS n_rows,
       count(*) FILTER (NOT readable) AS n_unreadable,
       CASE WHEN n_rows = 0 THEN 'absent'
            WHEN n_unreadable > 0 THEN 'unreadable'
            WHEN count(DISTINCT date) < n_rows THEN 'repeated_date'
            ELSE 'accepted' END AS status
FROM (SELECT file_id, unnest(list_distinct(tickers)) AS ticker FROM panel_files)
LEFT JOIN panel_to_long USING (file_id, ticker)
GROUP BY file_id, ticker
