SELECT ticker, date, close
FROM index_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
    AND isfinite(close)
