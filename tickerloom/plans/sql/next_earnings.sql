SELECT ticker, pos,
       CASE WHEN regexp_full_match(
                   earnings_date,
                   '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(left(earnings_date, 19) AS TIMESTAMP) END AS earnings_at
FROM earnings_calendar
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY pos) = 1
