SELECT source_name, lag(ingested_at) OVER (PARTITION BY source_name ORDER BY ingested_at) AS last_load_at,
       ingested_at AS next_load_at, date_diff('microsecond', last_load_at, next_load_at) / 1e6 AS gap_seconds,
       if(gap_seconds > error_after, 'error', 'warn') AS status
FROM (
    SELECT 'trades' AS source_name, 60 AS warn_after, 300 AS error_after, ingested_at FROM stored_trades
    UNION SELECT 'news', 3600, 86400, ingested_at FROM stored_news
)
QUALIFY gap_seconds > warn_after
