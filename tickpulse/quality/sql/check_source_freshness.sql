SELECT source_name, max_loaded_at,
       date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-03-11 20:03:00') / 1e6 AS age_seconds,
       CASE WHEN age_seconds <= warn_after THEN 'pass' WHEN age_seconds <= error_after THEN 'warn' ELSE 'error' END
           AS status
FROM (
    SELECT 'trades' AS source_name, 60 AS warn_after, 300 AS error_after, max(ingested_at) AS max_loaded_at
    FROM stored_trades
    UNION ALL SELECT 'news', 3600, 86400, max(ingested_at) FROM stored_news
)
