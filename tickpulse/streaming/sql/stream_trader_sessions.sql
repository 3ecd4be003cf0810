SELECT trader_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS trades,
       sum(volume)::BIGINT AS total_volume, sum(signed_volume)::BIGINT AS net_volume
FROM (
    SELECT *, count(*) FILTER (event_timestamp > previous + INTERVAL 5 MINUTE)
                  OVER (PARTITION BY trader_id ORDER BY event_timestamp) AS pauses
    FROM (
        SELECT *, lag(event_timestamp) OVER (PARTITION BY trader_id ORDER BY event_timestamp) AS previous
        FROM timed_trades
        WHERE trader_id IS NOT NULL
    )
)
GROUP BY trader_id, pauses
