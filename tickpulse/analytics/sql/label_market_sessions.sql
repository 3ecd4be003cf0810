SELECT ticker, local_time::DATE AS local_date, market_session, count(*) AS total_trades,
       sum(volume)::BIGINT AS total_volume, count(*) FILTER (session IS DISTINCT FROM market_session) AS mislabelled_trades
FROM (
    SELECT *, event_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS local_time,
           CASE WHEN hour(local_time) BETWEEN 9 AND 15 THEN 'regular'
                WHEN hour(local_time) BETWEEN 4 AND 8 THEN 'pre_market' ELSE 'after_hours' END AS market_session
    FROM timed_trades
)
GROUP BY ALL
