SELECT ticker, strftime(time_bucket(INTERVAL 30 MINUTE, local_time), '%H:%M') AS slot_start,
       count(*) AS trades, sum(volume)::BIGINT AS total_volume,
       100 * sum(volume) / sum(sum(volume)) OVER (PARTITION BY ticker) AS volume_pct,
       100 * sum(sum(volume)) OVER (PARTITION BY ticker ORDER BY slot_start)
           / sum(sum(volume)) OVER (PARTITION BY ticker) AS cumulative_pct
FROM (SELECT *, event_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS local_time FROM timed_trades)
GROUP BY ticker, slot_start
