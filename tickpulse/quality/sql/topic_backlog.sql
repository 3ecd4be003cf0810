SELECT log_partition, count(*) AS messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       count(*) FILTER (pending) AS pending_messages,
       min(log_offset) FILTER (pending) AS first_pending_offset,
       min(appended_at AT TIME ZONE 'UTC') FILTER (pending) AS pending_since
FROM (SELECT *, coalesce(appended_at > (SELECT max(ingested_at) FROM raw_trades), true) AS pending FROM trade_messages)
GROUP BY log_partition
