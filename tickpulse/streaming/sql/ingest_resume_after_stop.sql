SELECT if(judged_messages.appended_at < TIMESTAMPTZ '2025-03-12 00:00:00+00', 1, 2) AS run_number, log_partition,
       count(*) - count(reason) AS rows_written, count(reason) AS rows_rejected,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM judged_messages
LEFT JOIN sent_trades USING (log_partition, log_offset)
GROUP BY ALL
