-- Without ingested_at, the time of the write.
SELECT * EXCLUDE (log_partition, log_offset, appended_at)
FROM sent_trades ANTI JOIN raw_trades USING (trade_id)
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY appended_at, log_partition, log_offset) = 1
