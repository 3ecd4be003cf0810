-- Without ingested_at, the time of the write.
SELECT * EXCLUDE (appended_at) FROM sent_trades
