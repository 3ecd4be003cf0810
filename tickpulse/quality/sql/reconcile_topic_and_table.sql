WITH sent AS (
    SELECT trade_id, count(*) AS messages, min(appended_at) AS first_sent_at
    FROM sent_trades WHERE trade_id IS NOT NULL GROUP BY ALL
),
altered AS (
    SELECT trade_id
    FROM stored_trades t
    ANTI JOIN sent_trades s
      ON s.trade_id = t.trade_id AND s.price IS NOT DISTINCT FROM t.price AND s.volume IS NOT DISTINCT FROM t.volume
)
SELECT trade_id, messages, coalesce(copies, 0) AS table_rows, CASE
           WHEN copies IS NULL AND first_sent_at > (SELECT max(ingested_at) FROM stored_trades) THEN 'pending'
           WHEN copies IS NULL THEN 'lost'
           WHEN trade_id IN (FROM altered) THEN 'altered'
           WHEN copies > messages THEN 'repeated'
       END AS status
FROM sent
LEFT JOIN (SELECT trade_id, count(*) AS copies FROM stored_trades GROUP BY ALL) USING (trade_id)
WHERE status IS NOT NULL
