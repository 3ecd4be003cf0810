WITH sent AS (
    SELECT log_partition, log_offset, reason, field_name,
           map(list(field), list(if(kind = 'VARCHAR', text, NULL))) AS texts,
           map(list(field), list(if(regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d\d?)?'), text, NULL))) AS numbers,
           map(list(field), list(if(regexp_full_match(text, '-?\d+'), try_cast(text AS INTEGER), NULL))) AS counts
    FROM judged_messages JOIN message_fields USING (log_partition, log_offset)
    WHERE reason IS NOT NULL
    GROUP BY ALL
)
FROM (
    SELECT log_partition, log_offset, reason, field_name,
           texts['trade_id'] AS trade_id, texts['ticker'] AS ticker, texts['action'] AS action,
           numbers['price']::DOUBLE AS price, counts['volume'] AS volume, numbers['bid']::DOUBLE AS bid,
           numbers['ask']::DOUBLE AS ask, numbers['spread']::DOUBLE AS spread, texts['trader_id'] AS trader_id,
           texts['trader_type'] AS trader_type, texts['order_type'] AS order_type,
           counts['execution_latency_ms'] AS execution_latency_ms, texts['session'] AS session,
           if(regexp_matches(texts['event_timestamp'], 'T.*(Z|[+-]\d\d:\d\d)$'),
              try_cast(texts['event_timestamp'] AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL) AS event_timestamp
    FROM sent
)
WHERE trade_id IS NOT NULL AND ticker IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
  AND event_timestamp IS NOT NULL
