SELECT *, count(*) OVER (PARTITION BY trade_id) AS copies, event_timestamp::DATE AS trade_date
FROM stored_trades
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY ingested_at DESC, ticker DESC, action DESC, price DESC, volume DESC, bid DESC, ask DESC, spread DESC,
             trader_id DESC, trader_type DESC, order_type DESC, execution_latency_ms DESC, session DESC,
             event_timestamp DESC
) = 1
