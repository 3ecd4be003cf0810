FROM stored_trades
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY ingested_at, ticker NULLS FIRST, action NULLS FIRST, price NULLS FIRST, volume NULLS FIRST,
             bid NULLS FIRST, ask NULLS FIRST, spread NULLS FIRST, trader_id NULLS FIRST, trader_type NULLS FIRST,
             order_type NULLS FIRST, execution_latency_ms NULLS FIRST, session NULLS FIRST, event_timestamp NULLS FIRST
) = 1
