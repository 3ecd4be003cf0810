SELECT trade_id, ticker, action, price, volume, bid, ask, ask - bid AS spread_calculated, trader_id, trader_type,
       order_type, execution_latency_ms, session, event_timestamp, ingested_at, trade_date,
       hour(event_timestamp)::INTEGER AS trade_hour, minute(event_timestamp)::INTEGER AS trade_minute,
       price * volume AS trade_value
FROM trades
