-- Every buy is paired with the sells whose shares have the same running numbers.
WITH latest AS (
    FROM stored_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY ingested_at DESC, ticker DESC, action DESC, price DESC, volume DESC, bid DESC, ask DESC, spread DESC,
                 trader_id DESC, trader_type DESC, order_type DESC, execution_latency_ms DESC, session DESC,
                 event_timestamp DESC
    ) = 1
),
lots AS (
    SELECT trader_id, upper(ticker) AS ticker, lower(action) AS side, price::DECIMAL(18, 8) AS price, volume,
           event_timestamp::DATE AS lot_date,
           sum(volume) OVER (
               PARTITION BY trader_id, upper(ticker), lower(action) ORDER BY event_timestamp, trade_id
           )::BIGINT AS last_share
    FROM latest
    WHERE price > 0 AND volume > 0 AND lower(action) IN ('buy', 'sell')
      AND ticker IS NOT NULL AND trader_id IS NOT NULL AND event_timestamp IS NOT NULL
),
changes AS (
    SELECT trader_id, ticker, lot_date AS trade_date, 0 AS closed, 0 AS profit,
           if(side = 'buy', volume, -volume) AS shares, price::DECIMAL(38, 8) * volume AS cost
    FROM lots
    UNION ALL
    SELECT trader_id, ticker, greatest(buy.lot_date, sell.lot_date),
           least(buy.last_share, sell.last_share)
               - greatest(buy.last_share - buy.volume, sell.last_share - sell.volume) AS paired,
           (sell.price - buy.price)::DECIMAL(38, 8) * paired, 0, -(sell.price + buy.price)::DECIMAL(38, 8) * paired
    FROM (FROM lots WHERE side = 'buy') buy
    JOIN (FROM lots WHERE side = 'sell') sell USING (trader_id, ticker)
    WHERE paired > 0
)
SELECT trader_id, ticker, trade_date, sum(closed)::BIGINT AS closed_volume,
       round(sum(profit), 4)::DOUBLE AS realized_profit,
       (sum(sum(shares)) OVER so_far)::BIGINT AS position, (sum(sum(cost)) OVER so_far)::DOUBLE AS open_cost
FROM changes
GROUP BY trader_id, ticker, trade_date
WINDOW so_far AS (PARTITION BY trader_id, ticker ORDER BY trade_date)
