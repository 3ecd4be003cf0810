SELECT trader_id, ticker, trade_date, count(*) AS trades, count_if(reverses)::BIGINT AS reversals,
       sum(volume * reverses::INTEGER)::BIGINT AS reversed_volume, 100 * reversals / count(*) AS reversal_pct
FROM (
    SELECT *, EXISTS (
        FROM timed_trades earlier
        WHERE earlier.trader_id = this.trader_id AND earlier.ticker = this.ticker
          AND sign(earlier.signed_volume) = -sign(this.signed_volume)
          AND earlier.event_timestamp BETWEEN this.event_timestamp - INTERVAL 60 SECOND AND this.event_timestamp
    ) AS reverses
    FROM timed_trades this
    WHERE action IN ('buy', 'sell')
)
GROUP BY trader_id, ticker, trade_date
HAVING reversals > 0
