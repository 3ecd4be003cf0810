SELECT *, 100 * (price - first(price) OVER article) / first(price) OVER article AS pct_change
FROM (
    SELECT article_id, targets.ticker, published_at, horizon_minutes,
           last(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS price, max(event_timestamp) AS price_time
    FROM (SELECT *, unnest([0, 5, 15, 60, 240]) AS horizon_minutes FROM articles) targets
    LEFT JOIN ticks
      ON ticks.ticker = targets.ticker
     AND event_timestamp BETWEEN published_at + to_minutes(horizon_minutes - 30) AND published_at + to_minutes(horizon_minutes)
    GROUP BY ALL
)
WINDOW article AS (PARTITION BY article_id, ticker, published_at ORDER BY horizon_minutes)
