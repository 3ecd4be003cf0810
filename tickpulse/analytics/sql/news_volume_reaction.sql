SELECT article_id, articles.ticker, published_at,
       count(*) FILTER (event_timestamp < published_at) AS trades_before,
       count(*) FILTER (event_timestamp >= published_at) AS trades_after,
       sum(if(event_timestamp < published_at, volume, 0))::BIGINT AS volume_before,
       sum(if(event_timestamp >= published_at, volume, 0))::BIGINT AS volume_after,
       sum(if(event_timestamp >= published_at AND trader_type = 'algo', volume, 0))::BIGINT AS algo_volume_after,
       volume_after / nullif(volume_before, 0) AS volume_ratio
FROM articles
LEFT JOIN timed_trades
  ON timed_trades.ticker = articles.ticker
 AND event_timestamp >= published_at - INTERVAL 15 MINUTE AND event_timestamp < published_at + INTERVAL 15 MINUTE
GROUP BY article_id, articles.ticker, published_at
