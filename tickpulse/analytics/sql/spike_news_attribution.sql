SELECT spikes.ticker, spikes.hour_start, hour_volume,
       count(DISTINCT article_id) OVER (PARTITION BY spikes.ticker, spikes.hour_start) AS articles,
       article_id, sentiment_score, sentiment
FROM judged_hours spikes
LEFT JOIN news
  ON news.ticker = spikes.ticker AND news.hour_start BETWEEN spikes.hour_start - INTERVAL 1 HOUR AND spikes.hour_start
WHERE volume_spike AND spikes.ticker IS NOT NULL AND spikes.hour_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY spikes.ticker, spikes.hour_start ORDER BY sentiment_score DESC, article_id, sentiment NULLS FIRST
) = 1
