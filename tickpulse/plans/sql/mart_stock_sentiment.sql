SELECT *,
       100 * (price_1hr_later - price_at_news) / price_at_news AS pct_change_1hr,
       100 * (price_4hr_later - price_at_news) / price_at_news AS pct_change_4hr,
       coalesce(MAP {'positive': 1, 'negative': -1}[sentiment] = sign(pct_change_1hr), false) AS sentiment_correct_1hr,
       coalesce(MAP {'positive': 1, 'negative': -1}[sentiment] = sign(pct_change_4hr), false) AS sentiment_correct_4hr
FROM (
    SELECT article_id, news.ticker, headline, source AS news_source, sentiment, sentiment_score,
           polarity AS sentiment_numeric, published_at,
           published_at::DATE AS news_date, hour(published_at)::INTEGER AS news_hour,
           bars.close AS price_at_news, bars.vwap AS vwap_at_news, bars.total_volume AS volume_at_news,
           (SELECT close FROM bars b WHERE b.ticker = news.ticker AND b.minute_start = news.minute_start + to_hours(1))
               AS price_1hr_later,
           (SELECT close FROM bars b WHERE b.ticker = news.ticker AND b.minute_start = news.minute_start + to_hours(4))
               AS price_4hr_later
    FROM news
    LEFT JOIN bars USING (ticker, minute_start)
)
