SELECT lower(scored_news.sentiment) AS old_sentiment, verdicts.sentiment AS new_sentiment, count(*) AS news_rows,
       avg(verdicts.sentiment_score) AS avg_new_score,
       count(*) FILTER (verdicts.sentiment_score >= 0.5) AS confident_rows
FROM scored_news JOIN verdicts USING (headline)
GROUP BY ALL
