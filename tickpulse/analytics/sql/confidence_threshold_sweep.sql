SELECT threshold_pct, count(article_id) AS kept_rows,
       count(change) FILTER (sentiment IN ('positive', 'negative')) AS calls,
       count(*) FILTER (sentiment = fitting_sentiment) AS hits, 100 * hits / nullif(calls, 0) AS hit_pct
FROM (SELECT unnest([30, 40, 50, 60, 70, 80, 90]) AS threshold_pct)
LEFT JOIN any_news ON sentiment_score >= threshold_pct / 100
LEFT JOIN (FROM moves WHERE horizon_minutes = 60) USING (ticker, minute_start)
GROUP BY threshold_pct
