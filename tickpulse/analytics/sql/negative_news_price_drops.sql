SELECT horizon_minutes // 60 AS horizon_hours, sentiment, count(*) AS articles, count(*) FILTER (later < base) AS drops,
       100 * drops / count(*) AS drop_pct, avg(change) AS avg_pct_change
FROM news JOIN moves USING (ticker, minute_start)
WHERE horizon_minutes IN (60, 240)
GROUP BY horizon_minutes, sentiment
