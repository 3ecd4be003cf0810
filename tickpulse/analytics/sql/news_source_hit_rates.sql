SELECT source AS news_source, count(*) AS articles,
       count(soon.change) FILTER (sentiment IN ('positive', 'negative')) AS calls_1hr,
       count(*) FILTER (sentiment = soon.fitting_sentiment) AS hits_1hr,
       100 * hits_1hr / nullif(calls_1hr, 0) AS hit_pct_1hr,
       count(late.change) FILTER (sentiment IN ('positive', 'negative')) AS calls_4hr,
       count(*) FILTER (sentiment = late.fitting_sentiment) AS hits_4hr,
       100 * hits_4hr / nullif(calls_4hr, 0) AS hit_pct_4hr
FROM news
LEFT JOIN (FROM moves WHERE horizon_minutes = 60) soon USING (ticker, minute_start)
LEFT JOIN (FROM moves WHERE horizon_minutes = 240) late USING (ticker, minute_start)
GROUP BY source
