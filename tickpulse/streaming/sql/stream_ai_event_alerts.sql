SELECT hour_start, count(*) AS ai_articles, list(arrived_at ORDER BY arrived_at)[4] AS triggered_at
FROM (SELECT hour_start, article_id, min(ingested_at) AS arrived_at FROM sector_news GROUP BY ALL)
WHERE hour_start IS NOT NULL
GROUP BY ALL
HAVING count(*) > 3
