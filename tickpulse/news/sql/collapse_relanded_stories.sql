SELECT first(article_id ORDER BY extracted_at, article_id) AS article_id, trim(headline, ' ') AS headline,
       source AS news_source, published_at, count(*) AS landings,
       min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at
FROM landings
GROUP BY ALL
