SELECT *, min(ingested_at) OVER article AS first_ingested_at, count(*) OVER article AS times_scored,
       count(DISTINCT lower(sentiment)) OVER article > 1 AS label_changed
FROM stored_news
WHERE article_id IS NOT NULL
WINDOW article AS (PARTITION BY article_id)
QUALIFY row_number() OVER (
    PARTITION BY article_id
    ORDER BY ingested_at DESC, ticker DESC, headline DESC, source DESC, published_at DESC, sentiment DESC,
             sentiment_score DESC
) = 1
