WITH runs AS (
    SELECT lower(trim(headline, ' ')) AS story, published_at::DATE AS news_date, source, min(published_at) AS ran_at
    FROM landings
    WHERE source IS NOT NULL AND published_at IS NOT NULL AND story <> ''
    GROUP BY ALL
),
delays AS (
    SELECT source, if(count(*) OVER story > 1, epoch(ran_at - min(ran_at) OVER story) / 60, NULL) AS delay
    FROM runs
    WINDOW story AS (PARTITION BY story, news_date)
)
SELECT source AS news_source, count(*) AS stories, count(delay) AS shared_stories,
       count(*) FILTER (delay = 0) AS first_to_publish, 100 * first_to_publish / nullif(shared_stories, 0) AS first_pct,
       avg(delay) AS avg_delay_minutes
FROM delays
GROUP BY source
