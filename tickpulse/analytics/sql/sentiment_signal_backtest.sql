WITH first_scorings AS (
    FROM news
    QUALIFY row_number() OVER (
        PARTITION BY article_id ORDER BY ingested_at, ticker NULLS FIRST, published_at NULLS FIRST, sentiment NULLS FIRST
    ) = 1
),
positions AS (
    SELECT *, unnest([15, 60, 240]) AS holding_minutes, if(sentiment = 'positive', 100, -100) AS side
    FROM first_scorings
    WHERE sentiment IN ('positive', 'negative') AND published_at IS NOT NULL
),
quotes AS (
    SELECT ticker, event_timestamp AS quoted_at, last(price ORDER BY trade_id NULLS FIRST, price) AS price
    FROM ticks
    GROUP BY ALL
)
SELECT sentiment, holding_minutes, count(*) AS positions,
       100 * count_if(side * (closed.price - opened.price) > 0)::BIGINT / count(*) AS win_pct,
       avg(side * (closed.price - opened.price) / opened.price) AS avg_gain_pct,
       avg(side * (opened.price - early.price) / early.price)
           FILTER (early.quoted_at >= published_at - INTERVAL 30 MINUTE) AS avg_missed_pct
FROM (SELECT *, ingested_at + to_minutes(holding_minutes) AS closed_at FROM positions) held
ASOF JOIN quotes opened ON opened.ticker = held.ticker AND opened.quoted_at <= ingested_at
ASOF JOIN quotes closed ON closed.ticker = held.ticker AND closed.quoted_at <= closed_at
ASOF LEFT JOIN quotes early ON early.ticker = held.ticker AND early.quoted_at <= published_at
WHERE opened.quoted_at >= ingested_at - INTERVAL 30 MINUTE AND closed.quoted_at >= closed_at - INTERVAL 30 MINUTE
GROUP BY ALL
