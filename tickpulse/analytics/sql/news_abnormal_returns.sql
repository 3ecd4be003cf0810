WITH market AS (SELECT minute_start AS quoted_at, close FROM timed_bars WHERE ticker = 'SPY')
SELECT horizon_minutes, sentiment, count(*) AS articles, avg(excess) AS avg_abnormal_pct,
       stddev_samp(excess) AS stddev_abnormal_pct
FROM (
    SELECT horizon_minutes, sentiment, change - 100 * (at_end.close - at_start.close) / at_start.close AS excess
    FROM (FROM news JOIN moves USING (ticker, minute_start) WHERE ticker <> 'SPY')
    ASOF JOIN market at_start ON at_start.quoted_at <= minute_start
    ASOF JOIN market at_end ON at_end.quoted_at <= minute_start + to_minutes(horizon_minutes)
)
GROUP BY ALL
