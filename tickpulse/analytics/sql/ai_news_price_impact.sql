WITH peaks AS (
    SELECT ticker, hour_start, max(close) AS peak FROM bars WHERE ticker IN ('NVDA', 'MSFT', 'AMZN') GROUP BY ALL
)
SELECT ticker, major_ai_event, count(*) AS hours, avg(change) AS avg_pct_change, avg(abs(change)) AS avg_abs_pct_change
FROM (
    SELECT this.ticker, 100 * (next.peak - this.peak) / this.peak AS change,
           (SELECT count(*) FROM sector_news WHERE sector_news.hour_start = this.hour_start) > 3 AS major_ai_event
    FROM peaks this
    JOIN peaks next ON next.ticker = this.ticker AND next.hour_start = this.hour_start + INTERVAL 1 HOUR
)
GROUP BY ALL
