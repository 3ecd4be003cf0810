SELECT ticker, count(*) AS minutes,
       if(count(DISTINCT imbalance) > 1 AND count(DISTINCT change) > 1, corr(change, imbalance), NULL) AS correlation,
       if(correlation IS NULL, NULL, regr_slope(change, imbalance)) AS slope
FROM (
    SELECT this.ticker, this.net_volume / this.total_volume AS imbalance, 100 * (next.close - this.close) / this.close AS change
    FROM bars this
    JOIN bars next ON next.ticker = this.ticker AND next.minute_start = this.minute_start + INTERVAL 1 MINUTE
)
GROUP BY ticker
