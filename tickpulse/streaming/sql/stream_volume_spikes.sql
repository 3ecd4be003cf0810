SELECT this.ticker, this.hour_start, this.hour_volume, count(*)::INTEGER AS baseline_hours,
       avg(past.hour_volume) AS baseline_volume, this.hour_volume / baseline_volume AS spike_ratio
FROM hours this
JOIN hours past
  ON past.ticker = this.ticker
 AND past.hour_start BETWEEN this.hour_start - INTERVAL 24 HOUR AND this.hour_start - INTERVAL 1 HOUR
GROUP BY this.ticker, this.hour_start, this.hour_volume
HAVING baseline_hours >= 3 AND this.hour_volume > 2 * baseline_volume
