SELECT ticker, date_diff('hour', moods.hour_start, hourly_moves.hour_start)::INTEGER AS lag_hours, count(*) AS pairs,
       if(count(DISTINCT mood) > 1 AND count(DISTINCT change) > 1, corr(mood, change), NULL) AS correlation
FROM (SELECT ticker, hour_start, avg(polarity) AS mood FROM news GROUP BY ALL) moods
JOIN hourly_moves USING (ticker)
WHERE lag_hours BETWEEN -4 AND 4
GROUP BY ALL
HAVING count(*) >= 3
