SELECT ticker, hour_start, count(*) FILTER (age = 0) AS articles, sum(weight) AS total_weight,
       sum(if(polarity = 1, weight, 0)) AS positive_weight, sum(if(polarity = -1, weight, 0)) AS negative_weight,
       (positive_weight - negative_weight) / total_weight AS sentiment_index
FROM (
    SELECT ticker, points.hour_start, polarity, date_diff('hour', news.hour_start, points.hour_start) AS age,
           sentiment_score * pow(0.5, age / 6) AS weight
    FROM (SELECT DISTINCT ticker, hour_start FROM news) points
    JOIN news USING (ticker)
    WHERE news.hour_start <= points.hour_start
)
GROUP BY ticker, hour_start
