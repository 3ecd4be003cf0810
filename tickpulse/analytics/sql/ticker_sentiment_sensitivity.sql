SELECT *, if(correlation IS NULL, NULL, rank() OVER (ORDER BY round(abs(correlation), 6) DESC NULLS LAST))::INTEGER
              AS sensitivity_rank
FROM (
    SELECT ticker, count(*) AS articles,
           if(count(DISTINCT polarity) > 1 AND count(DISTINCT change) > 1, corr(change, polarity), NULL) AS correlation,
           if(correlation IS NULL, NULL, regr_slope(change, polarity)) AS slope
    FROM news JOIN moves USING (ticker, minute_start)
    WHERE horizon_minutes = 60
    GROUP BY ticker
    HAVING count(*) >= 5
)
