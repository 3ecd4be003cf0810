WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS titles
    FROM (
        SELECT DISTINCT lower(headline) AS title, ticker
        FROM landings JOIN ticker_keywords ON contains(lower(headline), keyword)
    )
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS titles_both, a.titles AS titles_a, b.titles AS titles_b,
       titles_both / (titles_a + titles_b - titles_both) AS jaccard
FROM mentions a JOIN mentions b ON a.title = b.title AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.titles, b.titles
