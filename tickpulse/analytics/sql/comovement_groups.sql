WITH RECURSIVE strong AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS partner
    FROM ticker_pairs
    WHERE shared_hours >= 6 AND correlation >= 0.7
),
reachable AS (
    SELECT ticker, ticker AS reached FROM timed_bars
    UNION SELECT reachable.ticker, partner FROM reachable JOIN strong ON strong.ticker = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM strong WHERE strong.ticker = reachable.ticker) AS links
FROM reachable
GROUP BY ticker
