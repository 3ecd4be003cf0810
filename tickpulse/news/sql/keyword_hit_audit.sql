SELECT rule_id, ticker, keyword, count(headline) AS hits, count(*) FILTER (whole) AS whole_word_hits,
       count(*) FILTER (won) AS wins, count(*) FILTER (won AND NOT whole) AS mid_word_wins
FROM ticker_keywords
LEFT JOIN (
    SELECT rule_id, headline, rule_id = min(rule_id) OVER (PARTITION BY article_id) AS won,
           regexp_matches(lower(headline), '(^|[^a-z0-9])' || regexp_escape(keyword) || '($|[^a-z0-9])') AS whole
    FROM landings JOIN ticker_keywords ON contains(lower(headline), keyword)
) USING (rule_id)
GROUP BY ALL
