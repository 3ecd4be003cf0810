SELECT article_id, headline, ticker FROM landings JOIN default_tickers USING (headline)
