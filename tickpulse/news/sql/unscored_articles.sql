FROM landings ANTI JOIN scored_news USING (article_id)
