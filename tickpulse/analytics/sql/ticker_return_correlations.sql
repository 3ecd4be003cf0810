FROM ticker_pairs WHERE shared_hours >= 5
