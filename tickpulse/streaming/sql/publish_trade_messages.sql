-- Without payload, whose spacing and number spelling are free.
SELECT trade_id, ticker, price, volume,
       replace(strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time_text
FROM stored_trades
