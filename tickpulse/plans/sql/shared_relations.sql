-- Relations that the other statements build on. Times are plain timestamps in UTC.
WITH stored_trades AS (
    SELECT * REPLACE (event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, ingested_at AT TIME ZONE 'UTC' AS ingested_at)
    FROM raw_trades
),
stored_news AS (
    SELECT * REPLACE (published_at AT TIME ZONE 'UTC' AS published_at, ingested_at AT TIME ZONE 'UTC' AS ingested_at)
    FROM scored_news
),
priced AS (
    SELECT * REPLACE (upper(ticker) AS ticker, lower(action) AS action, lower(trader_type) AS trader_type,
                      lower(order_type) AS order_type, lower(session) AS session),
           date_trunc('minute', event_timestamp) AS minute_start,
           date_trunc('hour', event_timestamp) AS hour_start,
           event_timestamp::DATE AS trade_date,
           CASE lower(action) WHEN 'buy' THEN volume WHEN 'sell' THEN -volume ELSE 0 END AS signed_volume
    FROM stored_trades
    WHERE price > 0 AND volume > 0
),
ticks AS (FROM priced WHERE ticker IS NOT NULL AND event_timestamp IS NOT NULL),
trades AS (FROM priced WHERE ticker IS NOT NULL AND trade_id IS NOT NULL),
timed_trades AS (FROM trades WHERE event_timestamp IS NOT NULL),
bars AS (
    SELECT ticker, minute_start, hour_start,
           first(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS open,
           max(price) AS high,
           min(price) AS low,
           last(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS close,
           sum(volume)::BIGINT AS total_volume,
           sum(price * volume) / sum(volume) AS vwap,
           count(*) AS trade_count,
           sum(signed_volume)::BIGINT AS net_volume
    FROM priced
    GROUP BY ALL
),
timed_bars AS (FROM bars WHERE ticker IS NOT NULL AND minute_start IS NOT NULL),
hours AS (
    SELECT ticker, hour_start,
           first(open ORDER BY minute_start) AS open,
           max(high) AS high,
           min(low) AS low,
           last(close ORDER BY minute_start) AS close,
           sum(total_volume)::BIGINT AS hour_volume,
           sum(net_volume)::BIGINT AS net_volume,
           count(*) AS minutes
    FROM bars
    GROUP BY ALL
),
judged_hours AS (
    SELECT *, hour_volume * sum(minutes) OVER history > 2 * sum(hour_volume * minutes) OVER history AS volume_spike
    FROM hours
    WINDOW history AS (PARTITION BY ticker)
),
hourly_moves AS (
    SELECT this.ticker, this.hour_start, ln(this.close / previous.close) AS log_return,
           100 * (this.close - previous.close) / previous.close AS change
    FROM hours this
    JOIN hours previous ON previous.ticker = this.ticker AND previous.hour_start = this.hour_start - INTERVAL 1 HOUR
),
ticker_pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_hours,
           if(count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1,
              corr(a.log_return, b.log_return), NULL) AS correlation
    FROM hourly_moves a
    JOIN hourly_moves b ON a.hour_start = b.hour_start AND a.ticker < b.ticker
    GROUP BY ALL
),
any_news AS (
    SELECT * REPLACE (upper(ticker) AS ticker, trim(headline, ' ') AS headline, lower(sentiment) AS sentiment),
           coalesce(MAP {'positive': 1, 'negative': -1}[stored_news.sentiment], 0) AS polarity,
           date_trunc('minute', published_at) AS minute_start,
           date_trunc('hour', published_at) AS hour_start
    FROM stored_news
    WHERE article_id IS NOT NULL AND headline IS NOT NULL
),
news AS (FROM any_news WHERE sentiment_score >= 0.5),
sector_news AS (
    FROM news
    WHERE ticker IN ('NVDA', 'MSFT', 'GOOGL', 'AMZN', 'META')
       OR regexp_matches(lower(headline), 'ai|artificial intelligence|anthropic')
),
articles AS (
    SELECT DISTINCT article_id, ticker, published_at FROM news WHERE ticker IS NOT NULL AND published_at IS NOT NULL
),
-- Each minute bar with the close a number of minutes later, where both exist.
moves AS (
    SELECT base.ticker, base.minute_start, horizon_minutes, base.close AS base, later.close AS later,
           100 * (later.close - base.close) / base.close AS change,
           CASE sign(later.close - base.close) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' END AS fitting_sentiment
    FROM (SELECT *, unnest([5, 15, 60, 240]) AS horizon_minutes FROM bars) base
    JOIN bars later
      ON later.ticker = base.ticker AND later.minute_start = base.minute_start + to_minutes(horizon_minutes)
),
landings AS (
    SELECT raw_id AS article_id, title AS headline,
           if(json_type(outlet, '$.name') = 'VARCHAR', outlet ->> '$.name', NULL) AS source,
           publishedat AT TIME ZONE 'UTC' AS published_at, extracted_at AT TIME ZONE 'UTC' AS extracted_at
    FROM (SELECT *, if(json_valid(source), source, NULL) AS outlet FROM landed_headlines)
    WHERE title IS NOT NULL
),
texts AS (SELECT headline FROM landings UNION SELECT headline FROM scored_news WHERE headline IS NOT NULL),
tones AS (
    SELECT headline, coalesce(sum(weight), 0) / 100 AS tone
    FROM texts
    LEFT JOIN (SELECT headline, unnest(regexp_extract_all(lower(headline), '[a-z]+')[:512]) AS term FROM texts)
        USING (headline)
    LEFT JOIN sentiment_terms USING (term)
    GROUP BY ALL
),
verdicts AS (
    SELECT headline, if(tone > 1, 'positive', if(tone < -1, 'negative', 'neutral')) AS sentiment,
           round(1 / list_sum([exp(logit - greatest(abs(tone), 1)) FOR logit IN [tone, -tone, 1]]), 4) AS sentiment_score
    FROM tones
),
default_tickers AS (
    -- The default keywords of each ticker, in order of precedence.
    SELECT headline, CASE
        WHEN regexp_matches(lower(headline), 'apple|iphone|ipad|mac|tim cook') THEN 'AAPL'
        WHEN regexp_matches(lower(headline), 'tesla|elon musk|electric vehicle|ev') THEN 'TSLA'
        WHEN regexp_matches(lower(headline), 'microsoft|azure|openai|copilot|bing') THEN 'MSFT'
        WHEN regexp_matches(lower(headline), 'google|alphabet|gemini|deepmind|waymo') THEN 'GOOGL'
        WHEN regexp_matches(lower(headline), 'amazon|aws|bezos|prime') THEN 'AMZN'
        WHEN regexp_matches(lower(headline), 'nvidia|jensen huang|gpu|cuda|chips') THEN 'NVDA'
        WHEN regexp_matches(lower(headline), 's&p|federal reserve|fed|inflation|interest rate|market') THEN 'SPY'
        WHEN regexp_matches(lower(headline), 'meta|facebook|instagram|whatsapp|zuckerberg|llama') THEN 'META'
        ELSE 'GENERAL' END AS ticker
    FROM texts
),
table_tickers AS (
    SELECT headline, min(rule_id) AS rule_id, coalesce(arg_min(ticker, rule_id), 'GENERAL') AS ticker
    FROM texts
    LEFT JOIN ticker_keywords ON contains(lower(headline), keyword)
    GROUP BY ALL
),
message_fields AS (
    SELECT *, json_type(body, '$.' || field) AS kind, json_extract_string(body, '$.' || field) AS text
    FROM (
        SELECT log_partition, log_offset, if(json_valid(payload), payload, NULL) AS body, unnest(range(14)) AS place,
               unnest(['trade_id', 'ticker', 'action', 'price', 'volume', 'bid', 'ask', 'spread', 'trader_id',
                       'trader_type', 'order_type', 'execution_latency_ms', 'session', 'event_timestamp']) AS field
        FROM trade_messages
    )
),
message_faults AS (
    SELECT log_partition, log_offset,
           bool_or(json_type(body) IS DISTINCT FROM 'OBJECT') AS not_object,
           arg_min(field, place) FILTER (kind IS NULL) AS missing,
           arg_min(field, place) FILTER (kind <> 'NULL' AND NOT CASE
               WHEN field IN ('price', 'bid', 'ask', 'spread') THEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               WHEN field IN ('volume', 'execution_latency_ms')
                   THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
               WHEN field = 'event_timestamp'
                   THEN regexp_matches(text, 'T.*(Z|[+-]\d\d:\d\d)$') AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
               ELSE kind = 'VARCHAR' END) AS mistyped
    FROM message_fields
    GROUP BY ALL
),
judged_messages AS (
    SELECT trade_messages.*,
           CASE WHEN not_object THEN 'not_object' WHEN missing IS NOT NULL THEN 'missing_key'
                WHEN mistyped IS NOT NULL THEN 'bad_value' END AS reason,
           if(not_object, NULL, coalesce(missing, mistyped)) AS field_name
    FROM trade_messages JOIN message_faults USING (log_partition, log_offset)
),
sent_trades AS (
    SELECT log_partition, log_offset, appended_at AT TIME ZONE 'UTC' AS appended_at,
           trade.* EXCLUDE (event_timestamp), trade.event_timestamp::TIMESTAMPTZ AT TIME ZONE 'UTC' AS event_timestamp
    FROM (
        SELECT *, from_json(if(reason IS NULL, payload, NULL), '{
            "trade_id": "VARCHAR", "ticker": "VARCHAR", "action": "VARCHAR", "price": "DOUBLE", "volume": "INTEGER",
            "bid": "DOUBLE", "ask": "DOUBLE", "spread": "DOUBLE", "trader_id": "VARCHAR", "trader_type": "VARCHAR",
            "order_type": "VARCHAR", "execution_latency_ms": "INTEGER", "session": "VARCHAR",
            "event_timestamp": "VARCHAR"}') AS trade
        FROM judged_messages
        WHERE reason IS NULL
    )
)
