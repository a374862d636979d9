"""SQL statements (DuckDB dialect) stating what several jobs return, over views
named after the input tables. Tests compare each job with its statement.

The log decoder mirrors the permissive wire parse: payload bytes as UTF-8
(an invalid byte becomes U+FFFD), one JSON object, each field taken only when
its JSON type fits (integers for ids and times, numbers for price and
quantity, a string for the symbol).
"""

# Decoded log records: partition, offset, timestamp, the six trade fields, and
# the usability flags of complete and aggregatable trades.
DECODED_LOG = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN value IS NULL THEN NULL
              WHEN try(decode(value)) IS NOT NULL THEN decode(value)
              ELSE replace(replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', '""" + "�" + r"""', 'g'),
                                   '\x22', '"'), '\x5C', '\') END AS txt
  FROM trade_log),
parsed AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM raw),
decoded AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.trade_id') AS BIGINT) END AS trade_id,
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.quantity') AS DOUBLE) END AS quantity,
    CASE WHEN json_type(j, '$.event_time_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_time_ms') AS BIGINT) END AS event_time_ms,
    CASE WHEN json_type(j, '$.trade_time_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.trade_time_ms') AS BIGINT) END AS trade_time_ms
  FROM parsed),
flagged AS (
  SELECT *,
    coalesce(trade_id IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
      AND trade_time_ms >= 946684800000 AND trade_time_ms < 4102444800000, false) AS aggregatable,
    coalesce(trade_id IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
      AND trade_time_ms >= 946684800000 AND trade_time_ms < 4102444800000
      AND event_time_ms >= 946684800000 AND event_time_ms < 4102444800000, false) AS complete,
    (isnan(price) OR TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) IS NOT NULL)
      AND (isnan(quantity) OR TRY_CAST(CAST(quantity AS VARCHAR) AS DECIMAL(20,8)) IS NOT NULL) AS storable
  FROM decoded),
candle_trades AS (
  SELECT symbol, trade_id, trade_time_ms,
         TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) AS price,
         TRY_CAST(CAST(quantity AS VARCHAR) AS DECIMAL(20,8)) AS quantity
  FROM flagged WHERE aggregatable AND storable)
"""


def _candles_over(width_ms: int) -> str:
    return f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {width_ms}) * 1000) AS window_end, symbol,
       first(price ORDER BY trade_time_ms, trade_id, price NULLS FIRST) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time_ms, trade_id, price NULLS FIRST) AS close_price,
       sum(quantity) AS total_volume, count(*) AS trade_count
FROM (SELECT *, trade_time_ms - (trade_time_ms % {width_ms}) AS ws FROM candle_trades)
GROUP BY symbol, ws
"""


# OHLCV candles per symbol and epoch-aligned 5 s / 1 min / 1 h window.
CANDLES_5S = DECODED_LOG + _candles_over(5000)
CANDLES_1M = DECODED_LOG + _candles_over(60000)
CANDLES_1H = DECODED_LOG + _candles_over(3600000)

# 10 s candles starting every 5 s: each trade counted in its two windows.
CANDLES_SLIDING = DECODED_LOG + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, symbol,
       first(price ORDER BY trade_time_ms, trade_id, price NULLS FIRST) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time_ms, trade_id, price NULLS FIRST) AS close_price,
       sum(quantity) AS total_volume, count(*) AS trade_count
FROM (SELECT t.*, t.trade_time_ms - (t.trade_time_ms % 5000) - k.k * 5000 AS ws
      FROM candle_trades t, (VALUES (0), (1)) AS k(k))
GROUP BY symbol, ws
"""

# Plain mean price, volume and count per symbol and 5 s window.
AVERAGE_PRICE_BARS = DECODED_LOG + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, symbol,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price, sum(quantity) AS total_volume, count(*) AS trade_count
FROM (SELECT *, trade_time_ms - (trade_time_ms % 5000) AS ws FROM candle_trades)
GROUP BY symbol, ws
"""

# One summary row per symbol over the whole log.
SYMBOL_SESSION_SUMMARY = DECODED_LOG + """
SELECT symbol, min(trade_time_ms) AS first_trade_ms, max(trade_time_ms) AS last_trade_ms,
       first(price ORDER BY trade_time_ms, trade_id, price NULLS FIRST) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time_ms, trade_id, price NULLS FIRST) AS close_price,
       sum(quantity) AS total_volume, count(*) AS trade_count
FROM candle_trades GROUP BY symbol
"""

# Decoded records, and those kept by the complete / aggregatable filters.
DECODE_WIRE_RECORDS = DECODED_LOG + """
SELECT "partition", "offset", trade_id, symbol, price, quantity, event_time_ms, trade_time_ms FROM decoded
"""
COMPLETE_TRADES = DECODED_LOG + """
SELECT "partition", "offset", trade_id, symbol, price, quantity, event_time_ms, trade_time_ms FROM flagged WHERE complete
"""
AGGREGATABLE_TRADES = DECODED_LOG + """
SELECT "partition", "offset", trade_id, symbol, price, quantity, event_time_ms, trade_time_ms FROM flagged WHERE aggregatable
"""

# Exact instants of the epoch-millisecond fields of complete trades.
TRADE_TIMESTAMPS = DECODED_LOG + """
SELECT "partition", "offset", event_time_ms, trade_time_ms,
       make_timestamp(event_time_ms * 1000) AS event_time, make_timestamp(trade_time_ms * 1000) AS trade_time
FROM flagged WHERE complete
"""

# Storage decimals of complete, storable trades.
CONFORM_STORAGE_TYPES = DECODED_LOG + """
SELECT "partition", "offset", TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) AS price,
       TRY_CAST(CAST(quantity AS VARCHAR) AS DECIMAL(20,8)) AS quantity
FROM flagged WHERE complete AND storable
"""

# Per-partition offsets, arrival span and unusable records.
LOG_PARTITION_SUMMARY = DECODED_LOG + """
SELECT "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE trade_id IS NULL AND symbol IS NULL AND price IS NULL AND quantity IS NULL
                        AND event_time_ms IS NULL AND trade_time_ms IS NULL) AS unreadable,
       count(*) FILTER (WHERE NOT complete) AS incomplete
FROM flagged GROUP BY "partition"
"""

# Lateness of arrival per symbol.
LATE_ARRIVAL_PROFILE = DECODED_LOG + """
SELECT symbol, count(*) AS records,
       count(*) FILTER (WHERE lag_ms > 10000) AS late_10s, count(*) FILTER (WHERE lag_ms > 60000) AS late_60s,
       count(*) FILTER (WHERE lag_ms > 600000) AS late_600s, max(lag_ms) AS max_lag_ms
FROM (SELECT *, epoch_us("timestamp") // 1000 - trade_time_ms AS lag_ms FROM flagged WHERE aggregatable)
GROUP BY symbol
"""

# Event time minus trade time, bucketed.
EXCHANGE_DELAY_HISTOGRAM = DECODED_LOG + """
SELECT symbol, CASE WHEN d < 0 THEN 'negative' WHEN d < 10 THEN '0-9' WHEN d < 50 THEN '10-49'
                    WHEN d < 100 THEN '50-99' WHEN d < 1000 THEN '100-999' ELSE '1000+' END AS bucket,
       count(*) AS trades
FROM (SELECT *, event_time_ms - trade_time_ms AS d FROM flagged WHERE complete) GROUP BY ALL
"""

# Missing runs of trade ids per symbol.
TRADE_ID_GAPS = DECODED_LOG + """
SELECT symbol, trade_id + 1 AS gap_first, nxt - 1 AS gap_last, nxt - trade_id - 1 AS missing
FROM (SELECT symbol, trade_id, lead(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS nxt
      FROM (SELECT DISTINCT symbol, trade_id FROM flagged WHERE complete))
WHERE nxt - trade_id > 1
"""

# Trades delivered more than once.
DUPLICATE_WIRE_RECORDS = DECODED_LOG + """
SELECT symbol, trade_id, count(*) AS copies,
       count(DISTINCT (CASE WHEN isnan(price) THEN 'nan' ELSE CAST(price AS VARCHAR) END,
                       CASE WHEN isnan(quantity) THEN 'nan' ELSE CAST(quantity AS VARCHAR) END,
                       event_time_ms, trade_time_ms)) = 1 AS identical,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM flagged WHERE complete GROUP BY symbol, trade_id HAVING count(*) >= 2
"""

# Dashboard and audit queries over the stored tables.
LATEST_TRADES = """
SELECT CAST(row_number() OVER (ORDER BY trade_time DESC NULLS LAST, trade_id DESC NULLS LAST, symbol ASC NULLS LAST,
       processed_at DESC NULLS LAST, price NULLS LAST, quantity NULLS LAST, event_time_ms NULLS LAST,
       trade_time_ms NULLS LAST, event_time NULLS LAST) AS INTEGER) AS position,
       trade_id, symbol, price, quantity, trade_time, processed_at
FROM trade_store
ORDER BY position LIMIT 50
"""
LATEST_TRADES_FOR_SYMBOL = LATEST_TRADES.replace("FROM trade_store", "FROM trade_store WHERE symbol = 'ZELUSDX'")

LATEST_CANDLES = """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC NULLS LAST, symbol ASC NULLS LAST, processed_at DESC NULLS LAST,
       trade_count DESC NULLS LAST, window_end NULLS LAST, open_price NULLS LAST, high_price NULLS LAST,
       low_price NULLS LAST, close_price NULLS LAST, total_volume NULLS LAST) AS INTEGER) AS position, *
FROM kline_store
ORDER BY position LIMIT 100
"""

TRADE_STORE_DUPLICATES = """
SELECT symbol, trade_id, count(*) AS copies,
       count(DISTINCT (price, quantity, event_time_ms, trade_time_ms, event_time, trade_time)) AS versions,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM trade_store GROUP BY symbol, trade_id HAVING count(*) >= 2
"""

KLINE_STORE_CONFLICTS = """
SELECT symbol, window_start, count(*) AS copies,
       count(DISTINCT (window_end, open_price, high_price, low_price, close_price, total_volume, trade_count)) AS versions,
       min(trade_count) AS min_trade_count, max(trade_count) AS max_trade_count,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM kline_store GROUP BY symbol, window_start HAVING count(*) >= 2
"""

KLINE_STORE_COMPACTION = """
SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price, total_volume, trade_count, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY trade_count DESC, processed_at DESC,
             window_end NULLS LAST, open_price NULLS LAST, high_price NULLS LAST, low_price NULLS LAST,
             close_price NULLS LAST, total_volume NULLS LAST) AS rn FROM kline_store)
WHERE rn = 1
"""

TRADE_STORE_DEDUP = """
SELECT trade_id, symbol, price, quantity, event_time_ms, trade_time_ms, event_time, trade_time, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY processed_at, price NULLS LAST,
             quantity NULLS LAST, event_time_ms NULLS LAST, trade_time_ms NULLS LAST, event_time NULLS LAST,
             trade_time NULLS LAST) AS rn FROM trade_store)
WHERE rn = 1
"""

CANDLE_GAPS = """
SELECT symbol, ws + INTERVAL 5 SECOND AS gap_start, nxt AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(ws)) // 5000000 - 1 AS BIGINT) AS missing_windows
FROM (SELECT symbol, ws, lead(ws) OVER (PARTITION BY symbol ORDER BY ws) AS nxt
      FROM (SELECT DISTINCT symbol, window_start AS ws FROM kline_store))
WHERE epoch_us(nxt) - epoch_us(ws) > 5000000
"""

CANDLES_FROM_TRADE_STORE = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY processed_at, price NULLS LAST,
                 quantity NULLS LAST) AS rn FROM trade_store WHERE trade_time_ms IS NOT NULL) WHERE rn = 1)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, symbol,
       first(price ORDER BY trade_time_ms, trade_id, price NULLS FIRST) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time_ms, trade_id, price NULLS FIRST) AS close_price,
       sum(quantity) AS total_volume, count(*) AS trade_count
FROM (SELECT *, trade_time_ms - (trade_time_ms % 5000) AS ws FROM firsts)
GROUP BY symbol, ws
"""

LATEST_QUOTE_PER_SYMBOL = """
SELECT symbol, trade_id, price, trade_time, trade_count FROM (
  SELECT *, count(*) OVER (PARTITION BY symbol) AS trade_count,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC, trade_id DESC, processed_at DESC,
                            price NULLS LAST, quantity NULLS LAST, event_time_ms NULLS LAST, trade_time_ms NULLS LAST,
                            event_time NULLS LAST) AS rn
  FROM trade_store) WHERE rn = 1
"""

FEED_RECONNECT_REPLAYS = """
SELECT arg_min(recv_id, (received_at, recv_id)) AS first_recv_id, count(*) AS copies,
       count(DISTINCT conn_id) AS connections,
       CAST((epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000 AS BIGINT) AS span_ms
FROM feed_messages GROUP BY value HAVING count(*) >= 2
"""

# Records and exact distinct trade ids per symbol and hour.
APPROX_DISTINCT_TRADES = DECODED_LOG + """
SELECT symbol, make_timestamp((trade_time_ms - trade_time_ms % 3600000) * 1000) AS hour_start,
       count(*) AS records, count(DISTINCT trade_id) AS distinct_trades
FROM flagged WHERE complete GROUP BY ALL
"""

# 5 s, 1 min and 1 h candles in one output, tagged with the interval.
CANDLES_MULTI_INTERVAL = (
    DECODED_LOG + "SELECT 5 AS interval_s, * FROM (" + _candles_over(5000) + ")"
    + " UNION ALL SELECT 60 AS interval_s, * FROM (" + _candles_over(60000) + ")"
    + " UNION ALL SELECT 3600 AS interval_s, * FROM (" + _candles_over(3600000) + ")")

# Settled 5 s candles rolled up to minutes.
CANDLE_ROLLUP_1M = """
WITH settled AS (""" + KLINE_STORE_COMPACTION + """)
SELECT make_timestamp(m * 1000) AS window_start, make_timestamp((m + 60000) * 1000) AS window_end, symbol,
       first(open_price ORDER BY window_start) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY window_start) AS close_price,
       sum(total_volume) AS total_volume, sum(trade_count) AS trade_count
FROM (SELECT *, epoch_us(window_start) // 1000 - (epoch_us(window_start) // 1000) % 60000 AS m FROM settled)
GROUP BY symbol, m
"""

# Rule breaches of stored candles, one row per row and rule.
KLINE_STORE_CHECK = """
SELECT window_start, symbol, processed_at, rule FROM (
  SELECT window_start, symbol, processed_at, 'window' AS rule FROM kline_store
   WHERE epoch_us(window_start) % 5000000 <> 0 OR epoch_us(window_end) <> epoch_us(window_start) + 5000000
  UNION ALL
  SELECT window_start, symbol, processed_at, 'range' FROM kline_store
   WHERE (low_price > high_price) IS TRUE
      OR (open_price < low_price) IS TRUE OR (open_price > high_price) IS TRUE
      OR (close_price < low_price) IS TRUE OR (close_price > high_price) IS TRUE
  UNION ALL
  SELECT window_start, symbol, processed_at, 'count' FROM kline_store WHERE trade_count IS NULL OR trade_count < 1
  UNION ALL
  SELECT window_start, symbol, processed_at, 'volume' FROM kline_store WHERE total_volume IS NULL OR total_volume < 0
  UNION ALL
  SELECT window_start, symbol, processed_at, 'missing' FROM kline_store
   WHERE open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL)
"""

# Settled candles of the hot symbol in one hour, oldest first.
SYMBOL_CANDLES_RANGE = """
SELECT window_start, window_end, open_price, high_price, low_price, close_price, total_volume, trade_count
FROM (""" + KLINE_STORE_COMPACTION + """)
WHERE symbol = 'ZELUSDX' AND window_start >= TIMESTAMP '2025-06-02 09:00:00' AND window_start < TIMESTAMP '2025-06-02 10:00:00'
"""

# The newest stored trade (one row, nulls when the table is empty).
LATEST_QUOTE = """
SELECT max(symbol) AS symbol, max(trade_id) AS trade_id, max(price) AS price, max(trade_time) AS trade_time
FROM (""" + LATEST_TRADES.replace("LIMIT 50", "LIMIT 1") + """)
"""

# The newest 100 candles numbered oldest first.
_CHART_ROWS = "(SELECT CAST(count(*) OVER () + 1 - position AS INTEGER) AS pos, * FROM (" + LATEST_CANDLES + "))"
CANDLESTICK_SERIES = ("SELECT pos AS position, window_start, symbol, open_price, high_price, low_price, close_price FROM "
                      + _CHART_ROWS)
VOLUME_SERIES = "SELECT pos AS position, window_start, symbol, total_volume FROM " + _CHART_ROWS
TRADE_COUNT_SERIES = "SELECT pos AS position, window_start, symbol, trade_count FROM " + _CHART_ROWS

# Headline texts of the hot symbol.
HEADLINE = """
SELECT 'ZELUSDX' AS symbol,
       coalesce(format('{:,.2f}', CAST(max(price) AS DOUBLE)), 'No Data') AS price_text,
       coalesce(strftime(max(trade_time), '%Y-%m-%d %H:%M:%S.%f'), 'No Data') AS time_text
FROM (""" + LATEST_TRADES_FOR_SYMBOL.replace("LIMIT 50", "LIMIT 1") + """)
"""

# The arrival-slice rule: slices of 5 s append time, each slice's watermark is
# the largest usable trade time of earlier slices minus the delay; a trade is
# judged by the watermark of the slice before its own (`closed`).
_SLICED = DECODED_LOG.rstrip() + """,
sliced AS (SELECT *, epoch_us("timestamp") // 1000 // 5000 AS slice FROM flagged),
per_slice AS (SELECT slice, count(*) AS input_records,
                     max(CASE WHEN aggregatable THEN trade_time_ms END) AS smax FROM sliced GROUP BY slice),
marks AS (SELECT slice, input_records, smax,
                 max(smax) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
                 max(smax) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS closed,
                 row_number() OVER (ORDER BY slice) - 1 AS batch_index FROM per_slice),
judged AS (SELECT s.*, m.closed, m.batch_index, s.trade_time_ms - s.trade_time_ms % 5000 + 5000 AS wend
           FROM sliced s JOIN marks m USING (slice) WHERE s.aggregatable AND s.storable)
"""

# Trades the 5 s candle stream drops as late.
STREAM_LATE_TRADES = _SLICED + """
SELECT "partition", "offset", symbol, trade_id, trade_time_ms, closed - 10000 AS watermark_ms, batch_index
FROM judged WHERE wend <= closed - 10000
"""

# Per-slice outcome of the 5 s candle stream, plus the final no-data batch.
STREAM_BATCH_REPORT = _SLICED + """,
candles AS (SELECT symbol, wend FROM judged WHERE closed IS NULL OR wend > closed - 10000 GROUP BY symbol, wend),
final AS (SELECT count(*) AS n, max(smax) - 10000 AS w FROM marks),
emitted AS (
  SELECT coalesce((SELECT min(m.batch_index) FROM marks m WHERE m.prior - 10000 >= c.wend), (SELECT n FROM final)) AS batch_index
  FROM candles c WHERE c.wend <= (SELECT w FROM final)),
rows AS (
  SELECT batch_index, input_records, prior - 10000 AS watermark_ms FROM marks
  UNION ALL SELECT n, 0, w FROM final)
SELECT r.batch_index, CAST(r.input_records AS BIGINT) AS input_records,
       CAST((SELECT count(*) FROM judged j WHERE j.batch_index = r.batch_index AND j.wend <= j.closed - 10000) AS BIGINT) AS late_dropped,
       r.watermark_ms,
       CAST((SELECT count(*) FROM emitted e WHERE e.batch_index = r.batch_index) AS BIGINT) AS candles_written,
       CASE WHEN (SELECT count(*) FROM emitted e WHERE e.batch_index = r.batch_index) = 0 THEN 'no data' ELSE 'written' END AS outcome
FROM rows r
"""

# Late drops and emitted, short and missing candles under six watermark delays.
WATERMARK_SENSITIVITY = _SLICED + """,
delays(d) AS (VALUES (0), (5), (10), (30), (60), (300)),
top AS (SELECT max(smax) AS t FROM marks),
per_window AS (
  SELECT d.d, j.symbol, j.wend, count(*) AS n,
         count(*) FILTER (WHERE j.closed IS NULL OR j.wend > j.closed - d.d * 1000) AS k
  FROM judged j, delays d GROUP BY d.d, j.symbol, j.wend)
SELECT CAST(d AS INTEGER) AS delay_s, CAST(sum(n - k) AS BIGINT) AS late_dropped,
       CAST(count(*) FILTER (WHERE k > 0 AND wend <= (SELECT t FROM top) - d * 1000) AS BIGINT) AS candles_emitted,
       CAST(count(*) FILTER (WHERE k > 0 AND k < n AND wend <= (SELECT t FROM top) - d * 1000) AS BIGINT) AS candles_short,
       CAST(count(*) FILTER (WHERE k = 0 AND wend <= (SELECT t FROM top) - d * 1000) AS BIGINT) AS candles_missing
FROM per_window GROUP BY d
"""

# Candle counts, largest delay and late emissions per symbol (the medians are
# approximate, so only the exact columns are stated).
CANDLE_EMIT_DELAY_EXACT = """
SELECT symbol, count(*) AS candles, max(d) AS max_delay_ms, count(*) FILTER (WHERE d > 60000) AS late_60s
FROM (SELECT *, CAST(floor((epoch_us(processed_at) - epoch_us(window_end)) / 1000.0) AS BIGINT) AS d FROM kline_store)
GROUP BY symbol
"""

def _stream_candles(width_ms: int, slide_ms: int, closed_only: bool = True) -> str:
    """Candles of the streaming rule for windows of ``width_ms`` starting every
    ``slide_ms``: each (trade, window) pair is judged by its slice's watermark;
    with ``closed_only`` only windows ending at or before the final watermark."""
    pairs = width_ms // slide_ms
    final = "AND wend <= (SELECT max(smax) - 10000 FROM marks)" if closed_only else ""
    return _SLICED + f""",
pairs AS (
  SELECT j.*, j.trade_time_ms - j.trade_time_ms % {slide_ms} - k.k * {slide_ms} AS ws
  FROM judged j, range({pairs}) AS k(k)),
kept AS (SELECT *, ws + {width_ms} AS pend FROM pairs WHERE closed IS NULL OR ws + {width_ms} > closed - 10000)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp(pend * 1000) AS window_end, symbol,
       first(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) ORDER BY trade_time_ms, trade_id,
             TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) NULLS FIRST) AS open_price,
       max(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8))) AS high_price,
       min(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8))) AS low_price,
       last(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) ORDER BY trade_time_ms, trade_id,
            TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) NULLS FIRST) AS close_price,
       sum(TRY_CAST(CAST(quantity AS VARCHAR) AS DECIMAL(20,8))) AS total_volume, count(*) AS trade_count
FROM kept WHERE true {final.replace('wend', 'pend')}
GROUP BY symbol, ws, pend
"""


# Streamed candles apart from their open emit time (processed_at): 5 s, 1 min,
# sliding 10 s every 5 s, and the update-mode table (open windows included).
STREAM_CANDLES_5S_MEASURES = _stream_candles(5000, 5000)
STREAM_CANDLES_1M_MEASURES = _stream_candles(60000, 60000)
STREAM_CANDLES_SLIDING_MEASURES = _stream_candles(10000, 5000)
STREAM_KLINE_UPSERT_MEASURES = _stream_candles(5000, 5000, closed_only=False)

# Streamed average-price bars apart from their emit time: the exact mean of the
# kept trades' 8-decimal prices, rounded half away from zero to 8 places
# (computed on integer hundred-millionths to stay exact).
STREAM_AVERAGE_PRICE_BARS_MEASURES = _SLICED + """,
kept AS (
  SELECT *, trade_time_ms - trade_time_ms % 5000 AS ws,
         CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) * 100000000 AS HUGEINT) AS p_units,
         TRY_CAST(CAST(quantity AS VARCHAR) AS DECIMAL(20,8)) AS q
  FROM judged WHERE closed IS NULL OR wend > closed - 10000),
bars AS (
  SELECT symbol, ws, sum(p_units) AS s, count(p_units) AS c, sum(q) AS total_volume, count(*) AS trade_count
  FROM kept WHERE ws + 5000 <= (SELECT max(smax) - 10000 FROM marks) GROUP BY symbol, ws)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, symbol,
       CAST(CASE WHEN c = 0 THEN NULL
                 WHEN s >= 0 THEN (2 * s + c) // (2 * c)
                 ELSE -((2 * (-s) + c) // (2 * c)) END AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS avg_price,
       total_volume, trade_count
FROM bars
"""

# Keys where settled stored candles and candles rebuilt from stored trades disagree.
CANDLE_RECONCILIATION = """
WITH s AS (""" + KLINE_STORE_COMPACTION + """), r AS (""" + CANDLES_FROM_TRADE_STORE + """)
SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s.window_start, r.window_start) AS window_start,
       CASE WHEN r.symbol IS NULL THEN 'only_store' WHEN s.symbol IS NULL THEN 'only_trades' ELSE 'differs' END AS status,
       s.trade_count AS stored_count, r.trade_count AS rebuilt_count
FROM s FULL OUTER JOIN r ON s.symbol = r.symbol AND s.window_start = r.window_start
WHERE r.symbol IS NULL OR s.symbol IS NULL
   OR NOT (s.open_price IS NOT DISTINCT FROM r.open_price AND s.high_price IS NOT DISTINCT FROM r.high_price
           AND s.low_price IS NOT DISTINCT FROM r.low_price AND s.close_price IS NOT DISTINCT FROM r.close_price
           AND s.total_volume IS NOT DISTINCT FROM r.total_volume AND s.trade_count IS NOT DISTINCT FROM r.trade_count)
"""

# The candle table after merging fresh 5 s candles from the log, apart from the
# new rows' write time: settled stored candles, replaced or joined by every
# fresh candle whose volume fits DECIMAL(20,8).
KLINE_UPSERT_MEASURES = DECODED_LOG.rstrip() + """,
fresh AS (SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price,
                 TRY_CAST(total_volume AS DECIMAL(20,8)) AS total_volume, trade_count
          FROM (""" + _candles_over(5000) + """)
          WHERE total_volume IS NULL OR TRY_CAST(total_volume AS DECIMAL(20,8)) IS NOT NULL),
settled AS (""" + KLINE_STORE_COMPACTION + """)
SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price, total_volume, trade_count
FROM settled s WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = s.symbol AND f.window_start = s.window_start)
UNION ALL
SELECT * FROM fresh
"""

# The trades table after merging clean trades from the log, apart from the new
# rows' write time: settled stored trades, plus each new key's earliest-arriving
# clean record.
TRADE_STORE_MERGE_MEASURES = DECODED_LOG.rstrip() + """,
clean AS (
  SELECT symbol, trade_id, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(20,8)) AS price,
         TRY_CAST(CAST(quantity AS VARCHAR) AS DECIMAL(20,8)) AS quantity, event_time_ms, trade_time_ms,
         make_timestamp(event_time_ms * 1000) AS event_time, make_timestamp(trade_time_ms * 1000) AS trade_time,
         "timestamp", "partition", "offset"
  FROM flagged WHERE complete AND storable),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY "timestamp", "partition", "offset") AS rn
                 FROM clean) WHERE rn = 1),
settled AS (""" + TRADE_STORE_DEDUP + """)
SELECT trade_id, symbol, price, quantity, event_time_ms, trade_time_ms, event_time, trade_time FROM settled
UNION ALL
SELECT trade_id, symbol, price, quantity, event_time_ms, trade_time_ms, event_time, trade_time FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM settled s WHERE s.symbol = f.symbol AND s.trade_id = f.trade_id)
"""

# Job name -> statement, for the jobs whose result SQL states exactly.
SUSPECT_PRICES = DECODED_LOG + """
, priced AS (SELECT *, trade_time_ms // 60000 AS minute FROM flagged WHERE aggregatable AND NOT isnan(price)),
ranked AS (
  SELECT symbol, minute, price, row_number() OVER (PARTITION BY symbol, minute ORDER BY price) AS nth,
         count(*) OVER (PARTITION BY symbol, minute) AS n
  FROM priced WHERE price > 0),
medians AS (SELECT symbol, minute, price AS median_price FROM ranked WHERE nth = (n + 1) // 2)
SELECT "partition", "offset", symbol, trade_id, trade_time_ms, price, median_price
FROM priced LEFT JOIN medians USING (symbol, minute)
WHERE price <= 0 OR price < median_price / 2 OR price > median_price * 2
"""

# Runs of consecutive trade ids at one time.
TAKER_ORDERS = "WITH settled AS (" + TRADE_STORE_DEDUP + """),
marked AS (SELECT *, CASE WHEN lag(trade_id) OVER w = trade_id - 1 AND lag(trade_time_ms) OVER w = trade_time_ms THEN 0 ELSE 1 END AS starts
           FROM settled WINDOW w AS (PARTITION BY symbol ORDER BY trade_id)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY trade_id) AS run FROM marked)
SELECT symbol, min(trade_id) AS first_trade_id, min(trade_time_ms) AS trade_time_ms, count(*) AS fills, sum(quantity) AS total_quantity,
       arg_min_null(price, trade_id) AS first_price, arg_max_null(price, trade_id) AS last_price
FROM runs GROUP BY symbol, run
"""

# Every step of each symbol's candles, with the last close carried over steps without one.
CANDLE_TREND = "WITH settled AS (" + KLINE_STORE_COMPACTION + """),
held AS (SELECT *, epoch_us(window_start) // 5000000 AS step FROM settled WHERE epoch_us(window_start) % 5000000 = 0),
steps AS (SELECT symbol, unnest(range(min(step), max(step) + 1)) AS step FROM held GROUP BY symbol),
series AS (SELECT s.symbol, s.step, h.symbol IS NOT NULL AS traded, h.total_volume, h.trade_count,
                  last_value(h.close_price IGNORE NULLS) OVER (PARTITION BY s.symbol ORDER BY s.step) AS close_price
           FROM steps s LEFT JOIN held h USING (symbol, step))
SELECT symbol, make_timestamp(step * 5000000) AS window_start, traded, close_price, coalesce(total_volume, 0) AS total_volume,
       coalesce(trade_count, 0) AS trade_count,
       CAST(sum(close_price) OVER (PARTITION BY symbol ORDER BY step ROWS 11 PRECEDING) AS DOUBLE)
         / nullif(count(close_price) OVER (PARTITION BY symbol ORDER BY step ROWS 11 PRECEDING), 0) AS avg_1m,
       CAST(sum(close_price) OVER (PARTITION BY symbol ORDER BY step ROWS 59 PRECEDING) AS DOUBLE)
         / nullif(count(close_price) OVER (PARTITION BY symbol ORDER BY step ROWS 59 PRECEDING), 0) AS avg_5m
FROM series
"""

# Hours before the newest one, with the repeated rows that settling leaves out.
TRADE_STORE_ARCHIVE = "WITH settled AS (" + TRADE_STORE_DEDUP + """),
counted AS (SELECT s.*, c.copies, s.trade_time_ms // 3600000 AS hour
            FROM settled s JOIN (SELECT symbol, trade_id, count(*) AS copies FROM trade_store GROUP BY ALL) c USING (symbol, trade_id))
SELECT make_timestamp(hour * 3600000000) AS hour_start, count(*) AS trades, count(DISTINCT symbol) AS symbols,
       min(trade_time_ms) AS first_trade_ms, max(trade_time_ms) AS last_trade_ms, CAST(sum(copies) - count(*) AS BIGINT) AS copies_removed
FROM counted WHERE hour < (SELECT max(hour) FROM counted) GROUP BY hour
"""

# Candles of stored trades before the newest trade's window, those of the stream from there on.
LAMBDA_CANDLES = "WITH batch AS (" + CANDLES_FROM_TRADE_STORE + "), speed AS (" + STREAM_CANDLES_5S_MEASURES + """),
horizon AS (SELECT make_timestamp((max(trade_time_ms) - max(trade_time_ms) % 5000) * 1000) AS h FROM trade_store)
SELECT *, 'batch' AS layer FROM batch b WHERE window_start < (SELECT h FROM horizon)
   OR NOT EXISTS (SELECT 1 FROM speed s WHERE s.symbol = b.symbol AND s.window_start = b.window_start)
UNION ALL SELECT *, 'speed' FROM speed WHERE (SELECT h FROM horizon) IS NULL OR window_start >= (SELECT h FROM horizon)
"""

# Whole candles of the windows in which the stream dropped trades, beside what it had kept.
LATE_TRADE_CORRECTIONS = "WITH whole AS (" + CANDLES_5S + "), kept AS (" + STREAM_CANDLES_5S_MEASURES + "), late AS (" + STREAM_LATE_TRADES + """),
windows AS (SELECT symbol, make_timestamp((trade_time_ms - trade_time_ms % 5000) * 1000) AS window_start, count(*) AS late_trades
            FROM late GROUP BY ALL)
SELECT w.*, coalesce(k.trade_count, 0) AS kept_trades, l.late_trades,
       k.symbol IS NULL OR (w.open_price, w.high_price, w.low_price, w.close_price)
         IS DISTINCT FROM (k.open_price, k.high_price, k.low_price, k.close_price) AS prices_changed
FROM whole w JOIN windows l USING (symbol, window_start) LEFT JOIN kept k USING (symbol, window_start)
"""

# The newest trades, each once.
LATEST_TRADES_BY_HOUR = LATEST_TRADES.replace("FROM trade_store", "FROM (" + TRADE_STORE_DEDUP + ")")

# The price before every taker order and 10 and 60 seconds after it.
PRICE_IMPACT = "WITH settled AS (" + TRADE_STORE_DEDUP + "), orders AS (" + TAKER_ORDERS + """),
quotes AS (SELECT symbol, trade_time_ms AS ms, arg_max(price, trade_id) AS price FROM settled WHERE price IS NOT NULL GROUP BY ALL),
ends AS (SELECT symbol, max(ms) AS newest FROM quotes GROUP BY symbol),
asked AS (SELECT *, trade_time_ms - 1 AS m0, trade_time_ms + 10000 AS m10, trade_time_ms + 60000 AS m60 FROM orders)
SELECT o.symbol, o.first_trade_id, o.trade_time_ms, o.total_quantity, a.price AS price_before,
       CASE WHEN m10 <= newest THEN b.price END AS price_10s, CASE WHEN m60 <= newest THEN c.price END AS price_60s
FROM asked o LEFT JOIN ends USING (symbol) ASOF LEFT JOIN quotes a ON o.symbol = a.symbol AND m0 >= a.ms
ASOF LEFT JOIN quotes b ON o.symbol = b.symbol AND m10 >= b.ms ASOF LEFT JOIN quotes c ON o.symbol = c.symbol AND m60 >= c.ms
"""

# Correlation of one-minute log returns for every pair of symbols.
MARKET_CORRELATION = "WITH settled AS (" + KLINE_STORE_COMPACTION + """),
closes AS (SELECT symbol, epoch_us(window_start) // 60000000 + 1 AS m, arg_max(close_price, window_start) AS price
           FROM settled WHERE close_price > 0 GROUP BY ALL),
minutes AS (SELECT symbol, unnest(range(min(m), max(m) + 1)) AS m FROM closes GROUP BY symbol),
prices AS (SELECT s.symbol, s.m, CAST(last_value(price IGNORE NULLS) OVER (PARTITION BY s.symbol ORDER BY s.m) AS DOUBLE) AS price
           FROM minutes s LEFT JOIN closes USING (symbol, m)),
returns AS (SELECT symbol, m, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY m)) AS r FROM prices QUALIFY r IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN CAST(round(corr(a.r, b.r), 6) AS DECIMAL(7,6)) END AS correlation
FROM returns a JOIN returns b ON a.m = b.m AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 2
"""

# What a moving-average crossover enters and holds; its values are products of doubles and compared in tests.
STRATEGY_BACKTEST_STEPS = "WITH settled AS (" + KLINE_STORE_COMPACTION + """),
held AS (SELECT symbol, epoch_us(window_start) // 5000000 AS step, CASE WHEN close_price > 0 THEN close_price END AS close
         FROM settled WHERE epoch_us(window_start) % 5000000 = 0),
steps AS (SELECT symbol, unnest(range(min(step), max(step) + 1)) AS step FROM held GROUP BY symbol),
carried AS (SELECT s.symbol, s.step, last_value(close IGNORE NULLS) OVER (PARTITION BY s.symbol ORDER BY s.step) AS price
            FROM steps s LEFT JOIN held USING (symbol, step)),
prices AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY step) AS nth, count(*) OVER (PARTITION BY symbol) AS n FROM carried WHERE price IS NOT NULL),
pairs AS (SELECT * FROM (VALUES (12), (24), (60)) f(fast_steps), (VALUES (120), (360), (720)) s(slow_steps)),
totals AS (SELECT *, sum(price) OVER (PARTITION BY symbol ORDER BY step) AS total FROM prices),
sums AS (SELECT t.*, p.*, t.total - coalesce(f.total, 0) AS fast, t.total - coalesce(s.total, 0) AS slow
         FROM totals t CROSS JOIN pairs p LEFT JOIN totals f ON f.symbol = t.symbol AND f.nth = t.nth - fast_steps
         LEFT JOIN totals s ON s.symbol = t.symbol AND s.nth = t.nth - slow_steps WHERE t.nth >= slow_steps AND t.n > slow_steps),
calls AS (SELECT *, nth < n AND fast * slow_steps > slow * fast_steps AS is_long FROM sums),
entered AS (SELECT *, is_long AND NOT coalesce(lag(is_long) OVER w, false) AS enters, lead(price) OVER w AS next
            FROM calls WINDOW w AS (PARTITION BY symbol, fast_steps, slow_steps ORDER BY nth)),
valued AS (SELECT *, coalesce(sum(CASE WHEN is_long THEN ln(next::DOUBLE / price::DOUBLE) ELSE 0 END) OVER (
             PARTITION BY symbol, fast_steps, slow_steps ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS v FROM entered),
fallen AS (SELECT *, v - max(v) OVER (PARTITION BY symbol, fast_steps, slow_steps ORDER BY nth) AS fall FROM valued)
SELECT symbol, fast_steps, slow_steps, CAST(count_if(enters) AS BIGINT) AS entries, CAST(count_if(is_long) AS BIGINT) AS long_steps,
       round(exp(arg_max(v, nth)), 9) AS final_value, round(arg_max(price, nth)::DOUBLE / arg_min(price, nth)::DOUBLE, 9) AS hold_value,
       round(exp(min(fall)), 9) AS worst_fall
FROM fallen GROUP BY ALL
"""

# Trades per symbol in each forecast minute and the one before it.
TRADE_RATES = "WITH settled AS (" + TRADE_STORE_DEDUP + """),
counts AS (SELECT symbol, trade_time_ms // 60000 AS m, count(*) AS n FROM settled GROUP BY ALL),
bounds AS (SELECT max(m) + 1 - (max(m) - min(m) + 1) // 5 AS first_test, max(m) AS last FROM counts),
asked AS (SELECT symbol, unnest(range(first_test, last + 1)) AS m FROM (SELECT symbol, min(m) AS since FROM counts GROUP BY symbol), bounds WHERE since < first_test)
SELECT make_timestamp(m * 60000000) AS minute_start, symbol, coalesce(a.n, 0) AS actual_trades, coalesce(b.n, 0) AS previous_trades
FROM asked LEFT JOIN counts a USING (symbol, m) LEFT JOIN (SELECT symbol, m + 1 AS m, n FROM counts) b USING (symbol, m)
"""

BY_JOB = {
    "price_impact": PRICE_IMPACT, "market_correlation": MARKET_CORRELATION,
    "latest_trades_by_hour": LATEST_TRADES_BY_HOUR,
    "taker_orders": TAKER_ORDERS, "candle_trend": CANDLE_TREND, "trade_store_archive": TRADE_STORE_ARCHIVE,
    "lambda_candles": LAMBDA_CANDLES, "late_trade_corrections": LATE_TRADE_CORRECTIONS,
    "suspect_prices": SUSPECT_PRICES,
    "candles_5s": CANDLES_5S, "candles_1m": CANDLES_1M, "candles_1h": CANDLES_1H,
    "candles_sliding": CANDLES_SLIDING, "average_price_bars": AVERAGE_PRICE_BARS,
    "symbol_session_summary": SYMBOL_SESSION_SUMMARY, "decode_wire_records": DECODE_WIRE_RECORDS,
    "complete_trades": COMPLETE_TRADES, "aggregatable_trades": AGGREGATABLE_TRADES,
    "trade_timestamps": TRADE_TIMESTAMPS, "conform_storage_types": CONFORM_STORAGE_TYPES,
    "log_partition_summary": LOG_PARTITION_SUMMARY, "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "exchange_delay_histogram": EXCHANGE_DELAY_HISTOGRAM, "trade_id_gaps": TRADE_ID_GAPS,
    "duplicate_wire_records": DUPLICATE_WIRE_RECORDS, "latest_trades": LATEST_TRADES,
    "latest_trades_for_symbol": LATEST_TRADES_FOR_SYMBOL, "latest_candles": LATEST_CANDLES,
    "trade_store_duplicates": TRADE_STORE_DUPLICATES, "kline_store_conflicts": KLINE_STORE_CONFLICTS,
    "kline_store_compaction": KLINE_STORE_COMPACTION, "trade_store_dedup": TRADE_STORE_DEDUP,
    "candle_gaps": CANDLE_GAPS, "candles_from_trade_store": CANDLES_FROM_TRADE_STORE,
    "latest_quote_per_symbol": LATEST_QUOTE_PER_SYMBOL, "feed_reconnect_replays": FEED_RECONNECT_REPLAYS,
    "approx_distinct_trades": APPROX_DISTINCT_TRADES, "candles_multi_interval": CANDLES_MULTI_INTERVAL,
    "candle_rollup_1m": CANDLE_ROLLUP_1M, "kline_store_check": KLINE_STORE_CHECK,
    "symbol_candles_range": SYMBOL_CANDLES_RANGE, "latest_quote": LATEST_QUOTE,
    "candlestick_series": CANDLESTICK_SERIES, "volume_series": VOLUME_SERIES,
    "trade_count_series": TRADE_COUNT_SERIES, "headline": HEADLINE,
    "stream_late_trades": STREAM_LATE_TRADES, "stream_batch_report": STREAM_BATCH_REPORT,
    "watermark_sensitivity": WATERMARK_SENSITIVITY, "candle_reconciliation": CANDLE_RECONCILIATION,
}
