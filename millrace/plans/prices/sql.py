"""DuckDB SQL reference queries for the price jobs. Tests compare each job with its query."""

_CORRECTED_BARS = """
SELECT * FROM price_bars
WHERE epoch_s IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY asset, epoch_s)"""

_CLEAN_BARS = f"""
SELECT * FROM ({_CORRECTED_BARS}) WHERE close_price > 0 AND volume IS DISTINCT FROM 0"""

_PRICED_TICKS = """
SELECT *, epoch_us(ingestion_time) AS micros FROM price_ticks
WHERE price_usd IS NOT NULL
QUALIFY tick_id = max(tick_id) OVER (PARTITION BY asset, ingestion_time)"""

_IS_NEWEST_BAR = (
    "1 = row_number() OVER (PARTITION BY asset ORDER BY epoch_s DESC, row_id DESC)"
)

INPUT_COMPLETENESS = """
SELECT asset, count(row_id) AS total_rows, count(close_price) AS close_not_null,
       count(volume) AS volume_not_null, count(open_price) AS open_not_null,
       count(high_price) AS high_not_null, count(low_price) AS low_not_null,
       count(tick_id) AS streaming_count, count(tick_id) < 10 AS too_few_ticks
FROM (FROM price_bars UNION ALL BY NAME FROM price_ticks)
GROUP BY asset"""

SERIES_CHECKS = """
WITH lines AS (
    SELECT *, floor(epoch_s / 60)::BIGINT AS minute,
           lag(epoch_s IGNORE NULLS) OVER (PARTITION BY asset ORDER BY row_id) AS previous
    FROM price_bars)
SELECT asset, count(*) AS total_rows, count(*) - count(epoch_s) AS null_timestamps,
       count(epoch_s) - count(DISTINCT epoch_s) AS duplicate_rows,
       coalesce(max(minute) - min(minute) + 1 - count(DISTINCT minute), 0) AS missing_minutes,
       count(*) FILTER (open_price < 0 OR high_price < 0 OR low_price < 0 OR close_price < 0)
           AS negative_price_rows,
       count(*) FILTER (volume = 0) AS zero_volume_rows,
       count(*) FILTER (epoch_s < previous) AS out_of_order_rows
FROM lines
GROUP BY asset"""

CURATED_HISTORY = f"""
SELECT asset, make_timestamp(epoch_s * 1000000) AS bar_time, bar_time::DATE AS bar_date,
       open_price, high_price, low_price, close_price, volume
FROM ({_CORRECTED_BARS})
WHERE volume IS DISTINCT FROM 0
  AND epoch_s BETWEEN epoch(TIMESTAMP '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')"""

BAR_FEATURES = f"""
WITH lagged AS (
    SELECT *, lag(close_price) OVER series AS lag_close_1,
           lag(close_price, 5) OVER series AS lag_close_5,
           close_price / lag(close_price) OVER series - 1 AS return_1,
           lead(close_price) OVER series AS next_close
    FROM ({_CLEAN_BARS})
    WINDOW series AS (PARTITION BY asset ORDER BY epoch_s))
SELECT asset, epoch_s, close_price, lag_close_1, lag_close_5, return_1,
       abs(return_1) AS volatility_1min,
       if(count(return_1) OVER five = 5, stddev_samp(return_1) OVER five, NULL) AS volatility_5min,
       if(count(*) OVER five = 5, avg(close_price) OVER five, NULL) AS rolling_mean_5,
       if(count(volume) OVER five = 5, sum(volume) OVER five, NULL) AS rolling_volume_5,
       next_close, (next_close > close_price)::BIGINT AS up_next_min
FROM lagged
WINDOW five AS (PARTITION BY asset ORDER BY epoch_s ROWS 4 PRECEDING)"""

BAR_LIVE_FEATURES = f"""
SELECT b.asset, epoch_s, close_price, ingestion_time AS quote_time,
       price_usd AS streaming_current_price, change_percent_24h AS streaming_24h_change
FROM ({_CLEAN_BARS}) b
ASOF LEFT JOIN ({_PRICED_TICKS}) t
  ON b.asset = t.asset AND (epoch_s::HUGEINT + 60) * 1000000 > micros"""

PRICE_CHANGE_KPIS = f"""
WITH clean AS ({_CLEAN_BARS})
SELECT b.asset, b.epoch_s, b.close_price,
       100 * (b.close_price / m1.close_price - 1) AS change_1m_pct,
       100 * (b.close_price / m5.close_price - 1) AS change_5m_pct,
       100 * (b.close_price / m60.close_price - 1) AS change_60m_pct,
       stddev_samp(b.close_price) OVER last_hour AS volatility_60m,
       coalesce(sum(b.volume) OVER last_hour, 0) AS volume_60m,
       coalesce(sum(b.volume) OVER hour_before, 0) AS previous_volume_60m
FROM clean b
LEFT JOIN clean m1 ON m1.asset = b.asset AND m1.epoch_s = b.epoch_s - 60
LEFT JOIN clean m5 ON m5.asset = b.asset AND m5.epoch_s = b.epoch_s - 300
LEFT JOIN clean m60 ON m60.asset = b.asset AND m60.epoch_s = b.epoch_s - 3600
WINDOW last_hour AS (PARTITION BY b.asset ORDER BY b.epoch_s RANGE 3599 PRECEDING),
       hour_before AS (PARTITION BY b.asset ORDER BY b.epoch_s
                       RANGE BETWEEN 7199 PRECEDING AND 3600 PRECEDING)"""

DATED_TICKS = """
SELECT *, make_timestamp(epoch_us(ingestion_time))::DATE AS ingestion_date FROM price_ticks"""

ENRICHED_TICKS = f"""
WITH latest AS (
    SELECT * FROM price_bars
    WHERE epoch_s IS NOT NULL AND close_price IS NOT NULL
    QUALIFY {_IS_NEWEST_BAR})
SELECT tick_id, asset, ingestion_time, price_usd,
       coalesce(change_percent_24h, 0) AS streaming_change_24h,
       coalesce(volume_usd_24h, 0) AS streaming_volume_24h,
       close_price AS batch_latest_close, coalesce(volume, 0) AS batch_latest_volume,
       coalesce(open_price, 0) AS batch_latest_open, coalesce(high_price, 0) AS batch_latest_high,
       coalesce(low_price, 0) AS batch_latest_low,
       ((epoch_us(ingestion_time) - epoch_s::HUGEINT * 1000000) // 60000000)::BIGINT
           AS minutes_since_batch
FROM price_ticks JOIN latest USING (asset)"""

LIVE_VS_BATCH = f"""
WITH latest AS (SELECT * FROM price_bars WHERE epoch_s IS NOT NULL QUALIFY {_IS_NEWEST_BAR})
SELECT tick_id, asset, ingestion_time, price_usd, close_price AS last_batch_close
FROM price_ticks JOIN latest USING (asset)"""

NEWEST_TICKS = """
SELECT asset,
       row_number() OVER (PARTITION BY asset ORDER BY ingestion_time DESC, tick_id DESC)
           AS recency_rank,
       tick_id, ingestion_time, price_usd, change_percent_24h, volume_usd_24h
FROM price_ticks
QUALIFY recency_rank <= 10"""

LATEST_PRICES = f"""
SELECT asset, tick_id, ingestion_time, price_usd FROM ({NEWEST_TICKS}) WHERE recency_rank = 1"""

CANDLES = """
SELECT asset, to_timestamp(floor(epoch_us(ingestion_time) / 3e8) * 300) AS candle_start,
       first(price_usd ORDER BY ingestion_time, tick_id) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       last(price_usd ORDER BY ingestion_time, tick_id) AS close_price, count(*) AS tick_count
FROM price_ticks
WHERE price_usd IS NOT NULL
GROUP BY asset, candle_start"""

GAP_FILLED_TICKS = f"""
WITH ticks AS (SELECT *, floor(epoch_us(ingestion_time) / 6e7)::BIGINT AS minute FROM price_ticks),
minutes AS (
    SELECT asset,
           unnest(generate_series(min(minute) FILTER (price_usd IS NOT NULL), max(minute))) AS m
    FROM ticks
    GROUP BY asset)
SELECT minutes.asset, to_timestamp(m * 60) AS minute_start, ingestion_time AS source_time,
       price_usd, change_percent_24h, volume_usd_24h, micros < m * 60000000 AS is_filled
FROM minutes
ASOF JOIN ({_PRICED_TICKS}) t ON minutes.asset = t.asset AND (m + 1) * 60000000 > micros"""
