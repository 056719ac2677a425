"""DuckDB reference queries for the airline metrics. Tests compare each job with its query."""

_LOAD_FACTOR = "round_even(passengers / nullif(seats, 0) * 1000, 0) / 1000"

FLIGHT_KPIS = f"""
WITH miles AS (
    SELECT *, try_cast(passengers::HUGEINT * distance_miles AS BIGINT) AS flown,
           try_cast(seats::HUGEINT * distance_miles AS BIGINT) AS offered
    FROM flight_ops)
SELECT * EXCLUDE (flown, offered), coalesce(arr_delay_min <= 15, false)::BIGINT AS on_time,
       {_LOAD_FACTOR} AS load_factor,
       round_even(revenue_usd / if(flown < 1, 1, flown) * 1e4, 0) / 1e4 AS yield_usd_per_pax_mile,
       offered AS asm, round_even(cost_usd / nullif(offered, 0) * 1e4, 0) / 1e4 AS casm,
       strftime(flight_date, '%Y-%m') AS month
FROM miles"""

CARRIER_ON_TIME_RATE = """
SELECT carrier, count(*) AS flights,
       100 * count(*) FILTER (arr_delay_min <= 15) / count(*) AS on_time_pct
FROM flight_ops
WHERE carrier IS NOT NULL
GROUP BY carrier"""

DAILY_DELAY_TREND = """
WITH daily AS (
    SELECT flight_date, avg(arr_delay_min) AS avg_arr_delay
    FROM flight_ops
    WHERE flight_date IS NOT NULL
    GROUP BY flight_date)
SELECT *, CASE WHEN count(avg_arr_delay) OVER recent = 7 THEN avg(avg_arr_delay) OVER recent END
              AS rolling_avg_delay
FROM daily
WINDOW recent AS (ORDER BY flight_date ROWS 6 PRECEDING)"""

DELAY_HISTOGRAM = """
WITH doubled AS (SELECT 2 * arr_delay_min::HUGEINT AS delay FROM flight_ops),
bins AS (
    SELECT unnest(range(50)) AS bin_no, min(delay) - (min(delay) = max(delay))::INT AS lo,
           max(delay) + (min(delay) = max(delay))::INT AS hi
    FROM doubled
    HAVING count(delay) > 0)
SELECT bin_no, (lo + bin_no * (hi - lo) / 50) / 2 AS bin_start,
       (lo + (bin_no + 1) * (hi - lo) / 50) / 2 AS bin_end, count(delay) AS flights
FROM bins LEFT JOIN doubled
  ON 50 * (delay - lo) >= bin_no * (hi - lo)
 AND (50 * (delay - lo) < (bin_no + 1) * (hi - lo) OR bin_no = 49)
GROUP BY bin_no, lo, hi"""

DELAY_DENSITY = """
WITH grid AS (
    SELECT unnest(range(200)) AS point_no, min(arr_delay_min) AS lo, max(arr_delay_min) AS hi,
           stddev_samp(arr_delay_min) * pow(count(arr_delay_min), -0.2) AS h
    FROM flight_ops
    HAVING lo < hi),
points AS (SELECT point_no, lo + point_no * (hi - lo) / 199 AS delay_min, h FROM grid),
estimates AS (
    SELECT *, (SELECT avg(exp(-0.5 * pow((delay_min - arr_delay_min) / h, 2))) FROM flight_ops)
              / (h * sqrt(2 * pi())) AS estimate
    FROM points)
SELECT point_no, delay_min, if(estimate < 1e-12, 0, estimate) AS density FROM estimates"""

CHART_ANNOTATIONS = """
SELECT count(*) AS flights, count(*) FILTER (arr_delay_min BETWEEN -5 AND 15) AS flights_in_range,
       100 * flights_in_range / nullif(flights, 0) AS percent_in_range,
       min(least(cost_usd, revenue_usd)) AS min_usd, max(greatest(cost_usd, revenue_usd)) AS max_usd
FROM flight_ops"""

TOP_ROUTES_BY_LOAD = f"""
SELECT origin || ' - ' || dest AS route, avg({_LOAD_FACTOR}) AS mean_load_factor
FROM flight_ops
WHERE route IS NOT NULL
GROUP BY route
ORDER BY round(mean_load_factor, 9) DESC NULLS LAST, route
LIMIT 15"""

KPI_CARDS = f"""
SELECT carrier, strftime(flight_date, '%Y-%m') AS month, count(*) AS flights,
       100 * count(*) FILTER (arr_delay_min <= 15) / count(*) AS on_time_pct,
       avg(arr_delay_min) AS avg_arr_delay,
       100 * count(*) FILTER (cancelled = 1) / count(*) AS cancel_pct,
       avg({_LOAD_FACTOR}) AS avg_load_factor
FROM flight_ops
GROUP BY carrier, month"""

AIRLINE_ECONOMICS_TREND = """
WITH miles AS (
    SELECT *, passengers::DOUBLE * distance_miles AS flown,
           seats::DOUBLE * distance_miles AS offered
    FROM flight_ops)
SELECT carrier, strftime(flight_date, '%Y-%m') AS month, count(*) AS flights,
       100 * count(*) FILTER (cancelled = 0 AND diverted = 0) / count(*) AS completion_pct,
       sum(revenue_usd) AS total_revenue_usd,
       sum(revenue_usd) FILTER (flown IS NOT NULL)
           / nullif(sum(flown) FILTER (revenue_usd IS NOT NULL), 0) AS yield_usd_per_pax_mile,
       sum(cost_usd) FILTER (offered IS NOT NULL)
           / nullif(sum(offered) FILTER (cost_usd IS NOT NULL), 0) AS casm,
       avg(nps) AS avg_nps
FROM miles
GROUP BY carrier, month"""

COST_REVENUE_GRID = f"""
WITH points AS (
    SELECT *, min(least(cost_usd, revenue_usd)) OVER () AS lo,
           (max(greatest(cost_usd, revenue_usd)) OVER () - lo) / 50 AS width
    FROM ({FLIGHT_KPIS})
    WHERE cost_usd + revenue_usd IS NOT NULL)
SELECT lo + least(floor((revenue_usd - lo) / width), 49) * width AS revenue_usd_from,
       lo + least(floor((cost_usd - lo) / width), 49) * width AS cost_usd_from,
       count(*) AS flights, count(*) FILTER (cost_usd > revenue_usd) AS loss_making_flights,
       avg(casm) AS avg_casm
FROM points
GROUP BY ALL"""

KPI_DRILLDOWN = f"""
WITH drilled AS (
    SELECT *, 'route' AS drill_by, origin || ' - ' || dest AS drill_value FROM flight_ops
    UNION ALL SELECT *, 'origin', origin FROM flight_ops
    UNION ALL SELECT *, 'dest', dest FROM flight_ops
    UNION ALL SELECT *, 'weekday', isodow(flight_date)::VARCHAR FROM flight_ops)
SELECT drill_by, drill_value, all_carriers, if(all_carriers, NULL, carrier) AS carrier,
       all_months, if(all_months, NULL, strftime(flight_date, '%Y-%m')) AS month,
       count(*) AS flights,
       100 * count(*) FILTER (arr_delay_min <= 15) / count(*) AS on_time_pct,
       avg(arr_delay_min) AS avg_arr_delay,
       100 * count(*) FILTER (cancelled = 1) / count(*) AS cancel_pct,
       avg({_LOAD_FACTOR}) AS avg_load_factor
FROM drilled, (VALUES (true), (false)) c(all_carriers), (VALUES (true), (false)) m(all_months)
GROUP BY 1, 2, 3, 4, 5, 6"""
