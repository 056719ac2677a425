"""DuckDB reference queries that the tests use to verify the subscription jobs."""


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"((20000 * ({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)) / 100"


_CHURN_RATE = """
    count(*) AS total_users, count(*) FILTER (churn_label = 1) AS churned_users,
    ((2000 * churned_users + total_users) // (2 * total_users)) / 1000 AS churn_rate"""

SUBSCRIPTION_ROW_COUNTS = """
SELECT 'subscribers' AS table_name, count(*) AS row_count FROM subscribers
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'watch_history', count(*) FROM watch_history"""

SUBSCRIBER_MISSINGNESS = f"""
SELECT count(*) AS total_rows,
    {_percent_sql("count(*) - count(country)", "count(*)")} AS pct_country_missing,
    {_percent_sql("count(*) - count(subscription_plan)", "count(*)")} AS pct_subscription_plan_missing,
    {_percent_sql("count(*) - count(age)", "count(*)")} AS pct_age_missing
FROM subscribers"""

PLAN_MISSINGNESS_BY_COUNTRY = f"""
SELECT country, count(*) AS total_rows,
       count(*) - count(subscription_plan) AS missing_plan_tier_count,
       {_percent_sql("missing_plan_tier_count", "total_rows")} AS pct_subscription_plan_missing
FROM subscribers
GROUP BY country"""

WATCH_DUPLICATE_GROUPS = """
SELECT user_id, movie_id, watch_date, device_type, count(*) AS duplicate_count
FROM watch_history
GROUP BY ALL
HAVING count(*) > 1
ORDER BY duplicate_count DESC, user_id NULLS LAST, movie_id NULLS LAST, watch_date NULLS LAST,
         device_type NULLS LAST
LIMIT 20"""

DEDUPLICATED_VIEWINGS = """
SELECT * FROM watch_history
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id, watch_date, device_type
    ORDER BY progress_percentage DESC NULLS LAST, watch_duration_minutes DESC NULLS LAST,
             user_rating DESC NULLS LAST)"""

ANOMALY_FLAG_SUMMARY = f"""
WITH flags AS (
    SELECT 'flag_binge' AS flag_name, count(*) AS total_rows,
           count(*) FILTER (watch_duration_minutes > 480) AS flagged_rows
    FROM ({DEDUPLICATED_VIEWINGS})
    UNION ALL
    SELECT 'flag_age_extreme', count(*), count(*) FILTER (age < 10 OR age > 100) FROM subscribers
    UNION ALL
    SELECT 'flag_duration_anomaly', count(*),
           count(*) FILTER (duration_minutes < 15 OR duration_minutes > 480)
    FROM movies)
SELECT *, {_percent_sql("flagged_rows", "total_rows")} AS pct_of_rows FROM flags"""

CHURN_FEATURES = f"""
WITH totals AS (
    SELECT user_id, sum(watch_duration_minutes) AS total_minutes,
           round(total_minutes, 6) AS rounded, max(watch_date) AS last_watch,
           count(user_rating) AS ratings
    FROM ({DEDUPLICATED_VIEWINGS})
    GROUP BY user_id)
SELECT s.* EXCLUDE (is_active), (NOT is_active)::BIGINT AS churn_label,
       subscription_plan || '_' || country AS plan_region_combo, total_minutes,
       coalesce(rounded > 500, false)::BIGINT AS flag_binge,
       CASE WHEN t.user_id IS NULL THEN NULL WHEN rounded IS NULL THEN 'Unknown'
            WHEN rounded < 100 THEN 'Low' WHEN rounded > 300 THEN 'High' ELSE 'Medium'
       END AS watch_time_bucket,
       DATE '2026-01-01' - last_watch AS days_since_last_watch,
       (age IS NULL)::BIGINT AS is_missing_age_band,
       (coalesce(ratings, 0) = 0)::BIGINT AS is_missing_avg_rating
FROM subscribers s LEFT JOIN totals t ON s.user_id = t.user_id
WHERE s.user_id IS NOT NULL"""

CHURN_RATE_BY_SEGMENT = f"""
WITH features AS ({CHURN_FEATURES}),
watchers AS (SELECT * FROM features WHERE user_id IN (SELECT user_id FROM watch_history)),
members AS (
    SELECT 'binge' AS segment_by, flag_binge::VARCHAR AS segment, churn_label FROM watchers
    UNION ALL
    SELECT 'recency',
           CASE WHEN days_since_last_watch IS NULL THEN 'Unknown'
                WHEN days_since_last_watch < 30 THEN 'Active'
                WHEN days_since_last_watch > 90 THEN 'Inactive' ELSE 'Dormant' END,
           churn_label
    FROM watchers
    UNION ALL
    SELECT 'missingness', concat(is_missing_age_band, is_missing_avg_rating), churn_label
    FROM features)
SELECT segment_by, segment, {_CHURN_RATE} FROM members GROUP BY segment_by, segment"""

CHURN_TOP_PLAN_REGIONS = f"""
SELECT subscription_plan || '_' || country AS plan_region_combo, {_CHURN_RATE}
FROM (SELECT *, (NOT is_active)::BIGINT AS churn_label FROM subscribers)
WHERE user_id IS NOT NULL AND is_active IS NOT NULL
GROUP BY plan_region_combo
ORDER BY churn_rate DESC, plan_region_combo NULLS LAST
LIMIT 10"""

ENGAGEMENT_FEATURES = """
WITH dated AS (
    SELECT *, date_trunc('month', watch_date)::DATE AS month
    FROM watch_history
    WHERE user_id IS NOT NULL AND watch_date IS NOT NULL),
days AS (
    SELECT *, watch_date - lag(watch_date) OVER in_order AS gap,
           day(watch_date) - row_number() OVER in_order AS run
    FROM (SELECT DISTINCT user_id, month, watch_date FROM dated)
    WINDOW in_order AS (PARTITION BY user_id, month ORDER BY watch_date)),
runs AS (SELECT *, count(*) OVER (PARTITION BY user_id, month, run) AS streak FROM days),
devices AS (SELECT user_id, month, count(DISTINCT device_type) AS used FROM dated GROUP BY ALL)
SELECT user_id, month, count(*) AS active_days, max(streak) AS longest_streak_days,
       avg(gap) AS mean_days_between, max(used) AS devices_used
FROM runs JOIN devices USING (user_id, month)
GROUP BY user_id, month"""

_USER_MONTHS = """
WITH calendar AS (
    SELECT generate_series(date_trunc('month', min(watch_date)),
                           date_trunc('month', max(watch_date)), INTERVAL 1 MONTH) AS months
    FROM watch_history),
grid AS (
    SELECT user_id, unnest((SELECT months FROM calendar))::DATE AS month
    FROM (SELECT DISTINCT user_id FROM subscribers WHERE user_id IS NOT NULL))
SELECT g.user_id, month, count(watch_date) AS sessions,
       coalesce(sum(watch_duration_minutes), 0) AS minutes,
       count(DISTINCT watch_date) AS unique_days_watched,
       coalesce(avg(watch_duration_minutes), 0) AS avg_watch_duration, max(watch_date) AS last_watch
FROM grid g
LEFT JOIN watch_history w ON g.user_id = w.user_id AND month = date_trunc('month', watch_date)
GROUP BY g.user_id, month"""

MONTHLY_ACTIVITY_FILLED = (
    f"SELECT user_id, month, sessions, minutes FROM ({_USER_MONTHS})"
)

CHURN_PANEL_EXTENDED = f"""
WITH months AS (
    SELECT user_id, month, (sum(sessions) OVER recent)::BIGINT AS r3_sess,
           sum(minutes) OVER recent AS r3_min, unique_days_watched, avg_watch_duration,
           month - lag(month, 1, DATE '1900-01-01') OVER so_far AS days_since_last_month_start,
           last_day(month) - max(last_watch) OVER so_far AS days_since_last_watch,
           (lead(sessions) OVER so_far = 0)::BIGINT AS churn_next_month
    FROM ({_USER_MONTHS})
    WINDOW so_far AS (PARTITION BY user_id ORDER BY month),
           recent AS (PARTITION BY user_id ORDER BY month ROWS 2 PRECEDING))
SELECT months.* EXCLUDE (churn_next_month), subscription_plan, country, age, churn_next_month
FROM months JOIN subscribers USING (user_id)
WHERE churn_next_month IS NOT NULL"""

CHURN_PANEL = f"""
SELECT user_id, month, r3_sess, r3_min, subscription_plan, country, age, churn_next_month
FROM ({CHURN_PANEL_EXTENDED})"""

PANEL_LABEL_CHECK = f"""
SELECT unnest(['rows_total', 'null_labels', 'class_0', 'class_1']) AS check_name,
       unnest([count(*), count(*) - count(churn_next_month), count(*) FILTER (churn_next_month = 0),
               count(*) FILTER (churn_next_month = 1)]) AS check_value
FROM ({CHURN_PANEL})"""

_ROUNDED_PANEL = f"SELECT * REPLACE (round(r3_min, 6) AS r3_min) FROM ({CHURN_PANEL})"

PANEL_EQUIVALENCE_CHECK = f"""
WITH ours AS ({_ROUNDED_PANEL}),
distinct_profiles AS (SELECT DISTINCT * FROM subscribers),
distinct_history AS (SELECT DISTINCT * FROM watch_history),
theirs AS (
    WITH subscribers AS (FROM distinct_profiles), watch_history AS (FROM distinct_history)
    {_ROUNDED_PANEL}),
surplus AS (
    SELECT * EXCLUDE (side), sum(side) AS extra
    FROM (SELECT *, 1 AS side FROM ours UNION ALL SELECT *, -1 FROM theirs)
    GROUP BY ALL),
checks AS (
    SELECT unnest(['row_count', 'class_0', 'class_1', 'checksum']) AS check_name,
           unnest([sum(extra), sum(extra * (1 - churn_next_month)), sum(extra * churn_next_month),
                   max((extra <> 0)::INT)]) AS difference
    FROM surplus)
SELECT 'distinct_inputs' AS compared_with, check_name,
       coalesce(difference, 0)::BIGINT AS check_value
FROM checks
UNION ALL
SELECT 'staged', check_name, 0 FROM checks"""

COMPLETION_SHARE = f"""
WITH lengths AS (
    SELECT movie_id, max(duration_minutes) AS length FROM movies
    WHERE duration_minutes > 0 GROUP BY movie_id),
titles AS (
    SELECT user_id, date_trunc('month', watch_date)::DATE AS month, movie_id,
           sum(watch_duration_minutes) FILTER (watch_duration_minutes > 0) AS minutes
    FROM ({DEDUPLICATED_VIEWINGS})
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND watch_date IS NOT NULL
    GROUP BY ALL)
SELECT user_id, month, count(*) AS titles_watched, count(length) AS titles_measured,
       count(*) FILTER (round(minutes, 6) >= round(length, 6)) AS titles_completed,
       titles_completed / nullif(titles_measured, 0) AS completion_share
FROM titles LEFT JOIN lengths USING (movie_id)
GROUP BY user_id, month"""
