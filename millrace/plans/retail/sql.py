"""DuckDB SQL reference queries for the retail reports. Tests compare each job with its query."""

TRAILING_MONTHLY_REVENUE = """
WITH anchor AS (SELECT date_trunc('month', max(order_date)) AS first_day FROM store_lines)
SELECT strftime(order_date, '%Y-%m') AS year_month, sum(sales) AS monthly_revenue
FROM store_lines
WHERE order_date >= (SELECT first_day - INTERVAL 12 MONTH FROM anchor)
  AND order_date < (SELECT first_day FROM anchor)
GROUP BY ALL"""

WEST_SUB_CATEGORIES = (
    "SELECT DISTINCT sub_category FROM store_lines WHERE region = 'West'"
)

SHIP_MODE_COUNTS = """
SELECT ship_mode, count(*) AS order_count,
       count(*) FILTER (category = 'Technology') AS technology_order_count
FROM store_lines
GROUP BY ship_mode"""

TOP_PROFIT_CUSTOMERS = """
SELECT customer_id, sum(profit) AS total_profit,
       row_number() OVER (
           ORDER BY round(sum(profit), 4) DESC NULLS LAST, customer_id NULLS LAST) AS profit_rank
FROM store_lines
GROUP BY customer_id
QUALIFY profit_rank <= 10"""

EAST_TECHNOLOGY_DISCOUNT = """
SELECT avg(discount) AS avg_discount
FROM store_lines
WHERE category = 'Technology' AND region = 'East'"""

SEGMENT_CUSTOMER_COUNTS = """
SELECT segment, count(DISTINCT customer_id) AS unique_customers FROM store_lines GROUP BY segment"""

LOSS_MAKING_SUB_CATEGORIES = """
SELECT sub_category, sum(profit) AS total_profit
FROM store_lines
GROUP BY sub_category
HAVING round(sum(profit), 4) < 0"""

PRODUCT_SALES_TOTALS = """
SELECT product_id, min(product_name) AS product_name, sum(sales) AS total_sales
FROM store_lines
WHERE product_id IS NOT NULL
GROUP BY product_id"""

TOP_STATES_PER_REGION = """
SELECT region, state, sum(sales) AS total_sales,
       rank() OVER (PARTITION BY region ORDER BY round(sum(sales), 4) DESC NULLS LAST) AS sales_rank
FROM store_lines
GROUP BY region, state
QUALIFY sales_rank <= 3"""

MOST_IMPROVED_SUB_CATEGORIES = """
WITH yearly AS (
    SELECT sub_category,
           sum(sales) FILTER (year(order_date) = 2016) AS sales_2016,
           sum(sales) FILTER (year(order_date) = 2017) AS sales_2017
    FROM store_lines
    GROUP BY sub_category)
SELECT *, sales_2017 - sales_2016 AS yoy_delta
FROM yearly
WHERE yoy_delta IS NOT NULL
ORDER BY round(yoy_delta, 4) DESC, sub_category NULLS LAST
LIMIT 5"""

BEST_SUB_CATEGORY_PER_REGION = """
SELECT region, sub_category, sum(sales) AS total_sales
FROM store_lines
GROUP BY region, sub_category
QUALIFY 1 = row_number() OVER (
    PARTITION BY region ORDER BY round(sum(sales), 4) DESC NULLS LAST, sub_category NULLS LAST)"""

PHONES_YEARLY_GROWTH = """
WITH yearly AS (
    SELECT year(order_date) AS order_year, sum(sales) AS yearly_revenue,
           lag(sum(sales)) OVER (ORDER BY year(order_date)) AS prev_revenue
    FROM store_lines
    WHERE sub_category = 'Phones' AND order_date IS NOT NULL
    GROUP BY year(order_date))
SELECT *, CASE WHEN round(prev_revenue, 4) <> 0
               THEN 100 * (yearly_revenue - prev_revenue) / prev_revenue END AS yoy_pct
FROM yearly"""

CORPORATE_MOVING_AVERAGE = """
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, sum(sales) AS monthly_revenue
    FROM store_lines
    WHERE segment = 'Corporate' AND order_date IS NOT NULL
    GROUP BY ALL)
SELECT *, avg(monthly_revenue) OVER (ORDER BY month ROWS 2 PRECEDING) AS ma_3 FROM monthly"""

MARGIN_SLICES = """
WITH sliced AS (
    SELECT 'region' AS slice_by, region AS slice_value, * FROM store_lines
    UNION ALL
    SELECT 'ship_mode', ship_mode, * FROM store_lines)
SELECT slice_by, slice_value, date_trunc('quarter', order_date)::DATE AS year_quarter,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       CASE WHEN round(sum(sales), 4) <> 0 THEN sum(profit) / sum(sales) END AS profit_margin,
       avg(discount) AS avg_discount, count(*) AS row_count
FROM sliced
WHERE sub_category = 'Tables'
GROUP BY ALL"""

YEAR_COVERAGE = """
SELECT year(order_date) AS order_year, count(DISTINCT month(order_date)) AS months_present,
       months_present < 12 AS is_incomplete
FROM store_lines
WHERE order_date IS NOT NULL
GROUP BY order_year"""

QUARTERLY_MARGINS = """
SELECT sub_category, ship_mode, date_trunc('quarter', order_date)::DATE AS year_quarter,
       count(*) AS row_count, sum(sales) AS total_sales, sum(profit) AS total_profit,
       if(round(total_sales, 4) != 0, total_profit / total_sales, NULL) AS profit_margin,
       avg(discount) AS avg_discount,
       coalesce(round(total_profit, 4) < 0, false) AS below_break_even
FROM store_lines
GROUP BY sub_category, ship_mode, year_quarter"""
