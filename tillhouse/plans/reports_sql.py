"""DuckDB SQL reference queries for the jobs in `reports`."""

CALENDAR = """(SELECT date_id, full_date, cal_day AS day, cal_month AS month,
    cal_quarter AS quarter, cal_year AS year, season, weekday_indicator FROM dw_dates)"""
DATED_SALES = f"dw_sales JOIN {CALENDAR} USING (date_id)"
REVENUE = "sum(total_sale)::DECIMAL(28,2)"
QUANTITY = "sum(quantity)::BIGINT AS total_quantity"

_DATED_PRODUCT_SALES = f"{DATED_SALES} JOIN dw_products USING (product_id)"
_STORE_SUPPLIER_PRODUCT_SALES = """dw_sales JOIN dw_stores USING (store_id) JOIN dw_suppliers USING (supplier_id)
    JOIN dw_products USING (product_id)"""
_PERCENT_CHANGE = (
    "(now.revenue - past.revenue)::DOUBLE / nullif(past.revenue, 0)::DOUBLE * 100"
)

TOP_PRODUCTS = f"""
SELECT product_name, month, weekday_indicator, {REVENUE} AS total_revenue
FROM {_DATED_PRODUCT_SALES} WHERE year = 2024 GROUP BY ALL
ORDER BY month, weekday_indicator, total_revenue DESC, product_name NULLS FIRST LIMIT 5"""


def _top_five_sql(period_columns: str, condition: str) -> str:
    return f"""
SELECT {period_columns}, row_number() OVER (PARTITION BY {period_columns}
                     ORDER BY total_revenue DESC, product_name NULLS FIRST)::INT AS rank,
       product_name, total_revenue
FROM (SELECT {period_columns}, product_name, {REVENUE} AS total_revenue
      FROM {_DATED_PRODUCT_SALES} WHERE {condition} GROUP BY ALL)
QUALIFY rank <= 5"""


TOP_PRODUCTS_PER_MONTH = _top_five_sql("month, weekday_indicator", "year = 2024")

TOP_PRODUCTS_PER_SEASON = _top_five_sql("season", "true")

STORE_QUARTERLY_GROWTH = f"""
WITH totals AS (SELECT store_id, quarter, {REVENUE} AS revenue
                FROM {DATED_SALES} WHERE year = 2017 GROUP BY ALL)
SELECT now.store_id, now.quarter AS current_quarter, now.revenue AS current_revenue,
       past.revenue AS previous_revenue, {_PERCENT_CHANGE} AS growth_rate
FROM totals now
LEFT JOIN totals past ON past.store_id = now.store_id AND past.quarter = now.quarter - 1
ORDER BY 1, 2"""

SUPPLIER_CONTRIBUTION = f"""
SELECT store_name, supplier_name, product_name, {REVENUE} AS supplier_contribution
FROM {_STORE_SUPPLIER_PRODUCT_SALES} GROUP BY ALL
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 4 DESC, 3 NULLS FIRST"""

SEASONAL_PRODUCT_SALES = f"""
SELECT product_name, season, {REVENUE} AS total_sales FROM {_DATED_PRODUCT_SALES} GROUP BY ALL
ORDER BY 2, 3 DESC, 1 NULLS FIRST"""

SEASONAL_SHARE_METEOROLOGICAL = f"""
SELECT *, total_sales::DOUBLE
          / nullif(sum(total_sales) OVER (PARTITION BY product_name), 0)::DOUBLE AS season_share
FROM (SELECT product_name, ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1] AS season,
             {REVENUE} AS total_sales
      FROM {_DATED_PRODUCT_SALES} GROUP BY 1, 2)"""

REVENUE_VOLATILITY_CROSS_YEAR = f"""
WITH totals AS (SELECT store_id, supplier_id, year, month, {REVENUE} AS revenue
                FROM {DATED_SALES} JOIN dw_stores USING (store_id) GROUP BY ALL)
SELECT now.* EXCLUDE (revenue), now.revenue AS monthly_revenue, past.revenue AS previous_revenue,
       {_PERCENT_CHANGE} AS revenue_volatility
FROM totals now
LEFT JOIN totals past ON past.store_id = now.store_id AND past.supplier_id = now.supplier_id
                     AND past.year * 12 + past.month = now.year * 12 + now.month - 1"""

REVENUE_VOLATILITY = f"""
SELECT store_id, supplier_id, year, month,
       CASE WHEN month > 1 THEN revenue_volatility END AS revenue_volatility
FROM ({REVENUE_VOLATILITY_CROSS_YEAR}) ORDER BY 1, 2, 3, 4"""

PRODUCT_AFFINITY = """
WITH named AS (SELECT * FROM dw_sales JOIN dw_products USING (product_id))
SELECT a.product_name AS product1, b.product_name AS product2, count(*) AS frequency
FROM named a JOIN named b USING (transaction_id) WHERE a.product_id < b.product_id
GROUP BY ALL ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 5"""

REVENUE_ROLLUP = f"""
SELECT store_name, supplier_name, product_name,
       bit_count(grouping(store_name, supplier_name, product_name))::INT AS rolled_up,
       {REVENUE} AS total_revenue
FROM {_STORE_SUPPLIER_PRODUCT_SALES}
GROUP BY ROLLUP (store_name, supplier_name, product_name) HAVING count(*) > 0
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 DESC"""

HALF_YEAR_SALES = f"""
SELECT product_name, IF(month < 7, 'H1', 'H2') AS half_year, {REVENUE} AS total_revenue, {QUANTITY}
FROM {_DATED_PRODUCT_SALES} GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"""

DAILY_SALES_SPIKES = f"""
SELECT *, (sum(daily_total) OVER same)::DOUBLE / count(*) OVER same AS daily_avg,
       IF(daily_total * count(*) OVER same > 2 * sum(daily_total) OVER same, 'Outlier', 'Normal')
           AS spike_flag
FROM (SELECT product_name, full_date, {REVENUE} AS daily_total FROM {_DATED_PRODUCT_SALES} GROUP BY ALL)
WINDOW same AS (PARTITION BY product_name)"""

STORE_QUARTERLY_SALES = f"""
SELECT store_name, quarter, {REVENUE} AS total_quarterly_sales
FROM {DATED_SALES} JOIN dw_stores USING (store_id) GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"""

REPORT_SUITE_PUBLISH = " UNION ALL ".join(
    f"""
SELECT '{name}' AS report, count(*) AS row_count,
       {f"coalesce(sum({control_column}), 0)" if control_column else "NULL"}::DECIMAL(28,2) AS control_total
FROM ({query})"""
    for name, query, control_column in (
        ("top_products", TOP_PRODUCTS, "total_revenue"),
        ("store_quarterly_growth", STORE_QUARTERLY_GROWTH, "current_revenue"),
        ("supplier_contribution", SUPPLIER_CONTRIBUTION, "supplier_contribution"),
        ("seasonal_product_sales", SEASONAL_PRODUCT_SALES, "total_sales"),
        ("revenue_volatility", REVENUE_VOLATILITY, None),
        ("product_affinity", PRODUCT_AFFINITY, "frequency"),
        ("revenue_rollup", REVENUE_ROLLUP, "total_revenue"),
        ("half_year_sales", HALF_YEAR_SALES, "total_revenue"),
        ("daily_sales_spikes", DAILY_SALES_SPIKES, "daily_total"),
        ("store_quarterly_sales", STORE_QUARTERLY_SALES, "total_quarterly_sales"),
    )
)

SALES_SLICE_DICE = """
SELECT f.* FROM dw_sales f JOIN dw_dates USING (date_id) JOIN dw_customers USING (customer_id)
WHERE cal_year = 2024 AND season IN ('Summer', 'Fall') AND weekday_indicator = 'E'
  AND gender = 'Female'"""

SALES_FLAT_EXPORT = f"""
SELECT transaction_id, customer_id, customer_name, gender, product_id, product_name, store_id,
       store_name, supplier_id, supplier_name, full_date, year, quarter, month, season,
       weekday_indicator, quantity, price, total_sale
FROM {_STORE_SUPPLIER_PRODUCT_SALES} JOIN {CALENDAR} USING (date_id) LEFT JOIN dw_customers USING (customer_id)"""

CALENDAR_DRILLDOWN = f"""
SELECT store_id,
       ['day', 'month', 'quarter', 'year'][bit_count(grouping(quarter, month, day)) + 1] AS grain,
       year, quarter, month, day, {REVENUE} AS revenue, {QUANTITY}, count(*) AS fact_rows,
       count(DISTINCT transaction_id) AS transactions
FROM {DATED_SALES} GROUP BY store_id, year, ROLLUP (quarter, month, day)"""

GENDER_SALES_CUBE = rf"""
SELECT store_id, season, gender, grouping(store_id, season, gender)::INT AS totalled,
       {REVENUE} AS revenue, {QUANTITY}, count(DISTINCT customer_id) AS customers
FROM {DATED_SALES}
LEFT JOIN (SELECT customer_id,
                  regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS gender
           FROM dw_customers) USING (customer_id)
GROUP BY CUBE (store_id, season, gender) HAVING count(*) > 0"""

STORE_YEAR_OVER_YEAR = f"""
WITH totals AS (SELECT store_id, year, month, {REVENUE} AS revenue FROM {DATED_SALES} GROUP BY ALL)
SELECT now.*,
       (SELECT sum(revenue) FROM totals t
        WHERE t.store_id = now.store_id AND t.year = now.year AND t.month <= now.month
       )::DECIMAL(28,2) AS year_to_date,
       past.revenue AS prior_year_revenue, {_PERCENT_CHANGE} AS growth_rate
FROM totals now
LEFT JOIN totals past
       ON past.store_id = now.store_id AND past.year = now.year - 1 AND past.month = now.month"""

STORE_MOVING_REVENUE = f"""
WITH totals AS (SELECT store_id, full_date, {REVENUE} AS revenue FROM {DATED_SALES} GROUP BY ALL),
days AS (SELECT store_id,
                unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
                    AS full_date
         FROM totals GROUP BY store_id)
SELECT d.store_id, d.full_date,
       coalesce(sum(revenue) FILTER (t.full_date = d.full_date), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(revenue) FILTER (d.full_date - t.full_date < 7), 0)::DECIMAL(28,2)
           AS revenue_7d,
       coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue_28d
FROM days d
LEFT JOIN totals t
       ON t.store_id = d.store_id AND t.full_date BETWEEN d.full_date - 27 AND d.full_date
GROUP BY 1, 2"""

SUPPLIER_STORE_SHARE = f"""
WITH ranked AS (
    SELECT *, revenue::DOUBLE
              / nullif(sum(revenue) OVER (PARTITION BY store_id, year), 0)::DOUBLE AS share,
           rank() OVER (PARTITION BY store_id, year ORDER BY revenue DESC)::INT AS rank
    FROM (SELECT store_id, year, supplier_id, {REVENUE} AS revenue FROM {DATED_SALES} GROUP BY ALL))
SELECT now.*, past.rank AS previous_rank
FROM ranked now
LEFT JOIN ranked past ON past.store_id = now.store_id AND past.supplier_id = now.supplier_id
                     AND past.year = now.year - 1"""

VOLATILITY_SUMMARY = f"""
WITH totals AS (SELECT store_id, supplier_id, year * 12 + month AS month_no, {REVENUE} AS revenue
                FROM {DATED_SALES} GROUP BY ALL),
series AS (SELECT store_id, supplier_id,
                  unnest(generate_series(min(month_no), max(month_no))) AS month_no
           FROM totals GROUP BY store_id, supplier_id)
SELECT store_id, supplier_id, count(*)::INT AS months, count(revenue)::INT AS active_months,
       sum(revenue)::DOUBLE / count(*) AS mean_revenue,
       stddev_samp(coalesce(revenue, 0)) AS stddev_revenue,
       CASE WHEN mean_revenue > 0 THEN stddev_revenue / mean_revenue END AS variation
FROM series LEFT JOIN totals USING (store_id, supplier_id, month_no)
GROUP BY store_id, supplier_id"""
