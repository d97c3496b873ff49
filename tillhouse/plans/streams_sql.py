"""DuckDB SQL reference queries for the final output of the `streams` jobs over the full feed."""

from tillhouse.plans.loads_sql import STORE_SUPPLIER_CTES, NEW_DATES
from tillhouse.plans.raw_text_sql import (
    DELIVERY_CTES,
    FACT_COLUMNS,
    FEED_CTES,
    PRODUCT_FILES,
    SEASON,
    WEEKDAY_INDICATOR,
    validated_lines_sql,
    product_lookup_sql,
)

CSV_TO_WAREHOUSE = f"""{DELIVERY_CTES}
SELECT {FACT_COLUMNS}, product_name, customer_name
FROM sales LEFT JOIN customers USING (customer_id)"""

STAR_LOAD_STREAM = f"""{FEED_CTES}, {STORE_SUPPLIER_CTES}
SELECT order_id AS transaction_id, product_id, product_name, customer_id, customer_name, gender,
       store_id, stores.store_name, supplier_id, suppliers.supplier_name, full_date,
       {SEASON} AS season, {WEEKDAY_INDICATOR} AS weekday_indicator, quantity, amount AS total_sale
FROM sales JOIN stores USING (store_id) JOIN suppliers USING (supplier_id)
LEFT JOIN customers USING (customer_id)"""

STREAM_TO_DATABASE = f"""{FEED_CTES}, {STORE_SUPPLIER_CTES}
SELECT stores.store_name, suppliers.supplier_name, product_name, gender,
       year(full_date)::INT AS year, quarter(full_date)::INT AS quarter, count(*) AS fact_rows,
       sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(28,2) AS revenue
FROM sales JOIN stores USING (store_id) JOIN suppliers USING (supplier_id)
LEFT JOIN customers USING (customer_id)
GROUP BY ALL"""

STREAM_STORE_QUARTERLY_REFRESH = f"""{FEED_CTES}, {STORE_SUPPLIER_CTES},
all_stores AS (FROM dw_stores UNION ALL FROM stores ANTI JOIN dw_stores USING (store_id)),
all_dates AS (FROM dw_dates UNION ALL FROM ({NEW_DATES}) ANTI JOIN dw_dates USING (date_id)),
all_facts AS (FROM dw_sales UNION ALL FROM (SELECT {FACT_COLUMNS} FROM sales)
              ANTI JOIN dw_sales USING (transaction_id, product_id))
SELECT store_name, cal_quarter AS quarter, sum(total_sale)::DECIMAL(28,2) AS total_quarterly_sales
FROM all_facts JOIN all_stores USING (store_id) JOIN all_dates USING (date_id)
GROUP BY 1, 2"""

STREAM_MASTER_REFRESH = f"""
WITH products AS {product_lookup_sql()},
sent AS {product_lookup_sql(PRODUCT_FILES)},
refreshed AS (FROM sent UNION ALL FROM products ANTI JOIN sent USING (product_id)),
early AS (FROM transaction_feed WHERE received_at < TIMESTAMP '2025-10-01'),
late AS (FROM transaction_feed WHERE received_at >= TIMESTAMP '2025-10-01')
SELECT order_id AS transaction_id, product_id, run_no, store_id, supplier_id, quantity,
       product_price AS price, amount AS total_sale
FROM (SELECT 1 AS run_no, * FROM {validated_lines_sql("early")}
      UNION ALL SELECT 2, * FROM {validated_lines_sql("late", "refreshed")})
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY run_no, arrival_no) = 1"""

ENRICHED_FEED_PUBLISH = f"""{FEED_CTES}
SELECT arrival_no, order_id, order_date, product_id, product_name, product_price, customer_id,
       customer_name, gender, quantity, supplier_id, supplier_name, store_id, store_name,
       amount AS sale
FROM accepted LEFT JOIN customers USING (customer_id)"""

ENRICH_OUTER = f"""{FEED_CTES}
SELECT arrival_no, order_id, order_date, product_id, product_name, product_price, customer_id,
       customer_name, gender, quantity, '' AS supplier_id, '' AS supplier_name, '' AS store_id,
       '' AS store_name, coalesce(amount, 0) AS sale
FROM checked LEFT JOIN customers USING (customer_id)
WHERE reject_reason IS DISTINCT FROM 'malformed'"""

STREAM_LOAD_RECONCILIATION = f"""{FEED_CTES}
SELECT c.received_at::DATE AS received_date,
       coalesce(c.reject_reason, IF(s.arrival_no IS NULL, 'duplicate', 'loaded')) AS outcome,
       count(*) AS line_count,
       (sum(c.amount) FILTER (c.reject_reason IS NULL))::DECIMAL(28,2) AS amount
FROM checked c LEFT JOIN sales s ON c.arrival_no = s.arrival_no
GROUP BY 1, 2"""

STREAM_STORE_HOURLY_REVENUE = f"""{FEED_CTES}
SELECT store_id, order_ts - to_minutes(minute(order_ts)) AS hour_start, count(*) AS sale_count,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS total_quantity,
       sum(amount)::DECIMAL(28,2) AS revenue
FROM sales GROUP BY 1, 2"""

STREAM_TOP_PRODUCTS = f"""{FEED_CTES},
totals AS (SELECT year(full_date)::INT AS year, month(full_date)::INT AS month,
                  {WEEKDAY_INDICATOR} AS weekday_indicator, product_name,
                  sum(amount)::DECIMAL(28,2) AS total_revenue
           FROM sales GROUP BY 1, 2, 3, 4)
SELECT year, month, weekday_indicator,
       row_number() OVER (PARTITION BY year, month, weekday_indicator
                          ORDER BY total_revenue DESC, product_name NULLS FIRST)::INT AS rank,
       product_name, total_revenue
FROM totals QUALIFY rank <= 5"""

STREAM_DAILY_SPIKES = f"""{FEED_CTES},
days AS (SELECT product_id, full_date, sum(amount)::DECIMAL(28,2) AS daily_total
         FROM sales GROUP BY 1, 2),
running AS (SELECT *, row_number() OVER so_far - 1 AS earlier_days,
                   sum(daily_total) OVER so_far - daily_total AS earlier_total
            FROM days WINDOW so_far AS (PARTITION BY product_id ORDER BY full_date))
SELECT product_id, full_date, daily_total, earlier_days,
       earlier_total::DOUBLE / earlier_days AS earlier_avg
FROM running WHERE earlier_days > 0 AND daily_total * earlier_days > 2 * earlier_total"""

STREAM_BASKET_PAIRS = f"""{FEED_CTES}
SELECT a.product_id AS product1_id, b.product_id AS product2_id, count(*) AS frequency
FROM sales a JOIN sales b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2"""

STREAM_CUSTOMER_VISITS = f"""{FEED_CTES},
paused AS (SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts)
                                + INTERVAL 30 MINUTE AS after_pause
           FROM sales),
numbered AS (SELECT *, count(*) FILTER (after_pause)
                       OVER (PARTITION BY customer_id ORDER BY order_ts) AS visit_no
             FROM paused)
SELECT customer_id, min(order_ts) AS visit_start, max(order_ts) AS visit_end,
       count(*) AS sale_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT store_id) AS store_count, sum(amount)::DECIMAL(28,2) AS revenue
FROM numbered GROUP BY customer_id, visit_no"""
