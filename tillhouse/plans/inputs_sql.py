"""DuckDB reference queries for the jobs in `inputs`."""

from tillhouse.plans.raw_text_sql import (
    CUSTOMER_FILES,
    FEED_CTES,
    PRODUCT_FILES,
    SEASON,
    TRANSACTION_FILES,
    WEEKDAY_INDICATOR,
    customer_lookup_sql,
    parse_integer_sql,
    product_lookup_sql,
    timestamped_lines_sql,
)

_FIELDS = "* EXCLUDE (row_no, arrival_no, received_at)"

READ_PRODUCT_FILES = f"SELECT {_FIELDS} FROM {PRODUCT_FILES}"

READ_CUSTOMER_FILES = f"SELECT {_FIELDS} FROM {CUSTOMER_FILES}"

READ_TRANSACTION_FILES = f"""
SELECT {_FIELDS}, customer_id IS NULL AS malformed FROM {TRANSACTION_FILES}"""

PRODUCT_MASTER_CLEAN = f"SELECT * FROM {product_lookup_sql()}"

CUSTOMER_MASTER_CLEAN = f"SELECT * FROM {customer_lookup_sql()}"

ORDER_DATE_PARSE = f"""
SELECT arrival_no, order_ts,
       CASE WHEN parts = [month(order_ts), day(order_ts), year(order_ts), hour(order_ts),
                          minute(order_ts)] THEN order_ts END AS strict_ts,
       full_date, day(full_date)::INT AS day, month(full_date)::INT AS month,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year, {SEASON} AS season,
       {WEEKDAY_INDICATOR} AS weekday_indicator,
       ['H1', 'H1', 'H2', 'H2'][quarter(full_date)] AS half_year
FROM (SELECT *, order_ts::DATE AS full_date FROM {timestamped_lines_sql()})"""

ENRICH_LARGE_MASTERS = f"""{FEED_CTES}
SELECT arrival_no, order_id, order_ts, product_id, product_name, product_price AS price,
       supplier_id, supplier_name, store_id, store_name, customer_id,
       master_rows IS NOT NULL AS customer_known, customer_name, gender, quantity,
       amount AS total_sale
FROM accepted LEFT JOIN customers USING (customer_id)"""

DUPLICATE_CONFLICTS = f"""{FEED_CTES}
SELECT a.arrival_no, s.arrival_no AS kept_arrival_no, order_id, product_id,
       a.quantity <> s.quantity AS quantity_differs,
       a.customer_id <> s.customer_id AS customer_differs, a.order_ts <> s.order_ts AS time_differs,
       a.amount::DECIMAL(27,2) - s.amount AS amount_difference
FROM accepted a JOIN sales s USING (order_id, product_id)
WHERE a.arrival_no <> s.arrival_no"""

LATE_SALES_RESTATEMENT = f"""{FEED_CTES}
SELECT store_id, year(order_ts)::INT AS year, month(order_ts)::INT AS month, count(*) AS sale_count,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(28,2) AS on_time_revenue,
       coalesce(sum(amount) FILTER (late), 0)::DECIMAL(28,2) AS late_revenue,
       floor(max(epoch_us(received_at) - epoch_us(order_ts)) / 60e6)::BIGINT AS max_delay_minutes
FROM (SELECT *, date_trunc('month', received_at) > date_trunc('month', order_ts) AS late FROM sales)
GROUP BY 1, 2, 3"""


def _field_faults_sql(field: str, is_unparseable: str, is_noncanonical: str) -> str:
    return f"""
SELECT date_trunc('month', received_at)::DATE AS received_month, '{field}' AS field,
       count(*) AS line_count, count(*) - count(nullif({field}, '')) AS missing,
       count(*) FILTER ({field} <> '' AND {is_unparseable}) AS unreadable,
       count(*) FILTER ({is_noncanonical}) AS untidy
FROM transaction_feed JOIN times USING (arrival_no) GROUP BY 1"""


FEED_FIELD_FAULTS = f"WITH times AS ({ORDER_DATE_PARSE})" + " UNION ALL ".join(
    [
        _field_faults_sql(
            "order_date", "order_ts IS NULL", "order_ts IS DISTINCT FROM strict_ts"
        ),
        *(
            _field_faults_sql(
                field, f"{parse_expr} IS NULL", f"{parse_expr}::VARCHAR <> {field}"
            )
            for field, parse_expr in (
                ("order_id", parse_integer_sql("order_id")),
                ("product_id", parse_integer_sql("product_id")),
                ("quantity", parse_integer_sql("quantity", "INT")),
                ("customer_id", parse_integer_sql("customer_id")),
            )
        ),
    ]
)

MASTER_DATA_GAPS = FEED_CTES + " UNION ALL ".join(
    f"""
SELECT '{key}' AS column_name, {key} AS missing_id, count(*) AS line_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM checked ANTI JOIN {master_table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY 2"""
    for key, master_table in (("product_id", "products"), ("customer_id", "customers"))
)
