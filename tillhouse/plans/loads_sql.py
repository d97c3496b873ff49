"""DuckDB reference queries for the jobs in `loads`."""

from tillhouse.plans.raw_text_sql import (
    FACT_COLUMNS,
    FEED_CTES,
    PRODUCT_FILES,
    SEASON,
    WEEKDAY_INDICATOR,
    validated_lines_sql,
    product_lookup_sql,
)

# (warehouse table name, export table name, primary key) for each dimension.
_DIMENSIONS = (
    ("dim_customer", "dw_customers", "customer_id"),
    ("dim_product", "dw_products", "product_id"),
    ("dim_store", "dw_stores", "store_id"),
    ("dim_supplier", "dw_suppliers", "supplier_id"),
    ("dim_date", "dw_dates", "date_id"),
)

WAREHOUSE_CREATE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, c.name AS column_name, (c.cid + 1)::INT AS position,
       replace(replace(lower(c.type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       (SELECT count(*) FROM {export_table}) AS row_count, filled_count
FROM pragma_table_info('{export_table}') c
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {export_table})
      ON COLUMNS(*) INTO NAME counted VALUE filled_count) ON counted = c.name"""
    for name, export_table, _ in (*_DIMENSIONS, ("fact_sales", "dw_sales", None))
)

STAR_LOAD_BATCH = f"{FEED_CTES} SELECT {FACT_COLUMNS} FROM sales"

STAR_LOAD_ORDER_GRAIN = f"""{FEED_CTES}
SELECT {FACT_COLUMNS}, count(*) OVER (PARTITION BY order_id) - 1 AS ignored_lines
FROM accepted
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)"""

STAR_LOAD_INCREMENTAL = f"""{FEED_CTES}
SELECT {FACT_COLUMNS} FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM dw_sales f
                  WHERE f.transaction_id = s.order_id AND f.product_id = s.product_id)"""

STORE_SUPPLIER_CTES = """
stores AS (SELECT store_id, first(store_name ORDER BY arrival_no) AS store_name
           FROM accepted GROUP BY 1),
suppliers AS (SELECT supplier_id, first(supplier_name ORDER BY arrival_no) AS supplier_name
              FROM accepted GROUP BY 1)"""

FEED_TO_SUPPLIER_REPORT = f"""{FEED_CTES}, {STORE_SUPPLIER_CTES}
SELECT stores.store_name, suppliers.supplier_name, product_name,
       sum(amount)::DECIMAL(28,2) AS supplier_contribution
FROM sales JOIN stores USING (store_id) JOIN suppliers USING (supplier_id)
GROUP BY 1, 2, 3"""

STAR_LOAD_DATABASE = f"""{FEED_CTES}
SELECT 'fact_sales' AS table_name, count(*) AS row_count, min(order_id) AS min_id,
       max(order_id) AS max_id, coalesce(sum(amount), 0)::DECIMAL(28,2) AS revenue
FROM sales""" + "".join(
    f" UNION ALL SELECT '{name}', count(DISTINCT {key}), min({key}), max({key}), NULL FROM accepted"
    for name, _, key in _DIMENSIONS
)

TRANSACTION_REJECTS = f"""{FEED_CTES}
SELECT t.* EXCLUDE (received_at), reject_reason
FROM transaction_feed t JOIN checked USING (arrival_no)
WHERE reject_reason IS NOT NULL"""

REJECT_REPLAY = f"""{FEED_CTES},
held AS (SELECT t.* FROM transaction_feed t JOIN checked USING (arrival_no)
         WHERE reject_reason = 'unknown_product'),
retried AS {validated_lines_sql("held", product_lookup_sql(PRODUCT_FILES))}
SELECT arrival_no, order_id, product_id,
       coalesce(reject_reason, CASE WHEN nth = 1 THEN 'recovered' ELSE 'duplicate' END) AS outcome,
       CASE WHEN outcome = 'recovered' THEN amount END AS total_sale
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id, reject_reason
                                   ORDER BY arrival_no) AS nth
      FROM retried)"""

PRODUCT_MASTER_UPSERT = f"""
WITH held AS (SELECT * EXCLUDE (master_rows) FROM {product_lookup_sql()}),
sent AS (SELECT * EXCLUDE (master_rows) FROM {product_lookup_sql(PRODUCT_FILES)})
SELECT *, 'kept' AS change FROM held ANTI JOIN sent USING (product_id)
UNION ALL SELECT *, 'inserted' FROM sent ANTI JOIN held USING (product_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM sent INTERSECT FROM held)
UNION ALL SELECT *, 'updated' FROM (FROM sent EXCEPT FROM held) SEMI JOIN held USING (product_id)"""


def _merge_dimension_sql(export_table: str, key: str, source_query: str) -> str:
    return f"""{FEED_CTES}, {STORE_SUPPLIER_CTES}
SELECT *, false AS inserted FROM {export_table}
UNION ALL SELECT *, true FROM ({source_query}) ANTI JOIN {export_table} USING ({key})"""


DIM_CUSTOMER_MERGE = _merge_dimension_sql(
    "dw_customers",
    "customer_id",
    """SELECT DISTINCT customer_id, customer_name, gender
       FROM accepted LEFT JOIN customers USING (customer_id)""",
)

DIM_PRODUCT_MERGE = _merge_dimension_sql(
    "dw_products",
    "product_id",
    "SELECT DISTINCT product_id, product_name, product_price FROM accepted",
)

DIM_STORE_MERGE = _merge_dimension_sql("dw_stores", "store_id", "FROM stores")

DIM_SUPPLIER_MERGE = _merge_dimension_sql(
    "dw_suppliers", "supplier_id", "FROM suppliers"
)

NEW_DATES = f"""
SELECT DISTINCT date_id, full_date, day(full_date)::INT, month(full_date)::INT,
       quarter(full_date)::INT, year(full_date)::INT, {SEASON}, {WEEKDAY_INDICATOR}
FROM accepted"""

DIM_DATE_MERGE = _merge_dimension_sql("dw_dates", "date_id", NEW_DATES)

WAREHOUSE_LIFECYCLE = f"""
SELECT store_name, supplier_name, product_name,
       bit_count(grouping(store_name, supplier_name, product_name))::INT AS rolled_up,
       sum(total_sale)::DECIMAL(28,2) AS total_revenue
FROM (FROM dw_sales UNION ALL FROM ({STAR_LOAD_INCREMENTAL}))
JOIN ({DIM_STORE_MERGE}) USING (store_id)
JOIN ({DIM_SUPPLIER_MERGE}) USING (supplier_id)
JOIN ({DIM_PRODUCT_MERGE}) USING (product_id)
GROUP BY ROLLUP (store_name, supplier_name, product_name) HAVING count(*) > 0"""

WAREHOUSE_LIVE_VIEW = f"""{FEED_CTES},
lines AS (SELECT *, IF(received_at < TIMESTAMP '2025-10-01', 1, 2) AS loaded_in FROM accepted),
stores AS (SELECT store_id, first(store_name ORDER BY loaded_in, arrival_no) AS store_name
           FROM lines GROUP BY 1),
facts AS (FROM lines QUALIFY row_number() OVER (PARTITION BY order_id, product_id
                                                ORDER BY loaded_in, arrival_no) = 1)
SELECT load_no, stores.store_name, quarter(full_date)::INT AS quarter,
       sum(amount)::DECIMAL(28,2) AS total_quarterly_sales
FROM facts JOIN stores USING (store_id) JOIN (VALUES (1), (2)) l(load_no) ON loaded_in <= load_no
GROUP BY 1, 2, 3"""

_IS_ORPHAN = " OR ".join(
    f"(f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM {export_table}))"
    for _, export_table, key in _DIMENSIONS
)

WAREHOUSE_REPAIR = f"""
WITH sound AS (SELECT f.* REPLACE (strftime(full_date, '%Y%m%d')::BIGINT AS date_id)
               FROM dw_sales f JOIN dw_dates USING (date_id) WHERE NOT ({_IS_ORPHAN}))
SELECT *, 'orphan' AS outcome FROM dw_sales f WHERE {_IS_ORPHAN}
UNION ALL
SELECT *, CASE WHEN count(DISTINCT sound) OVER same > 1 THEN 'conflict'
               WHEN row_number() OVER same = 1 THEN 'kept' ELSE 'copy' END
FROM sound WINDOW same AS (PARTITION BY transaction_id, product_id)"""


def _key_violations_sql(export_table: str, key: str, product_key: str = "NULL") -> str:
    return f"""
SELECT '{export_table}' AS table_name, {key} AS key_id, {product_key}::BIGINT AS key_product_id,
       count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {export_table} t GROUP BY 2, 3
HAVING row_count > 1 OR key_id IS NULL OR (key_product_id IS NULL AND {product_key != "NULL"})"""


PRIMARY_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_violations_sql("dw_sales", "transaction_id", "product_id"),
        *(
            _key_violations_sql(export_table, key)
            for _, export_table, key in _DIMENSIONS
        ),
    ]
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(f"""
SELECT '{key}' AS column_name, {key} AS missing_id, count(*) AS fact_rows,
       sum(total_sale)::DECIMAL(28,2) AS revenue
FROM dw_sales ANTI JOIN {export_table} USING ({key})
WHERE {key} IS NOT NULL GROUP BY 2""" for _, export_table, key in _DIMENSIONS)

ORDER_CONSISTENCY_AUDIT = """
SELECT transaction_id, count(*) AS fact_rows, count(DISTINCT full_date) > 1 AS dates_differ,
       count(DISTINCT coalesce(customer_id::VARCHAR, 'anonymous')) > 1 AS customers_differ,
       count(*) FILTER (total_sale <> quantity * price::DECIMAL(28,2)) AS miscalculated_rows,
       sum(total_sale)::DECIMAL(28,2) AS revenue
FROM dw_sales LEFT JOIN dw_dates USING (date_id)
GROUP BY 1 HAVING dates_differ OR customers_differ OR miscalculated_rows > 0"""
