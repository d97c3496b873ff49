"""DuckDB SQL fragments that parse and validate raw input, used by the other ``*_sql`` modules.

These queries favor readability and share no code with the Spark jobs they verify.
"""

from __future__ import annotations


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    digits = rf"regexp_extract({expr}, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1)"
    return f"try_cast({digits} AS {sql_type})"


def parse_price_sql(expr: str) -> str:
    cleaned = trim_sql(f"replace({expr}, '$', '')")
    number = rf"regexp_extract({cleaned}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return f"try_cast({number} AS DECIMAL(10,2))"


def csv_rows_sql(file_kind: str, *fields: str) -> str:
    """Build a subquery that parses CSV files of ``file_kind`` into rows numbered in file order."""
    select_list = ", ".join(
        f"""nullif(CASE WHEN cells[{n}] LIKE '"%' THEN replace(cells[{n}][2:-2], '""', '"')
                        ELSE cells[{n}] END, '') AS {name}"""
        for n, name in enumerate(fields, start=1)
    )
    return rf"""(
    SELECT file_no, place AS row_no, place AS arrival_no, NULL::TIMESTAMP AS received_at, {select_list}
    FROM (SELECT file_no, line_text, row_number() OVER (ORDER BY file_no, line_no) AS place,
                 line_no = min(line_no) OVER (PARTITION BY file_no) AS is_header,
                 regexp_extract_all(regexp_replace(line_text, '\r$', '') || ',',
                                    '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
          FROM csv_lines WHERE file_kind = '{file_kind}')
    WHERE NOT is_header AND {trim_sql("line_text")} <> '')"""


PRODUCT_FILES = csv_rows_sql(
    "products",
    *("product_id", "product_name", "product_price"),
    *("supplier_id", "supplier_name", "store_id", "store_name"),
)
CUSTOMER_FILES = csv_rows_sql("customers", "customer_id", "customer_name", "gender")
TRANSACTION_FILES = csv_rows_sql(
    "transactions", "order_id", "order_date", "product_id", "quantity", "customer_id"
)


def product_lookup_sql(source: str = "product_master") -> str:
    return f"""(
    SELECT id AS product_id, product_name, {parse_price_sql("product_price")} AS product_price,
           {parse_integer_sql("supplier_id")} AS supplier_id, supplier_name,
           coalesce(try_cast(regexp_replace(store_id, '[^0-9]', '', 'g') AS INT), -1)::BIGINT
               AS store_id,
           store_name, count(*) OVER (PARTITION BY id) AS master_rows
    FROM (SELECT *, {parse_integer_sql("product_id")} AS id FROM {source})
    WHERE id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id))"""


def customer_lookup_sql(source: str = "customer_master") -> str:
    return f"""(
    SELECT id AS customer_id, customer_name, {trim_sql("gender")} AS gender,
           count(*) OVER (PARTITION BY id) AS master_rows
    FROM (SELECT *, {parse_integer_sql("customer_id")} AS id FROM {source})
    WHERE id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id))"""


def timestamped_lines_sql(source: str = "transaction_feed") -> str:
    """Build a subquery that parses each line's order date into five ``parts`` and ``order_ts``."""
    date_pattern = r"^[\x00-\x20]*(\d{1,4})/(\d{1,4})/(\d{1,4}) +(\d{1,4}):(\d{1,4})"
    date_parts = ", ".join(
        f"try_cast(regexp_extract(order_date, '{date_pattern}', {n}) AS INT)"
        for n in range(1, 6)
    )
    return f"""(
    SELECT *, CASE WHEN year(rolled) BETWEEN 1 AND 9999 THEN rolled END AS order_ts
    FROM (SELECT *, TIMESTAMP '2000-01-01' + to_years(parts[3] - 2000) + to_months(parts[1] - 1)
                    + to_days(parts[2] - 1) + to_hours(parts[4]) + to_minutes(parts[5]) AS rolled
          FROM (SELECT *, [{date_parts}] AS parts FROM {source})))"""


def validated_lines_sql(
    source: str = "transaction_feed", products: str = "products"
) -> str:
    """Build a subquery of typed order lines with product attributes, amount and reject reason."""
    return f"""(
    SELECT l.* EXCLUDE (short), p.* EXCLUDE (product_id, master_rows),
           order_ts::DATE AS full_date,
           year(order_ts) * 10000 + month(order_ts) * 100 + day(order_ts) AS date_id,
           try_cast(quantity * product_price::DECIMAL(28,2) AS DECIMAL(18,2)) AS amount,
           CASE WHEN short THEN 'malformed'
                WHEN order_id IS NULL OR l.product_id IS NULL OR customer_id IS NULL THEN 'bad_id'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN supplier_id IS NULL THEN 'bad_id'
                WHEN order_ts IS NULL THEN 'bad_date'
                WHEN quantity IS NULL THEN 'bad_quantity'
                WHEN amount IS NULL THEN 'bad_price' END AS reject_reason
    FROM (SELECT arrival_no, received_at, order_date, order_ts,
                 t.customer_id IS NULL OR t.customer_id = '' AS short,
                 {parse_integer_sql("t.order_id")} AS order_id, {parse_integer_sql("t.product_id")} AS product_id,
                 {parse_integer_sql("t.quantity", "INT")} AS quantity,
                 {parse_integer_sql("t.customer_id")} AS customer_id
          FROM {timestamped_lines_sql(source)} t) l
    LEFT JOIN {products} p ON l.product_id = p.product_id)"""


def load_ctes_sql(line_source: str, product_source: str, customer_source: str) -> str:
    """Build the ``products``, ``customers``, ``checked``, ``accepted`` and ``sales`` CTEs."""
    return f"""
WITH products AS {product_lookup_sql(product_source)},
customers AS {customer_lookup_sql(customer_source)},
checked AS {validated_lines_sql(line_source)},
accepted AS (SELECT * FROM checked WHERE reject_reason IS NULL),
sales AS (SELECT * FROM accepted
          QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id, product_id))"""


FEED_CTES = load_ctes_sql("transaction_feed", "product_master", "customer_master")
DELIVERY_CTES = load_ctes_sql(TRANSACTION_FILES, PRODUCT_FILES, CUSTOMER_FILES)

FACT_COLUMNS = """order_id AS transaction_id, customer_id, product_id, store_id, date_id,
    supplier_id, quantity, product_price AS price, amount AS total_sale"""
SEASON = "['Winter', 'Spring', 'Summer', 'Fall'][quarter(full_date)]"
WEEKDAY_INDICATOR = "['W', 'W', 'W', 'W', 'W', 'E', 'E'][isodow(full_date)]"
