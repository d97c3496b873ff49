"""DuckDB SQL reference queries for the jobs in `products`."""

from tillhouse.plans.raw_text_sql import parse_integer_sql, product_lookup_sql, trim_sql
from tillhouse.plans.reports_sql import DATED_SALES, QUANTITY, REVENUE

PRODUCT_REVENUE_RANKING = f"""
SELECT *, row_number() OVER best AS rank,
       (sum(revenue) OVER best)::DECIMAL(28,2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT product_id, product_name, {REVENUE} AS revenue
      FROM dw_sales JOIN dw_products USING (product_id) GROUP BY ALL)
WINDOW best AS (ORDER BY revenue DESC, product_id)
ORDER BY rank"""

PRODUCT_PRICE_HISTORY = f"""
WITH days AS (SELECT product_id, full_date, max(price) AS price, sum(quantity) AS quantity,
                     sum(total_sale) AS total_sale
              FROM {DATED_SALES} GROUP BY ALL),
runs AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY full_date)
                   - row_number() OVER (PARTITION BY product_id, price ORDER BY full_date) AS run
         FROM days)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY min(full_date))::INT AS period_no, price,
       min(full_date) AS first_date, max(full_date) AS last_date, {QUANTITY}, {REVENUE} AS revenue
FROM runs GROUP BY product_id, price, run"""

PRODUCT_SALES_TREND = f"""
WITH sold AS (SELECT product_id, year(full_date) * 4 + quarter(full_date) AS period,
                     sum(total_sale) AS amount
              FROM {DATED_SALES} GROUP BY ALL),
periods AS (SELECT product_id,
                   unnest(generate_series(min(period), (SELECT max(period) FROM sold))) AS period
            FROM sold GROUP BY product_id),
series AS (SELECT product_id, coalesce(amount, 0) AS total_sale,
                  (period - avg(period) OVER (PARTITION BY product_id, period % 4)) / 4 AS years
           FROM periods LEFT JOIN sold USING (product_id, period))
SELECT product_id, count(*)::INT AS quarters, {REVENUE} AS revenue,
       IF(quarters >= 5, regr_slope(total_sale, years), NULL) AS yearly_trend,
       IF(revenue > 0, yearly_trend / avg(total_sale) * 100, NULL) AS trend_percent
FROM series GROUP BY product_id"""

MASTER_PRICE_DRIFT = f"""
SELECT product_id, d.product_price AS stored_price, m.product_price AS master_price,
       (master_price - stored_price)::DOUBLE / nullif(stored_price, 0)::DOUBLE * 100
           AS change_percent,
       coalesce(booked, 0) AS booked_revenue,
       (coalesce(total_quantity, 0) * master_price)::DECIMAL(28,2) AS revalued_revenue
FROM dw_products d JOIN {product_lookup_sql()} m USING (product_id)
LEFT JOIN (SELECT product_id, {REVENUE} AS booked, {QUANTITY} FROM dw_sales GROUP BY 1)
    USING (product_id)
WHERE d.product_price <> m.product_price"""

UNSOLD_PRODUCTS = f"""
WITH sold AS (SELECT product_id, full_date FROM {DATED_SALES} WHERE quantity > 0)
SELECT product_id, product_name, store_id,
       (SELECT max(full_date) FROM sold
        WHERE sold.product_id = p.product_id AND year(full_date) < 2024) AS last_sale_date
FROM {product_lookup_sql()} p
WHERE product_id NOT IN (SELECT product_id FROM sold WHERE year(full_date) = 2024)"""

# Label each node with its lowest reachable ID. Needs ``nodes (id)`` and symmetric ``links (a, b)``.
_CONNECTED_COMPONENTS_CTES = """
reach (id, low) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT links.b, min(reach.low)
    FROM reach JOIN links ON links.a = reach.id JOIN recurring.reach known ON known.id = links.b
    WHERE reach.low < known.low GROUP BY links.b)"""

SUPPLIER_IDENTITY_GROUPS = f"""
WITH RECURSIVE mentions AS (
    SELECT DISTINCT id, nullif({trim_sql("supplier_name")}, '') AS name
    FROM (SELECT {parse_integer_sql("supplier_id")} AS id, supplier_name FROM product_master
          UNION ALL SELECT supplier_id, supplier_name FROM dw_suppliers)
    WHERE id IS NOT NULL),
nodes AS (SELECT id, count(name) AS name_count FROM mentions GROUP BY id),
links AS (SELECT x.id AS a, y.id AS b FROM mentions x JOIN mentions y USING (name)),
{_CONNECTED_COMPONENTS_CTES}
SELECT id AS supplier_id, low AS group_id, count(*) OVER (PARTITION BY low) AS group_size,
       name_count
FROM nodes JOIN reach USING (id)"""

BASKET_SIZE_PROFILE = f"""
SELECT basket_size, count(*) AS transactions,
       count(*) / sum(count(*)) OVER () AS transaction_share, {REVENUE} AS revenue,
       revenue::DOUBLE / transactions AS mean_value,
       count(*) FILTER (stores > 1) AS multi_store_transactions
FROM (SELECT count(DISTINCT product_id) AS basket_size, count(DISTINCT store_id) AS stores,
             sum(total_sale) AS total_sale
      FROM dw_sales GROUP BY transaction_id)
GROUP BY basket_size"""

BASKET_CTES = """
WITH RECURSIVE members AS (SELECT DISTINCT transaction_id, product_id FROM dw_sales),
everything AS (SELECT count(DISTINCT transaction_id) AS n FROM dw_sales),
held AS (SELECT product_id AS id, count(*) AS baskets FROM members GROUP BY 1),
pairs AS (
    SELECT c.*, own.baskets AS own_baskets, partner.baskets AS partner_baskets,
           (FROM everything) AS n
    FROM (SELECT x.product_id, y.product_id AS partner_id, count(*) AS pair_baskets
          FROM members x JOIN members y USING (transaction_id)
          WHERE x.product_id <> y.product_id GROUP BY 1, 2) c
    JOIN held own ON own.id = product_id JOIN held partner ON partner.id = partner_id)"""

BUNDLE_RULES = f"""{BASKET_CTES}
SELECT product_id, partner_id, pair_baskets, pair_baskets / n AS support,
       pair_baskets / own_baskets AS confidence, confidence / (partner_baskets / n) AS lift
FROM pairs WHERE pair_baskets >= 3"""

BUNDLE_PARTNERS = f"""{BASKET_CTES}
SELECT pairs.product_id, row_number() OVER (PARTITION BY pairs.product_id
                                            ORDER BY pair_baskets DESC, partner_id)::INT AS rank,
       partner_id, partner.product_name AS partner_name, pair_baskets,
       (own.product_price + partner.product_price)::DECIMAL(18,2) AS bundle_price
FROM pairs JOIN dw_products own ON own.product_id = pairs.product_id
JOIN dw_products partner ON partner.product_id = partner_id
QUALIFY rank <= 3"""

APPROX_FREQUENT_PAIRS = f"""{BASKET_CTES}
SELECT product_id AS product1_id, partner_id AS product2_id, pair_baskets AS frequency,
       n AS basket_count
FROM pairs WHERE product_id < partner_id AND pair_baskets * 1000 >= 3 * n"""

FREQUENT_BUNDLES = f"""{BASKET_CTES},
holders AS (SELECT product_id, list(transaction_id) AS baskets FROM members GROUP BY 1),
needed AS (SELECT greatest(10, ceil(n / 10000)) FROM everything),
bundles (ids, baskets) AS (
    SELECT [product_id], baskets FROM holders WHERE len(baskets) >= (FROM needed)
    UNION ALL
    SELECT list_append(ids, product_id), list(transaction_id)
    FROM (SELECT ids, unnest(baskets) AS transaction_id FROM bundles)
    JOIN members USING (transaction_id)
    WHERE product_id > ids[-1] GROUP BY ids, product_id HAVING count(*) >= (FROM needed))
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS bundle_size,
       len(b.baskets) AS baskets, len(b.baskets) / (FROM everything) AS support
FROM bundles b WHERE len(ids) > 1"""

PRODUCT_FAMILIES = f"""{BASKET_CTES},
nodes AS (SELECT id FROM held),
links AS (SELECT product_id AS a, partner_id AS b FROM pairs
          WHERE pair_baskets >= 3 AND pair_baskets * 10 >= greatest(own_baskets, partner_baskets)),
{_CONNECTED_COMPONENTS_CTES}
SELECT id AS product_id, low AS family_id, count(*) OVER (PARTITION BY low) AS family_size,
       (SELECT count(*) FROM links WHERE a = id) AS link_count
FROM reach"""
