"""DuckDB reference queries for the jobs in `customers`."""

from tillhouse.plans.reports_sql import DATED_SALES, REVENUE

PURCHASES = (
    f"WITH purchases AS (SELECT * FROM {DATED_SALES} WHERE customer_id IS NOT NULL)"
)

CUSTOMER_RFM = f"""{PURCHASES},
profiles AS (
    SELECT customer_id,
           ((SELECT max(full_date) FROM purchases) - max(full_date))::INT AS recency_days,
           count(DISTINCT transaction_id) AS frequency, {REVENUE} AS monetary
    FROM purchases GROUP BY 1)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM profiles"""

CUSTOMER_COHORT_RETENTION = f"""{PURCHASES},
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
            FROM (SELECT customer_id, date_trunc('month', min(full_date))::DATE AS cohort_month
                  FROM purchases GROUP BY 1))
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, {REVENUE} AS revenue
FROM purchases JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3"""

CUSTOMER_PURCHASE_GAPS = f"""{PURCHASES}
SELECT customer_id, count(*) AS shopping_days, min(full_date) AS first_date,
       max(full_date) AS last_date, avg(gap) AS mean_gap_days,
       quantile_cont(gap, 0.5) AS median_gap_days, max(gap)::INT AS max_gap_days
FROM (SELECT *, full_date - lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) AS gap
      FROM (SELECT DISTINCT customer_id, full_date FROM purchases))
GROUP BY 1 HAVING count(*) > 1"""
