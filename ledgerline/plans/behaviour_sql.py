"""Reference SQL (DuckDB) for the reports in :mod:`ledgerline.plans.behaviour`."""

from __future__ import annotations

from ledgerline.plans.model_sql import LINES_CTE, MODEL_WITH, ratio

_DL = "dl AS (SELECT * FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"

CUSTOMER_ORDER_INTERVALS_SQL = f"""{MODEL_WITH}, {_DL},
days AS (SELECT DISTINCT customer_id, order_date FROM dl),
gaps AS (SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days),
per AS (SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
          count(*) AS order_days, max(gap) AS max_gap_days FROM gaps GROUP BY customer_id HAVING count(*) >= 2)
SELECT p.customer_id, p.first_order_date, p.last_order_date, s.total_orders AS orders, p.order_days,
  {ratio('p.last_order_date - p.first_order_date', 'p.order_days - 1', 2)} AS avg_gap_days,
  CAST(p.max_gap_days AS INTEGER) AS max_gap_days
FROM per p JOIN customer_stats s ON p.customer_id = s.customer_id"""

NEW_VS_RETURNING_BY_MONTH_SQL = f"""{MODEL_WITH}, {_DL},
f AS (SELECT customer_id, min(order_date) AS fd FROM dl GROUP BY 1),
cm AS (SELECT customer_id, year(order_date) AS y, month(order_date) AS mth, sum(sales) AS s FROM dl GROUP BY 1, 2, 3),
t AS (SELECT cm.*, (cm.y = year(f.fd) AND cm.mth = month(f.fd)) AS is_new FROM cm JOIN f ON cm.customer_id = f.customer_id)
SELECT CAST(y AS INTEGER) AS "year", CAST(mth AS INTEGER) AS "month",
  count(*) FILTER (WHERE is_new) AS new_customers, count(*) FILTER (WHERE NOT is_new) AS returning_customers,
  CAST(coalesce(sum(s) FILTER (WHERE is_new), 0) AS DECIMAL(28,2)) AS new_sales,
  CAST(coalesce(sum(s) FILTER (WHERE NOT is_new), 0) AS DECIMAL(28,2)) AS returning_sales
FROM t GROUP BY 1, 2"""

COHORT_RETENTION_SQL = f"""{MODEL_WITH}, {_DL},
f AS (SELECT customer_id, year(min(order_date)) AS cohort_year FROM dl GROUP BY 1),
a AS (SELECT DISTINCT customer_id, year(order_date) AS active_year FROM dl),
sz AS (SELECT cohort_year, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.cohort_year AS INTEGER) AS cohort_year, CAST(a.active_year AS INTEGER) AS active_year, sz.cohort_size,
  count(*) AS active_customers, {ratio('count(*)', 'sz.cohort_size', 1, factor=100)} AS retention_pct
FROM a JOIN f ON a.customer_id = f.customer_id JOIN sz ON f.cohort_year = sz.cohort_year
GROUP BY f.cohort_year, a.active_year, sz.cohort_size"""

CUSTOMER_RFM_SCORES_SQL = f"""{MODEL_WITH}, {_DL},
last AS (SELECT customer_id, max(order_date) AS ld FROM dl GROUP BY 1),
b AS (SELECT l.customer_id, CAST((SELECT max(order_date) FROM lines) - l.ld AS INTEGER) AS recency_days,
        s.total_orders AS frequency, CAST(coalesce(s.total_sales, 0) AS DECIMAL(28,2)) AS monetary
      FROM last l JOIN customer_stats s ON l.customer_id = s.customer_id),
sc AS (SELECT *, CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC, customer_id) AS INTEGER) AS r_score,
         CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
         CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_score FROM b)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM sc"""

CUSTOMER_CHURN_FLAGS_SQL = f"""{MODEL_WITH}, {_DL},
days AS (SELECT DISTINCT customer_id, order_date FROM dl),
gaps AS (SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days),
per AS (SELECT customer_id, max(order_date) AS last_order_date, CAST(max(gap) AS INTEGER) AS max_gap_days
        FROM gaps GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, last_order_date,
  CAST((SELECT max(order_date) FROM lines) - last_order_date AS INTEGER) AS days_since_last, max_gap_days,
  CAST((SELECT max(order_date) FROM lines) - last_order_date AS INTEGER) > max_gap_days AS overdue
FROM per"""

CUSTOMER_TRAILING_SALES_SQL = f"""WITH {LINES_CTE},
known AS (SELECT * FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
days AS (SELECT DISTINCT customer_id, order_date AS d FROM known),
sums AS (
  SELECT days.customer_id, d AS order_date,
    count(DISTINCT CASE WHEN order_date > d - 90 THEN order_id END) AS orders_90d,
    CAST(coalesce(sum(CASE WHEN order_date > d - 90 THEN sales END), 0) AS DECIMAL(28,2)) AS sales_90d,
    CAST(coalesce(sum(CASE WHEN order_date <= d - 90 THEN sales END), 0) AS DECIMAL(28,2)) AS sales_before
  FROM days JOIN known ON known.customer_id = days.customer_id AND order_date BETWEEN d - 179 AND d GROUP BY 1, 2)
SELECT *, CAST(sales_90d - sales_before AS DECIMAL(28,2)) AS sales_change FROM sums"""
