"""Reference SQL (DuckDB) for the summaries in :mod:`ledgerline.plans.profile`."""

from __future__ import annotations

from ledgerline.plans.model_sql import (
    CUSTOMER_ROWS_CTE,
    CUSTOMERS_SQL,
    LINES_CTE,
    MODEL_WITH,
    PRODUCTS_SQL,
    ROW_COUNTS_SQL,
    ratio,
)

__all__ = ["ROW_COUNTS_SQL"]

DATASET_PROFILE_SQL = f"""WITH {LINES_CTE}
SELECT (SELECT count(*) FROM order_rows) AS raw_rows, count(*) AS line_rows, count(DISTINCT order_id) AS orders,
  count(DISTINCT customer_id) AS customer_ids, (SELECT count(*) FROM ({CUSTOMERS_SQL})) AS customer_rows,
  count(DISTINCT product_id) AS product_ids, (SELECT count(*) FROM ({PRODUCTS_SQL})) AS product_rows,
  (SELECT count(DISTINCT category) FROM order_rows) AS categories,
  (SELECT count(DISTINCT region) FROM order_rows) AS regions,
  min(order_date) AS first_date, max(order_date) AS last_date
FROM lines"""

LINE_VALUE_SUMMARY_SQL = f"""WITH {LINES_CTE},
s AS (SELECT sum(sales) AS s, count(sales) AS n, max(sales) AS mx FROM lines),
a AS (SELECT count(*) AS above FROM lines, s WHERE lines.sales * s.n > s.s)
SELECT s.n AS lines, {ratio('s.s', 's.n', 2, precision=28)} AS avg_sales,
  CASE WHEN s.n > 0 THEN a.above END AS lines_above,
  CASE WHEN s.n > 0 THEN {ratio('a.above', 's.n', 1, factor=100)} END AS pct_above,
  s.mx AS max_sales
FROM s, a"""

# Summary of a set of customer totals ``t(v)``; shared by the plain and fan-out forms.
_VALUE_SUMMARY_TAIL = f"""s AS (SELECT count(*) AS n, sum(v) AS s, max(v) AS mx FROM t),
a AS (SELECT count(*) AS above, sum(v) AS above_sales FROM t, s WHERE t.v * s.n > s.s),
med AS (SELECT v, row_number() OVER (ORDER BY v) AS pos FROM t),
m AS (SELECT {ratio('sum(v)', 'count(*)', 2, precision=28)} AS median_total FROM med, s
      WHERE pos = (s.n + 1) // 2 OR pos = s.n // 2 + 1)
SELECT s.n AS customers, {ratio('s.s', 's.n', 2, precision=28)} AS avg_total, m.median_total,
  a.above AS customers_above, {ratio('a.above', 's.n', 1, factor=100)} AS pct_above,
  {ratio('coalesce(a.above_sales, 0)', 's.s', 1, factor=100)} AS revenue_pct_above,
  {ratio('s.mx * s.n', 's.s', 1)} AS top_to_avg_ratio
FROM s, a, m"""

CUSTOMER_VALUE_SUMMARY_SQL = f"""{MODEL_WITH},
t AS (SELECT total_sales AS v FROM customer_stats WHERE total_sales IS NOT NULL),
{_VALUE_SUMMARY_TAIL}"""

CUSTOMER_VALUE_SUMMARY_FANOUT_SQL = f"""{MODEL_WITH}, {CUSTOMER_ROWS_CTE},
pairs AS (SELECT l.*, c.customer_name AS row_name, c.segment AS row_segment FROM lines l
          JOIN customer_rows c ON l.customer_id = c.customer_id),
t AS (SELECT CAST(sum(sales) AS DECIMAL(28,2)) AS v FROM pairs GROUP BY customer_id, row_name, row_segment
      HAVING sum(sales) IS NOT NULL),
{_VALUE_SUMMARY_TAIL}"""

TOTALS_RECONCILIATION_SQL = f"""{MODEL_WITH},
v AS (
  SELECT 'lines' AS "view", CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales FROM lines
  UNION ALL SELECT 'years', CAST(sum(t) AS DECIMAL(28,2)) FROM (SELECT sum(sales) AS t FROM lines GROUP BY year(order_date))
  UNION ALL SELECT 'regions', CAST(sum(t) AS DECIMAL(28,2)) FROM (SELECT sum(sales) AS t FROM lines GROUP BY sale_region)
  UNION ALL SELECT 'customers', CAST(sum(total_sales) AS DECIMAL(28,2)) FROM customer_stats
  UNION ALL SELECT 'categories', CAST(sum(t) AS DECIMAL(28,2)) FROM (
    SELECT sum(l.sales) AS t FROM lines l JOIN product_labels p ON l.product_id = p.product_id
    GROUP BY p.category, p.sub_category))
SELECT "view", total_sales,
  CAST(coalesce((SELECT total_sales FROM v WHERE "view" = 'lines'), 0) - coalesce(total_sales, 0) AS DECIMAL(28,2)) AS missing
FROM v"""

REVENUE_CONCENTRATION_SQL = f"""{MODEL_WITH},
t AS (SELECT customer_id, total_sales FROM customer_stats WHERE total_sales IS NOT NULL),
d AS (SELECT ntile(10) OVER (ORDER BY total_sales DESC, customer_id) AS decile, total_sales FROM t),
g AS (SELECT CAST(decile AS INTEGER) AS decile, count(*) AS customers, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales
      FROM d GROUP BY decile)
SELECT decile, customers, total_sales,
  {ratio('total_sales', '(SELECT sum(total_sales) FROM t)', 1, factor=100)} AS share_pct,
  {ratio('sum(total_sales) OVER (ORDER BY decile)', '(SELECT sum(total_sales) FROM t)', 1, factor=100)} AS cumulative_pct
FROM g"""

