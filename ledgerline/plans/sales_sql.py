"""Reference SQL (DuckDB) for the reports in :mod:`ledgerline.plans.sales`."""

from __future__ import annotations

from ledgerline.plans.model_sql import FANOUT_WITH, LINES_CTE, MODEL_WITH, ratio, sql_line_fields

_LP = "lp AS (SELECT l.*, p.product_name, p.category, p.sub_category FROM lines l JOIN product_labels p ON l.product_id = p.product_id)"
_T = "CAST({} AS DECIMAL(28,2))"


def _tot(expr: str) -> str:
    return _T.format(expr)


CATEGORY_PROFITABILITY_SQL = f"""{MODEL_WITH}, {_LP},
g AS (SELECT category, sub_category, count(DISTINCT order_id) AS orders, sum(quantity) AS units_sold,
        {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit
      FROM lp GROUP BY category, sub_category)
SELECT *, {ratio('total_profit', 'total_sales', 1, factor=100)} AS profit_margin_pct FROM g"""

CATEGORY_PROFITABILITY_FANOUT_SQL = f"""{FANOUT_WITH},
pairs AS (SELECT l.*, p.category, p.sub_category FROM lines l JOIN product_rows p ON l.product_id = p.product_id),
g AS (SELECT category, sub_category, count(DISTINCT order_id) AS orders, sum(quantity) AS units_sold,
        {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit
      FROM pairs GROUP BY category, sub_category)
SELECT *, {ratio('total_profit', 'total_sales', 1, factor=100)} AS profit_margin_pct FROM g"""

YEARLY_TREND_SQL = f"""WITH {LINES_CTE}
SELECT CAST(year(order_date) AS INTEGER) AS "year", count(DISTINCT order_id) AS orders, {_tot('sum(sales)')} AS total_sales,
  {ratio('sum(sales)', 'count(sales)', 2, precision=28)} AS avg_order_sales, {_tot('sum(profit)')} AS total_profit
FROM lines GROUP BY 1"""

MONTHLY_SALES_TREND_SQL = f"""WITH {LINES_CTE}
SELECT CAST(year(order_date) AS INTEGER) AS "year", CAST(month(order_date) AS INTEGER) AS "month",
  count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS units,
  {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit
FROM lines GROUP BY 1, 2"""

YEARLY_GROWTH_SQL = f"""WITH {LINES_CTE},
y AS (SELECT CAST(year(order_date) AS INTEGER) AS "year", {_tot('sum(sales)')} AS total_sales FROM lines
      WHERE order_date IS NOT NULL GROUP BY 1)
SELECT a."year", a.total_sales, b.total_sales AS prev_year_sales,
  {ratio('a.total_sales - b.total_sales', 'b.total_sales', 1, factor=100)} AS growth_pct
FROM y a LEFT JOIN y b ON b."year" = a."year" - 1"""

REGIONAL_PERFORMANCE_SQL = f"""WITH {LINES_CTE}
SELECT sale_region AS region, count(DISTINCT customer_id) AS customer_count, count(DISTINCT order_id) AS order_count,
  {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit,
  CAST(rank() OVER (ORDER BY sum(sales) DESC NULLS LAST) AS INTEGER) AS region_rank
FROM lines GROUP BY sale_region"""

REGIONAL_PERFORMANCE_FANOUT_SQL = f"""{FANOUT_WITH},
pairs AS (SELECT l.*, c.region FROM lines l JOIN customer_rows c ON l.customer_id = c.customer_id)
SELECT region, count(DISTINCT customer_id) AS customer_count, count(DISTINCT order_id) AS order_count,
  {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit,
  CAST(rank() OVER (ORDER BY sum(sales) DESC NULLS LAST) AS INTEGER) AS region_rank
FROM pairs GROUP BY region"""

STATE_PERFORMANCE_SQL = f"""WITH sl AS (
  SELECT order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit,
         min(state) AS state FROM ({sql_line_fields('order_rows', ', state')})
  GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit)
SELECT state, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
  {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit,
  CAST(rank() OVER (ORDER BY sum(sales) DESC NULLS LAST) AS INTEGER) AS state_rank
FROM sl GROUP BY state"""

SEGMENT_PERFORMANCE_SQL = f"""{MODEL_WITH},
cl AS (SELECT l.*, c.segment FROM lines l JOIN customer_labels c ON l.customer_id = c.customer_id),
g AS (SELECT segment, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
        {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit FROM cl GROUP BY segment)
SELECT *, {ratio('total_sales', 'customers', 2, precision=28)} AS sales_per_customer FROM g"""

DISCOUNT_PROFITABILITY_SQL = f"""WITH {LINES_CTE},
g AS (SELECT discount, count(*) AS lines, count(*) FILTER (WHERE profit < 0) AS loss_lines,
        {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit FROM lines GROUP BY discount)
SELECT *, {ratio('total_profit', 'total_sales', 1, factor=100)} AS margin_pct FROM g"""

CUSTOMER_CATEGORY_MIX_SQL = f"""{MODEL_WITH}, {_LP},
cc AS (SELECT customer_id, category, {_tot('sum(sales)')} AS category_sales FROM lp
       WHERE customer_id IS NOT NULL GROUP BY customer_id, category)
SELECT customer_id, category, category_sales,
  {ratio('category_sales', 'sum(category_sales) OVER (PARTITION BY customer_id)', 1, factor=100)} AS share_pct
FROM cc"""

_PT = """pt AS (SELECT l.product_id, p.product_name, p.category, p.sub_category,
  CAST(sum(l.sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(l.profit) AS DECIMAL(28,2)) AS total_profit,
  sum(l.quantity) AS units, count(*) AS lines, sum(l.discount) AS dsum, count(l.discount) AS dn
  FROM lines l JOIN product_labels p ON l.product_id = p.product_id
  GROUP BY l.product_id, p.product_name, p.category, p.sub_category)"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{MODEL_WITH}, {_PT}
SELECT * FROM (SELECT category, product_id, product_name, total_sales, units,
  CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS "rank" FROM pt)
WHERE "rank" <= 3"""

LOSS_MAKING_PRODUCTS_SQL = f"""{MODEL_WITH}, {_PT}
SELECT product_id, product_name, category, sub_category, lines, total_sales, total_profit,
  {ratio('dsum', 'dn', 2)} AS avg_discount FROM pt WHERE total_profit < 0"""

ORDER_TOTALS_SQL = f"""WITH {LINES_CTE}
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date, count(*) AS lines,
  sum(quantity) AS units, {_tot('sum(sales)')} AS order_sales, {_tot('sum(profit)')} AS order_profit
FROM lines GROUP BY order_id"""

SHIP_MODE_LEAD_TIMES_SQL = f"""WITH {LINES_CTE},
d AS (SELECT ship_mode, CAST(ship_date - order_date AS INTEGER) AS lead FROM lines)
SELECT ship_mode, count(*) AS lines, count(lead) AS dated_lines, {ratio('sum(lead)', 'count(lead)', 2)} AS avg_days,
  min(lead) AS min_days, max(lead) AS max_days, count(*) FILTER (WHERE lead < 0) AS early_lines
FROM d GROUP BY ship_mode"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {LINES_CTE},
o AS (SELECT order_id, count(*) AS k, sum(sales) AS s FROM lines GROUP BY order_id)
SELECT k AS lines_per_order, count(*) AS orders, {_tot('sum(s)')} AS total_sales,
  {ratio('sum(s)', 'count(*)', 2, precision=28)} AS avg_order_sales FROM o GROUP BY k"""

REGION_CATEGORY_MATRIX_SQL = f"""{MODEL_WITH},
x AS (SELECT l.sale_region, l.sales, p.category FROM lines l LEFT JOIN product_labels p ON l.product_id = p.product_id)
SELECT sale_region AS region,
  {_tot("coalesce(sum(sales) FILTER (WHERE category = 'Home'), 0)")} AS home_sales,
  {_tot("coalesce(sum(sales) FILTER (WHERE category = 'Office'), 0)")} AS office_sales,
  {_tot("coalesce(sum(sales) FILTER (WHERE category = 'Electronics'), 0)")} AS electronics_sales,
  {_tot("coalesce(sum(sales) FILTER (WHERE category = 'Garden'), 0)")} AS garden_sales,
  {_tot("coalesce(sum(sales) FILTER (WHERE category IS NULL OR category NOT IN ('Home', 'Office', 'Electronics', 'Garden')), 0)")} AS other_sales
FROM x GROUP BY sale_region"""

LARGEST_ORDERS_BY_CATEGORY_SQL = f"""{MODEL_WITH},
orders AS (SELECT customer_id, order_id, sum(sales) AS v FROM lines WHERE customer_id IS NOT NULL GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY v DESC NULLS LAST, order_id) AS rn FROM orders),
top AS (SELECT customer_id, order_id FROM best WHERE rn = 1 ORDER BY v DESC NULLS LAST, customer_id LIMIT 5)
SELECT p.category, p.sub_category, count(DISTINCT (l.customer_id, l.order_id)) AS orders, {_tot('sum(l.sales)')} AS total_sales
FROM lines l JOIN top t ON l.customer_id = t.customer_id AND l.order_id = t.order_id
JOIN product_labels p ON l.product_id = p.product_id
GROUP BY p.category, p.sub_category"""

PRODUCT_PAIRS_IN_ORDERS_SQL = f"""WITH {LINES_CTE},
items AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
  CAST(count(*) * 100.0 / (SELECT count(DISTINCT order_id) FROM lines) AS DOUBLE) AS support_pct
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3"""

CATEGORY_SEASONALITY_SQL = f"""{MODEL_WITH}, {_LP},
m AS (SELECT category, CAST(year(order_date) AS INTEGER) AS "year", CAST(month(order_date) AS INTEGER) AS "month",
        {_tot('sum(sales)')} AS month_sales FROM lp WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT category, "year", "month", month_sales,
  {ratio('month_sales', 'sum(month_sales) OVER (PARTITION BY category, "year")', 1, factor=100)} AS share_pct
FROM m"""

SHIP_MODE_MARGIN_SQL = f"""{MODEL_WITH},
x AS (SELECT l.*, c.segment, CAST(l.ship_date - l.order_date AS INTEGER) AS lead FROM lines l
      JOIN customer_labels c ON l.customer_id = c.customer_id),
g AS (SELECT ship_mode, segment, count(*) AS lines, {_tot('sum(sales)')} AS total_sales,
        {_tot('sum(profit)')} AS total_profit, sum(lead) AS ls, count(lead) AS ln FROM x GROUP BY ship_mode, segment)
SELECT ship_mode, segment, lines, total_sales, total_profit,
  {ratio('total_profit', 'total_sales', 1, factor=100)} AS margin_pct, {ratio('ls', 'ln', 2)} AS avg_lead_days
FROM g"""

SALES_SUBTOTALS_SQL = f"""{MODEL_WITH}, l AS (
  SELECT l.*, sale_region AS region, category, CAST(year(order_date) AS INTEGER) AS "year"
  FROM lines l LEFT JOIN product_labels p ON l.product_id = p.product_id)
SELECT grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category, grouping("year") = 0 AS by_year,
  region, category, "year", count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
  {_tot('sum(sales)')} AS total_sales, {_tot('sum(profit)')} AS total_profit
FROM l GROUP BY CUBE (region, category, "year") HAVING count(*) > 0"""
