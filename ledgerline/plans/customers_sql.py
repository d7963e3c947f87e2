"""Reference SQL (DuckDB) for the customer reports in :mod:`ledgerline.plans.customers`."""

from __future__ import annotations

from ledgerline.plans.model_sql import FANOUT_WITH, MODEL_WITH, ratio

_MEAN_LINE = "(SELECT sum(sales) FROM lines)", "(SELECT count(sales) FROM lines)"
_MEAN_TOTAL = "(SELECT sum(total_sales) FROM customer_stats)", "(SELECT count(total_sales) FROM customer_stats)"

LINES_ABOVE_AVERAGE_SQL = f"""{MODEL_WITH}
SELECT l.order_id, l.customer_id, l.product_id, c.customer_name, p.product_name, l.sales,
       {ratio(_MEAN_LINE[0], _MEAN_LINE[1], 2, precision=28)} AS avg_sales
FROM lines l JOIN customer_labels c ON l.customer_id = c.customer_id
JOIN product_labels p ON l.product_id = p.product_id
WHERE l.sales * {_MEAN_LINE[1]} > {_MEAN_LINE[0]}"""

LINES_ABOVE_AVERAGE_FANOUT_SQL = f"""{FANOUT_WITH}
SELECT l.order_id, c.customer_name, p.product_name, l.sales,
       {ratio(_MEAN_LINE[0], _MEAN_LINE[1], 2, precision=28)} AS avg_sales
FROM lines l JOIN customer_rows c ON l.customer_id = c.customer_id
JOIN product_rows p ON l.product_id = p.product_id
WHERE l.sales * {_MEAN_LINE[1]} > {_MEAN_LINE[0]}"""

LARGEST_LINE_PER_CUSTOMER_SQL = f"""{MODEL_WITH},
best AS (SELECT customer_id, order_id, sales,
           row_number() OVER (PARTITION BY customer_id ORDER BY sales DESC, order_id ASC) AS rn
         FROM lines WHERE customer_id IS NOT NULL AND sales IS NOT NULL)
SELECT b.customer_id, c.customer_name, b.order_id, b.sales AS highest_order_sales
FROM best b LEFT JOIN customer_labels c ON b.customer_id = c.customer_id WHERE rn = 1"""

CUSTOMER_TOTALS_SQL = f"""{MODEL_WITH}
SELECT customer_id, customer_name, segment, total_sales, total_orders FROM customer_stats"""

CUSTOMERS_ABOVE_AVERAGE_SQL = f"""{MODEL_WITH}
SELECT customer_id, customer_name, segment, total_sales,
       {ratio(_MEAN_TOTAL[0], _MEAN_TOTAL[1], 2, precision=28)} AS avg_total_sales
FROM customer_stats WHERE total_sales * {_MEAN_TOTAL[1]} > {_MEAN_TOTAL[0]}"""

CUSTOMER_RANKING_SQL = f"""{MODEL_WITH}
SELECT customer_id, customer_name, segment, region, total_sales,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank,
  dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS dense_rank,
  ntile(4) OVER (ORDER BY total_sales DESC NULLS LAST, customer_id ASC) AS quartile
FROM customer_stats"""

PURCHASE_SEQUENCE_SQL = f"""{MODEL_WITH}
SELECT l.customer_id, c.customer_name, l.order_id, l.product_id, l.order_date, l.sales,
  row_number() OVER w AS order_sequence,
  CAST(sum(l.sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total
FROM lines l LEFT JOIN customer_labels c ON l.customer_id = c.customer_id
WHERE l.customer_id IS NOT NULL
WINDOW w AS (PARTITION BY l.customer_id ORDER BY l.order_date ASC NULLS FIRST, l.order_id,
             l.product_id ASC NULLS FIRST, l.sales ASC NULLS FIRST, l.ship_date ASC NULLS FIRST,
             l.ship_mode ASC NULLS FIRST, l.quantity ASC NULLS FIRST, l.discount ASC NULLS FIRST, l.profit ASC NULLS FIRST)"""

TOP_RANKED_CUSTOMERS_SQL = f"""{MODEL_WITH}
SELECT * FROM (SELECT customer_id, customer_name, segment, total_orders, total_sales,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS "rank" FROM customer_stats) WHERE "rank" <= 3"""

CUSTOMER_SCORECARD_SQL = f"""{MODEL_WITH}
SELECT customer_id, customer_name, segment, region, total_orders,
  {ratio('total_sales', 'sales_lines', 2, precision=28)} AS avg_order_value,
  total_sales, total_profit,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank,
  rank() OVER (ORDER BY total_profit DESC NULLS LAST) AS profit_rank,
  ntile(4) OVER (ORDER BY total_sales DESC NULLS LAST, customer_id ASC) AS sales_quartile
FROM customer_stats"""

TOP_CUSTOMERS_SQL = f"""{MODEL_WITH},
top AS (SELECT * FROM customer_stats ORDER BY total_sales DESC NULLS LAST, customer_id ASC LIMIT 5)
SELECT customer_id, customer_name, segment, region, total_orders AS orders, total_sales, total_profit,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS "rank" FROM top"""

BOTTOM_CUSTOMERS_SQL = f"""{MODEL_WITH},
bottom AS (SELECT * FROM customer_stats ORDER BY total_sales ASC NULLS FIRST, customer_id ASC LIMIT 5)
SELECT customer_id, customer_name, segment, total_orders AS orders, total_sales,
  rank() OVER (ORDER BY total_sales ASC NULLS FIRST) AS rank_from_bottom FROM bottom"""

SINGLE_ORDER_CUSTOMERS_SQL = f"""{MODEL_WITH}
SELECT customer_id, customer_name, segment, region, total_orders AS order_count, total_sales
FROM customer_stats WHERE total_orders = 1"""

_ROUNDED_MEAN = ratio(_MEAN_TOTAL[0], _MEAN_TOTAL[1], 2, precision=28)
CUSTOMER_GAP_TO_AVERAGE_SQL = f"""{MODEL_WITH},
above AS (SELECT customer_id, customer_name, segment, total_sales, {_ROUNDED_MEAN} AS avg_customer_sales
          FROM customer_stats WHERE total_sales > {_ROUNDED_MEAN})
SELECT customer_id, customer_name, segment, total_sales, avg_customer_sales,
  CAST(total_sales - avg_customer_sales AS DECIMAL(28,2)) AS above_avg_by,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS "rank" FROM above"""

LARGEST_ORDER_PER_CUSTOMER_SQL = f"""{MODEL_WITH},
orders AS (SELECT customer_id, order_id, CAST(sum(sales) AS DECIMAL(28,2)) AS v FROM lines
           WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id),
best AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY v DESC NULLS LAST, order_id) AS rn FROM orders)
SELECT b.customer_id, c.customer_name, c.segment, b.order_id AS best_order_id, b.v AS highest_order_value
FROM best b LEFT JOIN customer_labels c ON b.customer_id = c.customer_id WHERE rn = 1"""

_PAIRS = "pairs AS (SELECT l.*, c.customer_name, c.segment, c.city, c.state, c.region, c.country FROM lines l JOIN customer_rows c ON l.customer_id = c.customer_id)"

CUSTOMER_TOTALS_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS}
SELECT customer_id, customer_name, segment, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales,
  count(DISTINCT order_id) AS total_orders
FROM pairs GROUP BY customer_id, customer_name, segment"""

CUSTOMER_RANKING_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS},
t AS (SELECT customer_id, customer_name, segment, region, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales
      FROM pairs GROUP BY customer_id, customer_name, segment, region)
SELECT *, rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank,
  dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS dense_rank,
  ntile(4) OVER (ORDER BY total_sales DESC NULLS LAST, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST,
                 segment ASC NULLS FIRST, region ASC NULLS FIRST) AS quartile
FROM t"""

PURCHASE_SEQUENCE_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS}
SELECT customer_id, customer_name, order_id, order_date, sales,
  row_number() OVER w AS order_sequence,
  CAST(sum(sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total
FROM pairs
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id, product_id ASC NULLS FIRST,
  sales ASC NULLS FIRST, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST, city ASC NULLS FIRST,
  state ASC NULLS FIRST, region ASC NULLS FIRST, country ASC NULLS FIRST, ship_date ASC NULLS FIRST,
  ship_mode ASC NULLS FIRST, quantity ASC NULLS FIRST, discount ASC NULLS FIRST, profit ASC NULLS FIRST)"""

# --- fan-out variants of the customer reports: aggregates over (line, customer row) pairs ---

_FS_SUMS = """CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales, CAST(sum(profit) AS DECIMAL(28,2)) AS total_profit,
  count(DISTINCT order_id) AS total_orders, count(sales) AS sales_lines"""
_FS_NAME = f"fs AS (SELECT customer_id, customer_name, segment, {_FS_SUMS} FROM pairs GROUP BY customer_id, customer_name, segment)"
_FS_REGION = (
    f"fs AS (SELECT customer_id, customer_name, segment, region, {_FS_SUMS} FROM pairs "
    "GROUP BY customer_id, customer_name, segment, region)"
)
_FS_ID = f"""fs AS (SELECT p.customer_id, c.customer_name, c.segment, c.region, p.total_sales, p.total_profit,
  p.total_orders, p.sales_lines
  FROM (SELECT customer_id, {_FS_SUMS} FROM pairs GROUP BY customer_id) p
  LEFT JOIN customer_labels c ON p.customer_id = c.customer_id)"""
_FS_MEAN = "(SELECT sum(total_sales) FROM fs)", "(SELECT count(total_sales) FROM fs)"

CUSTOMERS_ABOVE_AVERAGE_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS}, {_FS_NAME}
SELECT customer_id, customer_name, segment, total_sales,
       {ratio(_FS_MEAN[0], _FS_MEAN[1], 2, precision=28)} AS avg_total_sales
FROM fs WHERE total_sales * {_FS_MEAN[1]} > {_FS_MEAN[0]}"""

TOP_RANKED_CUSTOMERS_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS}, {_FS_NAME}
SELECT * FROM (SELECT customer_id, customer_name, segment, total_orders, total_sales,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS "rank" FROM fs) WHERE "rank" <= 3"""

CUSTOMER_SCORECARD_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS}, {_FS_REGION}
SELECT customer_id, customer_name, segment, region, total_orders,
  {ratio('total_sales', 'sales_lines', 2, precision=28)} AS avg_order_value,
  total_sales, total_profit,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank,
  rank() OVER (ORDER BY total_profit DESC NULLS LAST) AS profit_rank,
  ntile(4) OVER (ORDER BY total_sales DESC NULLS LAST, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST,
                 segment ASC NULLS FIRST, region ASC NULLS FIRST) AS sales_quartile
FROM fs"""

TOP_CUSTOMERS_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS}, {_FS_ID},
top AS (SELECT * FROM fs ORDER BY total_sales DESC NULLS LAST, customer_id ASC LIMIT 5)
SELECT customer_id, customer_name, segment, region, total_orders AS orders, total_sales, total_profit,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS "rank" FROM top"""

BOTTOM_CUSTOMERS_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS}, {_FS_ID},
bottom AS (SELECT * FROM fs ORDER BY total_sales ASC NULLS FIRST, customer_id ASC LIMIT 5)
SELECT customer_id, customer_name, segment, total_orders AS orders, total_sales,
  rank() OVER (ORDER BY total_sales ASC NULLS FIRST) AS rank_from_bottom FROM bottom"""

_FS_ROUNDED = ratio(_FS_MEAN[0], _FS_MEAN[1], 2, precision=28)
CUSTOMER_GAP_TO_AVERAGE_FANOUT_SQL = f"""{FANOUT_WITH}, {_PAIRS}, {_FS_ID},
above AS (SELECT customer_id, customer_name, segment, total_sales, {_FS_ROUNDED} AS avg_customer_sales
          FROM fs WHERE total_sales > {_FS_ROUNDED})
SELECT customer_id, customer_name, segment, total_sales, avg_customer_sales,
  CAST(total_sales - avg_customer_sales AS DECIMAL(28,2)) AS above_avg_by,
  rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS "rank" FROM above"""
