"""Reference SQL (DuckDB) for the merges in :mod:`ledgerline.plans.corrections`."""

from __future__ import annotations

from ledgerline.plans.model_sql import sql_line_fields, sql_lines, sql_parse_date

_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "profit",
]
_ALL = ", ".join(_COLUMNS + ["loaded_at"])


def _latest(source: str) -> str:
    return (
        f"SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn "
        f"FROM {source}) WHERE rn = 1"
    )


_MERGED = f"merged AS ({_latest('(SELECT * FROM order_rows UNION ALL SELECT * FROM late_rows)')})"

MERGE_LATE_ROWS_SQL = f"WITH {_MERGED} SELECT * FROM merged"

ORDER_LINES_AFTER_CORRECTIONS_SQL = f"WITH {_MERGED} {sql_lines('merged')}"

_CHANGED = ", ".join(
    f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(_COLUMNS)
)
LATE_ROWS_CHANGE_LOG_SQL = f"""WITH o AS ({_latest('order_rows')}), n AS ({_latest('late_rows')})
SELECT * FROM (
  SELECT o.row_id, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed, o.sales AS old_sales, n.sales AS new_sales
  FROM o JOIN n ON o.row_id = n.row_id) WHERE len(changed) > 0"""

_KEY = (
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id", "sales", "quantity", "discount", "profit",
)
_SAME = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in _KEY)
_MONTH = 'CAST(year(order_date) AS INTEGER) AS "year", CAST(month(order_date) AS INTEGER) AS "month"'
RESTATED_MONTHS_SQL = f"""WITH {_MERGED}, b AS ({sql_lines()}), a AS ({sql_lines('merged')}),
moves AS (
  SELECT {_MONTH}, sales AS sb, 0 AS sa, profit AS pb, 0 AS pa, 0 AS added,
         CASE WHEN NOT EXISTS (SELECT 1 FROM a WHERE {_SAME}) THEN 1 ELSE 0 END AS removed FROM b
  UNION ALL
  SELECT {_MONTH}, 0, sales, 0, profit, CASE WHEN NOT EXISTS (SELECT 1 FROM b WHERE {_SAME}) THEN 1 ELSE 0 END, 0 FROM a),
sums AS (
  SELECT "year", "month", coalesce(sum(sb), 0) AS sales_before, coalesce(sum(sa), 0) AS sales_after,
         coalesce(sum(pb), 0) AS profit_before, coalesce(sum(pa), 0) AS profit_after,
         sum(added) AS lines_added, sum(removed) AS lines_removed FROM moves GROUP BY 1, 2)
SELECT "year", "month", sales_before, sales_after, sales_after - sales_before AS sales_change,
       profit_before, profit_after, profit_after - profit_before AS profit_change,
       CAST(lines_added AS BIGINT) AS lines_added, CAST(lines_removed AS BIGINT) AS lines_removed FROM sums"""

CUSTOMER_SEGMENT_HISTORY_SQL = f"""WITH {_MERGED},
days AS (
  SELECT customer_id, {sql_parse_date('order_date')} AS d, arg_max(segment, row_id) AS segment FROM merged
  WHERE customer_id IS NOT NULL AND segment IS NOT NULL AND {sql_parse_date('order_date')} IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY d) AS earlier FROM days)
SELECT customer_id, segment, d AS valid_from, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS valid_to
FROM marked WHERE earlier IS DISTINCT FROM segment"""


_EVER = "(SELECT * FROM order_rows UNION ALL SELECT * FROM late_rows)"
SALES_AS_REPORTED_SQL = f"""WITH span AS (SELECT min(loaded_at) AS a, max(loaded_at) AS z FROM {_EVER}),
ends AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', a), z, INTERVAL 1 MONTH)) AS DATE)) AS as_of FROM span),
known AS (
  SELECT as_of, {_ALL} FROM (
    SELECT as_of, r.*, row_number() OVER (PARTITION BY as_of, row_id ORDER BY loaded_at DESC) AS rn
    FROM ends JOIN {_EVER} r ON CAST(loaded_at AS DATE) <= as_of) WHERE rn = 1),
books AS (SELECT DISTINCT * FROM ({sql_line_fields('known', ', as_of')}))
SELECT as_of, {_MONTH}, count(*) AS lines, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,2)) AS total_sales,
  CAST(coalesce(sum(profit), 0) AS DECIMAL(28,2)) AS total_profit FROM books GROUP BY 1, 2, 3"""
