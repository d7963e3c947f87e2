"""Reference SQL (DuckDB) for the reports in :mod:`ledgerline.plans.quality`."""

from __future__ import annotations

from ledgerline.plans.model_sql import sql_line_fields, sql_parse_date, sql_parse_iso, sql_parse_us

_LINE_KEY = "order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit"
_RECORD = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, "
    "state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit"
)

DUPLICATE_LINE_REPORT_SQL = f"""WITH lf AS ({sql_line_fields('order_rows', ', row_id')})
SELECT {_LINE_KEY}, list_sort(list(DISTINCT row_id)) AS row_ids, CAST(count(DISTINCT row_id) AS INTEGER) AS copies
FROM lf GROUP BY {_LINE_KEY} HAVING count(DISTINCT row_id) >= 2"""

REDELIVERY_REPORT_SQL = f"""SELECT row_id, count(*) AS deliveries, count(DISTINCT loaded_at) AS loads,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  count(DISTINCT ({_RECORD})) = 1 AS identical
FROM order_rows GROUP BY row_id HAVING count(*) >= 2"""

CUSTOMER_IDENTITY_CONFLICTS_SQL = """SELECT customer_id,
  list_sort(list_filter(list(DISTINCT customer_name), lambda x: x IS NOT NULL)) AS names,
  list_sort(list_filter(list(DISTINCT segment), lambda x: x IS NOT NULL)) AS segments,
  count(*) AS "rows"
FROM order_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT customer_name) >= 2 OR count(DISTINCT segment) >= 2"""

PRODUCT_NAME_CONFLICTS_SQL = """SELECT product_id,
  list_sort(list_filter(list(DISTINCT product_name), lambda x: x IS NOT NULL)) AS names,
  count(DISTINCT (product_name, category, sub_category)) AS variants, count(*) AS "rows"
FROM order_rows WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT (product_name, category, sub_category)) >= 2"""

CUSTOMER_ADDRESSES_SQL = f"""SELECT customer_id, city, state, postal_code, region, country,
  min(d) AS first_order_date, max(d) AS last_order_date, count(DISTINCT order_id) AS orders
FROM (SELECT *, {sql_parse_date('order_date')} AS d FROM order_rows WHERE customer_id IS NOT NULL)
GROUP BY customer_id, city, state, postal_code, region, country"""

DATE_QUALITY_REPORT_SQL = f"""WITH d AS (SELECT {sql_parse_date('order_date')} AS od, {sql_parse_date('ship_date')} AS sd,
  {sql_parse_us('order_date')} AS us_od, {sql_parse_iso('order_date')} AS iso_od FROM order_rows)
SELECT 'order_date_unparsed' AS "check", count(*) FILTER (WHERE od IS NULL) AS "rows" FROM d
UNION ALL SELECT 'ship_date_unparsed', count(*) FILTER (WHERE sd IS NULL) FROM d
UNION ALL SELECT 'iso_order_date', count(*) FILTER (WHERE us_od IS NULL AND iso_od IS NOT NULL) FROM d
UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE sd < od) FROM d
UNION ALL SELECT 'ship_after_30_days', count(*) FILTER (WHERE sd - od > 30) FROM d"""


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '\\s*'))"


QUARANTINE_INVALID_ROWS_SQL = f"""SELECT * FROM (
  SELECT row_id, order_id, loaded_at, list_filter([
    CASE WHEN {sql_parse_date('order_date')} IS NULL THEN 'bad_order_date' END,
    CASE WHEN {_blank('customer_id')} THEN 'missing_customer_id' END,
    CASE WHEN {_blank('product_id')} THEN 'missing_product_id' END,
    CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
    CASE WHEN sales IS NULL THEN 'missing_sales' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_rows) WHERE len(reasons) > 0"""
