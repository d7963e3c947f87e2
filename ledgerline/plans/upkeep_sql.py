"""Reference SQL (DuckDB) for :mod:`ledgerline.plans.upkeep`: both models built whole, then compared."""

from __future__ import annotations

from ledgerline.plans.corrections_sql import MERGE_LATE_ROWS_SQL
from ledgerline.plans.model_sql import sql_lines

_CUSTOMERS = "SELECT DISTINCT customer_id, customer_name, segment, city, state, region, country FROM"
_PRODUCTS = "SELECT DISTINCT product_id, product_name, category, sub_category FROM"
_LINES = "SELECT * EXCLUDE (sale_region) FROM"


def _change(name: str, before: str, after: str) -> str:
    return f"""SELECT '{name}' AS tbl, (SELECT count(*) FROM ({before})) AS rows_before,
  (SELECT count(*) FROM ({after} EXCEPT {before})) AS rows_added,
  (SELECT count(*) FROM ({before} EXCEPT {after})) AS rows_removed, (SELECT count(*) FROM ({after})) AS rows_after"""


UPDATE_SALES_MODEL_SQL = f"WITH merged AS ({MERGE_LATE_ROWS_SQL}) " + " UNION ALL ".join(
    [
        _change("customers", f"{_CUSTOMERS} order_rows", f"{_CUSTOMERS} merged"),
        _change("products", f"{_PRODUCTS} order_rows", f"{_PRODUCTS} merged"),
        _change("order_lines", f"{_LINES} ({sql_lines()})", f"{_LINES} ({sql_lines('merged')})"),
    ]
)
