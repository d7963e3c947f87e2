"""Reference SQL (DuckDB dialect) for the repair of raw rows."""

from __future__ import annotations

from ledgerline.sources.tables import RAW_COLUMNS


def _trim(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _step(source: str, column: str, clue: tuple[str, ...], only_missing: bool) -> str:
    keys = ", ".join(clue)
    same = " AND ".join(f"r.{c} = u.{c}" for c in clue)
    old = f"r.{column}"
    new = f"coalesce(u.v, {old})"
    if only_missing:
        new = f"CASE WHEN {_trim(old)} IS NULL THEN {new} ELSE {old} END"
    return f"""SELECT r.* REPLACE ({new} AS {column}) FROM {source} r LEFT JOIN (
      SELECT {keys}, {column} AS v FROM {source} WHERE {_trim(column)} IS NOT NULL GROUP BY {keys}, {column}
      QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {column}) = 1) u ON {same}"""


REPAIR_RAW_ROWS_SQL = f"""WITH r0 AS (SELECT * REPLACE ({_trim('customer_id')} AS customer_id)
  FROM (SELECT DISTINCT {", ".join(RAW_COLUMNS)} FROM order_rows)),
r1 AS ({_step('r0', 'customer_id', ('order_id',), True)}),
r2 AS ({_step('r1', 'customer_name', ('customer_id',), False)}),
r3 AS ({_step('r2', 'region', ('state',), False)}),
r4 AS ({_step('r3', 'postal_code', ('state', 'city'), True)}),
r5 AS ({_step('r4', 'product_id', ('product_name',), True)})
SELECT * FROM r5"""
