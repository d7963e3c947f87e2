"""Reference SQL (DuckDB dialect) for the sales model, used to check the Spark plans.

Each constant is a self-contained query over the source tables ``order_rows``
(and ``late_rows`` / ``export_lines`` where named), registered as views.  The
fragments here define the model the same way :mod:`ledgerline.plans.model`
does: strict date parsing, half-up cents, distinct lines, smallest-tuple
labels.
"""

from __future__ import annotations

from ledgerline.functions.money import sql_ratio_half_up


def sql_parse_us(c: str) -> str:
    """Strict ``M/d/yyyy`` parse of trimmed text, else NULL (as a timestamp)."""
    t = f"trim({c})"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y') END"


def sql_parse_iso(c: str) -> str:
    """Strict ``yyyy-MM-dd`` parse of trimmed text, else NULL (as a timestamp)."""
    t = f"trim({c})"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d') END"


def sql_parse_date(c: str) -> str:
    """Strict ``M/d/yyyy`` then ``yyyy-MM-dd`` parse of trimmed text, else NULL."""
    return f"CAST(coalesce({sql_parse_us(c)}, {sql_parse_iso(c)}) AS DATE)"


def sql_cents(c: str) -> str:
    return f"CAST(round({c}, 2) AS DECIMAL(18,2))"


def sql_line_fields(source: str = "order_rows", extra: str = "") -> str:
    """SELECT list mapping raw rows to their line fields."""
    return (
        f"SELECT order_id, {sql_parse_date('order_date')} AS order_date, "
        f"{sql_parse_date('ship_date')} AS ship_date, ship_mode, customer_id, product_id, "
        f"{sql_cents('sales')} AS sales, quantity, {sql_cents('discount')} AS discount, "
        f"{sql_cents('profit')} AS profit{extra} FROM {source}"
    )


def sql_lines(source: str = "order_rows") -> str:
    """The order-line fact built from ``source``."""
    return (
        "SELECT order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, "
        "discount, profit, min(region) AS sale_region "
        f"FROM ({sql_line_fields(source, ', region')}) "
        "GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit"
    )


def sql_smallest(key: str, cols: tuple[str, str, str], source: str = "order_rows") -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    sel = ", ".join(cols)
    return (
        f"SELECT {key}, {sel} FROM (SELECT {key}, {sel}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {source} WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


LINES_CTE = f"lines AS ({sql_lines()})"
CUSTOMER_LABELS_CTE = (
    f"customer_labels AS ({sql_smallest('customer_id', ('customer_name', 'segment', 'region'))})"
)
PRODUCT_LABELS_CTE = (
    f"product_labels AS ({sql_smallest('product_id', ('product_name', 'category', 'sub_category'))})"
)
CUSTOMER_STATS_CTE = """customer_stats AS (
  SELECT l.customer_id, c.customer_name, c.segment, c.region,
         CAST(sum(l.sales) AS DECIMAL(28,2)) AS total_sales,
         CAST(sum(l.profit) AS DECIMAL(28,2)) AS total_profit,
         count(DISTINCT l.order_id) AS total_orders,
         count(l.sales) AS sales_lines
  FROM lines l LEFT JOIN customer_labels c ON l.customer_id = c.customer_id
  WHERE l.customer_id IS NOT NULL
  GROUP BY l.customer_id, c.customer_name, c.segment, c.region)"""
CUSTOMER_ROWS_CTE = (
    "customer_rows AS (SELECT DISTINCT customer_id, customer_name, segment, city, state, region, country FROM order_rows)"
)
PRODUCT_ROWS_CTE = (
    "product_rows AS (SELECT DISTINCT product_id, product_name, category, sub_category FROM order_rows)"
)

MODEL_WITH = "WITH " + ",\n".join([LINES_CTE, CUSTOMER_LABELS_CTE, PRODUCT_LABELS_CTE, CUSTOMER_STATS_CTE])
FANOUT_WITH = MODEL_WITH + ",\n" + CUSTOMER_ROWS_CTE + ",\n" + PRODUCT_ROWS_CTE

ORDER_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"
CUSTOMERS_SQL = "SELECT DISTINCT customer_id, customer_name, segment, city, state, region, country FROM order_rows"
PRODUCTS_SQL = "SELECT DISTINCT product_id, product_name, category, sub_category FROM order_rows"


def row_counts_sql(source: str = "order_rows") -> str:
    """Setup counts of the raw table ``source`` and the model tables built from it."""
    return f"""WITH lines AS ({sql_lines(source)})
SELECT 'order_rows' AS tbl, count(*) AS "rows" FROM {source}
UNION ALL SELECT 'customers', count(*) FROM (SELECT DISTINCT customer_id, customer_name, segment, city, state, region, country FROM {source})
UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM {source})
UNION ALL SELECT 'order_lines', count(*) FROM lines"""


ROW_COUNTS_SQL = row_counts_sql()
RELOADED_ROW_COUNTS_SQL = row_counts_sql("late_rows")
LINES_BY_YEAR_SQL = f"""WITH {LINES_CTE}
SELECT CAST(year(order_date) AS INTEGER) AS "year", count(*) AS lines FROM lines GROUP BY 1"""


def ratio(num: str, den: str, scale: int, factor: int = 1, precision: int = 20) -> str:
    return sql_ratio_half_up(num, den, scale, factor, precision)
