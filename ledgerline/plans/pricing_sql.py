"""Reference SQL (DuckDB dialect) for the price, cost and return reports."""

from __future__ import annotations

from ledgerline.plans.model_sql import MODEL_WITH, ratio

PROFIT_AT_COST_SQL = f"""{MODEL_WITH},
notices AS (
  SELECT product_id, valid_from, arg_max(unit_cost, notice_id) AS unit_cost, arg_max(list_price, notice_id) AS list_price
  FROM product_prices WHERE unit_cost IS NOT NULL AND list_price IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT l.*, n.unit_cost, n.list_price,
         n.unit_cost IS NOT NULL AND l.quantity IS NOT NULL AND l.sales IS NOT NULL AND l.profit IS NOT NULL AS costed
  FROM lines l ASOF LEFT JOIN notices n ON l.product_id = n.product_id AND l.order_date >= n.valid_from
  WHERE l.product_id IS NOT NULL),
sums AS (
  SELECT product_id, count(*) AS lines, count(*) FILTER (costed) AS costed_lines,
         coalesce(sum(sales) FILTER (costed), 0) AS costed_sales,
         round(coalesce(sum(quantity * list_price) FILTER (costed), 0), 2) AS list_value,
         round(coalesce(sum(quantity * unit_cost) FILTER (costed), 0), 2) AS cost,
         coalesce(sum(profit) FILTER (costed), 0) AS delivered_profit
  FROM priced GROUP BY product_id)
SELECT *, costed_sales - cost AS profit_at_cost, delivered_profit - (costed_sales - cost) AS profit_gap FROM sums"""

DISCOUNT_BAND_ELASTICITY_SQL = f"""{MODEL_WITH},
yearly AS (
  SELECT p.category, p.sub_category, CAST(ceil(l.discount * 10) / 10 AS DECIMAL(18,1)) AS discount_band,
         CAST(year(l.order_date) AS INTEGER) AS "year", sum(l.quantity) AS units, sum(l.sales) AS total_sales
  FROM lines l JOIN product_labels p ON l.product_id = p.product_id
  WHERE l.order_date IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT c.*, p.units AS prev_units, p.total_sales AS prev_sales
  FROM yearly c LEFT JOIN yearly p ON c.category IS NOT DISTINCT FROM p.category
    AND c.sub_category IS NOT DISTINCT FROM p.sub_category
    AND c.discount_band IS NOT DISTINCT FROM p.discount_band AND p."year" = c."year" - 1)
SELECT *, {ratio('units - prev_units', 'prev_units', 1, 100)} AS units_growth_pct,
       {ratio('total_sales - prev_sales', 'prev_sales', 1, 100)} AS sales_growth_pct,
       CASE WHEN units <> 0 AND prev_units <> 0 AND prev_sales <> 0 AND total_sales * prev_units <> prev_sales * units
            THEN (CAST(units AS DOUBLE) / prev_units - 1)
                 / ((CAST(total_sales AS DOUBLE) / units) / (CAST(prev_sales AS DOUBLE) / prev_units) - 1) END AS elasticity
FROM pairs"""

NET_SALES_AFTER_RETURNS_SQL = f"""{MODEL_WITH},
items AS (
  SELECT order_id, product_id, CAST(year(min(order_date)) AS INTEGER) AS "year", sum(quantity) AS units, sum(sales) AS sales
  FROM lines WHERE product_id IS NOT NULL GROUP BY order_id, product_id),
back AS (
  SELECT order_id, product_id, sum(quantity) AS units, sum(round(refund, 2)) AS refund
  FROM (SELECT DISTINCT * FROM returns) GROUP BY order_id, product_id),
sums AS (
  SELECT i."year", p.category, p.sub_category, count(*) AS items, count(b.order_id) AS returned_items,
         coalesce(sum(i.units), 0) AS units_sold, coalesce(sum(b.units), 0) AS units_returned,
         coalesce(sum(i.sales), 0) AS gross_sales, coalesce(sum(b.refund), 0) AS refunds
  FROM items i JOIN product_labels p ON i.product_id = p.product_id
  LEFT JOIN back b ON i.order_id = b.order_id AND i.product_id = b.product_id GROUP BY ALL)
SELECT "year", category, sub_category, items, returned_items, {ratio('returned_items', 'items', 1, 100)} AS return_rate_pct,
       units_sold, units_returned, gross_sales, refunds, gross_sales - refunds AS net_sales FROM sums"""
