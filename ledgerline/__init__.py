"""ledgerline: retail order-line analytics on Spark.

The library turns a flat export of store order lines into a small sales model
(customers, products, order lines) and answers the usual questions about it:
customer lifetime value and rankings, category margins, yearly and regional
totals, data-quality reports, correction merges, streaming ingest and a few
models.  Every job is a Spark DataFrame plan; nothing but a few small values (a
stream's progress mark and micro-batch ids, emptiness checks) reaches the Spark driver.

Sub-packages:

* ``functions`` – column expressions (date parsing, exact half-up money maths,
  header and name normalisation).
* ``sources`` – reading the raw tables and export files, atomic table writes.
* ``operators`` – schema-free building blocks that scale past one task:
  distributed global ranking, skew-safe running totals, connected components.
* ``plans`` – the sales model and every report built on it.
* ``streaming`` – Structured Streaming jobs over load batches.
"""

from ledgerline.plans.model import SalesModel

__all__ = ["SalesModel"]
