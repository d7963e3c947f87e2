"""Order lines stored so that customer reports can read them without a shuffle.

The table is divided into buckets by the hash of customer and order.  Totals per
customer and order are then sums within a bucket, and only they travel on to the
customer totals; a customer with very many lines is spread over all buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.customers import customer_totals
from ledgerline.plans.model import SalesModel
from ledgerline.sources.tables import read_raw

BUCKET_KEY = ["customer_id", "order_id"]
#: Raw rows for each bucket, about.
BUCKET_ROWS = 5_000_000


def store_lines_in_buckets(lines: DataFrame, table: str, buckets: int, folder: str) -> None:
    """Write ``lines`` to a new folder under ``folder`` and let the catalog table ``table`` point there.

    Files of earlier runs stay.  While the entry is replaced, readers may find no table for a moment.
    """
    spark = lines.sparkSession
    path = f"{folder.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
    new = f"{table}_{uuid.uuid4().hex[:12]}"
    # The same hash decides about tasks and buckets, so each bucket is one file.
    dealt = lines.repartition(buckets, *BUCKET_KEY)
    dealt.write.bucketBy(buckets, *BUCKET_KEY).sortBy(*BUCKET_KEY).option("path", path).saveAsTable(new)
    columns = ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({', '.join(BUCKET_KEY)})"
        f" SORTED BY ({', '.join(BUCKET_KEY)}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    # Both names are of external tables: dropping one leaves the files.
    spark.sql(f"DROP TABLE {new}")


def stored_customer_totals(
    spark: SparkSession, folder: str, table: str = "order_lines_by_customer", store: str | None = None
) -> DataFrame:
    """Customer totals over order lines stored in buckets, which are not shuffled.

    ``store`` is the folder for the table's files, by default in the warehouse.
    """
    raw = read_raw(spark, folder)
    store = store or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/bucketed"
    store_lines_in_buckets(SalesModel(raw).lines, table, raw.count() // BUCKET_ROWS + 4, store)
    return customer_totals(SalesModel(raw, lines=spark.table(table)))
