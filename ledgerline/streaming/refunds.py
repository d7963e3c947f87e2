"""Auditing refunds while sales and returns stream in.

One streaming aggregation over both streams keeps, for every product of an order, its
distinct lines and its returns.  Sets forget copies and don't care which came first,
so the result is the same whichever stream is ahead.  Each micro-batch writes how the
products it touched stand now; the latest word on each counts, and takes back what was
flagged too early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL, to_cents
from ledgerline.plans.model import LINE_KEY, line_fields
from ledgerline.streaming.loads import landed_rows, read_batches, write_batch

RETURNS_SCHEMA = (
    "return_id long, order_id string, product_id string, returned_on date, quantity int, refund decimal(18,4), reason string"
)
ITEM = ["order_id", "product_id"]
FLAGGED_SCHEMA = (
    "order_id string, product_id string, units_sold long, units_returned long, sales decimal(28,2),"
    " refunds decimal(28,2), last_returned_on date"
)


def _total(rows: str, field: str, kind: str, strict: bool) -> Column:
    """The sum of a field over an array of rows; of missing values they are 0, or if ``strict`` make the sum NULL."""
    values = F.transform(rows, lambda r: r[field])
    start = F.lit(0).cast(kind)
    total = F.aggregate(values, start, lambda a, x: (a + F.coalesce(x, F.lit(0))).cast(kind))
    return F.when(~F.exists(values, lambda x: x.isNull()), total) if strict else total


def item_events(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Order lines and returns as rows of one kind, for the products of orders."""
    line = F.struct(*[F.col(c) for c in LINE_KEY if c not in ITEM]).alias("line")
    back = F.struct("return_id", "returned_on", "quantity", to_cents("refund").alias("refund")).alias("back")
    sold, returned = line_fields(sales).select(*ITEM, line), returns.select(*ITEM, back)
    return sold.unionByName(returned, allowMissingColumns=True).dropna(subset=ITEM)


def audited(events: DataFrame) -> DataFrame:
    """How each product of an order stands, and whether more went back than was bought; for those with both."""
    items = events.groupBy(*ITEM).agg(F.collect_set("line").alias("lines"), F.collect_set("back").alias("backs"))
    money = TOTAL.simpleString()
    sums = items.where((F.size("lines") > 0) & (F.size("backs") > 0)).select(
        *ITEM,
        _total("lines", "quantity", "bigint", strict=True).alias("units_sold"),
        _total("backs", "quantity", "bigint", strict=False).alias("units_returned"),
        _total("lines", "sales", money, strict=True).alias("sales"),
        _total("backs", "refund", money, strict=False).alias("refunds"),
        F.array_max("backs.returned_on").alias("last_returned_on"),
    )
    over = (F.col("units_returned") > F.col("units_sold")), (F.col("refunds") > F.col("sales"))
    return sums.withColumn("flagged", F.coalesce(over[0], F.lit(False)) | F.coalesce(over[1], F.lit(False)))


class RefundAudit:
    """The audit over two landing folders, with all it keeps under ``state_dir``."""

    def __init__(self, spark: SparkSession, sales: str, returns: str, state_dir: str, files_per_batch: int | None = None):
        self.spark = spark
        self.sales, self.returns = sales, returns
        self.state = state_dir.rstrip("/")
        self.files_per_batch = files_per_batch

    def run(self) -> None:
        """Take in all that has landed since the last run, then stop; a stopped run is taken up where it was."""
        reader = self.spark.readStream.schema(RETURNS_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        events = item_events(landed_rows(self.spark, self.sales, self.files_per_batch), reader.parquet(self.returns))
        query = (
            audited(events)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.state}/checkpoint")
            .foreachBatch(lambda df, batch_id: write_batch(df, f"{self.state}/items", batch_id))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def flagged(self) -> DataFrame:
        """Products of orders for which more units or money went back than were bought, as far as is known now."""
        written = read_batches(self.spark, f"{self.state}/items")
        if written is None:
            return self.spark.createDataFrame([], FLAGGED_SCHEMA)
        rest = [c for c in written.columns if c not in (*ITEM, "batch")]
        latest = written.groupBy(*ITEM).agg(F.max_by(F.struct(*rest), "batch").alias("now"))
        return latest.where("now.flagged").select(*ITEM, "now.*").drop("flagged")
