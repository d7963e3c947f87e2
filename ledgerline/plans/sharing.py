"""Sales records for outside analysts, in which no customer can be singled out."""

from __future__ import annotations

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date
from ledgerline.functions.text import filled
from ledgerline.plans.corrections import latest_versions
from ledgerline.sources.tables import new_work_folder, pin, read_raw

#: What is told about a customer, in the order in which it is left out.
DETAILS = ["postal_code", "city", "state", "region", "segment"]
#: The columns of a record that shared lines are made from.
SHARED_FROM = [
    "row_id", "customer_id", "order_id", *DETAILS, "order_date", "product_id", "sales", "quantity", "discount",
]
#: Customers that share what is told about each of them.
CROWD = 5


def pseudonym(value: Column, secret: bytes, purpose: str) -> Column:
    """HMAC-SHA-256 of a text: without the secret, nobody can compute it from the text."""
    key = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{purpose}:"), value), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def _told(rows: DataFrame, crowd: int) -> DataFrame:
    """For each combination of details (``_postal_code`` and so on), those that may be told, if any.

    Works on distinct combinations and customers, of which there are far fewer than rows.
    """
    known = pin(rows.select(*[F.col(c).alias(f"_{c}") for c in DETAILS], *DETAILS, "customer_id").distinct())

    def with_size(people: DataFrame) -> DataFrame:
        groups = people.select(*DETAILS, "customer_id").distinct().groupBy(*DETAILS).agg(F.count("customer_id").alias("_n"))
        renamed = groups.select("_n", *[F.col(c).alias(f"g_{c}") for c in DETAILS])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in DETAILS])
        return people.join(renamed, same).drop(*[f"g_{c}" for c in DETAILS])

    for column in DETAILS:
        sized = with_size(known)
        known = pin(sized.withColumn(column, F.when(F.col("_n") >= crowd, F.col(column))).drop("_n"))
    told = with_size(known).where(F.col("_n") >= crowd)
    return told.select(*[f"_{c}" for c in DETAILS], *DETAILS).distinct()


def shared_lines(records: DataFrame, secret: bytes, crowd: int = CROWD) -> DataFrame:
    """The latest version of each record, with pseudonyms for customers and orders.

    Of segment and address so much is told as fits at least ``crowd`` customers; where
    even the segment alone fits fewer, the record is left out.
    """
    # Whole records are compared once; both readings below are of what is left.
    work = new_work_folder(records.sparkSession, "shared-lines")
    latest_versions(records, columns=SHARED_FROM).write.parquet(work)
    rows = records.sparkSession.read.parquet(work).withColumn("customer_id", filled("customer_id"))
    # There are few places for many records; read from files, Spark knows so and moves no record.
    _told(rows, crowd).write.parquet(f"{work}-told")
    told = records.sparkSession.read.parquet(f"{work}-told")
    same = reduce(and_, [F.col(f"r_{c}").eqNullSafe(F.col(f"_{c}")) for c in DETAILS])
    return (
        rows.withColumnsRenamed({c: f"r_{c}" for c in DETAILS})
        .join(told, same)
        .select(
            "row_id",
            pseudonym(F.col("customer_id"), secret, "customer").alias("customer_key"),
            pseudonym(F.col("order_id"), secret, "order").alias("order_key"),
            *reversed(DETAILS),
            parse_date("order_date").alias("order_date"),
            "product_id",
            "sales",
            "quantity",
            "discount",
        )
    )


def share_order_lines(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Sales records to give away.  Only with the same ``secret`` do two runs use the same pseudonyms."""
    return shared_lines(read_raw(spark, folder), secret or secrets.token_bytes(32))
