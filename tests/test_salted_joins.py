from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerline.plans.customers import lines_above_average_fanout, purchase_sequence_fanout
from ledgerline.plans.model import SalesModel
from ledgerline.sources.tables import RAW_COLUMNS, RAW_SCHEMA


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def no_broadcast(spark):
    """Every join is a shuffle, and Spark splits no partition by itself."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def skewed(spark):
    """Made-up keys: a third of the rows has key 0, a tenth has none."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 500)
    return spark.range(30_000).select(key.alias("k"), F.col("id").alias("v"))


def most_against_share(df):
    """Rows of the largest task as a multiple of what each would have if all had the same."""
    counts = df.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    return counts[0] / (counts[1] / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def test_repeated_line_reports_are_spread(spark, no_broadcast):
    """Half of all made-up lines belong to one customer and one product."""
    some = lambda kind: F.expr(f"if(id % 2 = 0, '{kind}', concat('{kind}', id % 300))")
    known = {
        "row_id": F.col("id"),
        "order_id": F.expr("concat('O', id div 3)"),
        "order_date": F.expr("date_format(date_add(date'2021-01-01', cast(id % 700 as int)), 'M/d/yyyy')"),
        "customer_id": some("C"),
        "customer_name": F.expr("if(id % 5 = 0, 'Ann', 'ANN')"),
        "product_id": some("P"),
        "sales": F.expr("id % 97"),
    }
    raw = spark.range(20_000).select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    )
    model = SalesModel(raw.select(*RAW_COLUMNS))
    assert most_against_share(lines_above_average_fanout(model)) < 2
    assert most_against_share(purchase_sequence_fanout(model)) < 2
