import tracemalloc

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import without_benchmark_text
from ledgerline.llm.row_filters import rows_where
from ledgerline.llm.toxicity import without_toxic

SCHEMA = "text string, doc_id long, contaminated string, size int"


def test_rows_without_or_with_equal_ids_are_decided_by_their_own_text(spark):
    """Texts are made up for the test."""
    bad = "you are a grumbleflix and nobody likes a grumbleflix here"
    good = "the quiet river runs past the old mill and the orchard"
    labelled = [(i, f"{bad if i % 2 else good} {i}") for i in range(60)]
    docs = spark.createDataFrame([(t, i) for i, t in labelled], "text string, doc_id long")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in labelled], "doc_id long, toxic int")
    rows = [(good, None, "a", 1), (bad, None, "b", 2), (good, 100, None, 3), (bad, 100, "c", None), (None, None, "d", 5), ("", 7, "e", 6)]
    odd = spark.createDataFrame([(t, i, c, n) for t, i, c, n in rows], SCHEMA)
    both = odd.unionByName(docs, allowMissingColumns=True).repartition(3)
    left = without_toxic(both, labels)
    assert left.schema == both.schema
    assert sorted(r.size for r in left.where("size is not null").collect()) == [1, 3, 5, 6]
    assert left.where("contaminated = 'c'").count() == 0

    benchmark = spark.createDataFrame([(1, good)], "item_id long, text string")
    clean = without_benchmark_text(odd, benchmark)
    assert sorted(r.contaminated for r in clean.collect()) == ["b", "c", "d", "e"]
    assert without_benchmark_text(odd.limit(0), benchmark).count() == 0


def test_only_a_part_of_the_texts_are_python_strings_at_a_time(spark):
    def scan(parts):
        tracemalloc.start()
        for part in parts:
            light = tracemalloc.get_traced_memory()[1] < 10_000_000
            yield pd.DataFrame({"light": [light] * len(part)})
        tracemalloc.stop()

    # Six million characters in one partition: they arrive as a whole, but aren't held a second time.
    docs = spark.range(0, 3000, 1, 1).select(F.concat("id", F.repeat(F.lit("word "), 400)).alias("text"))
    assert rows_where(docs, "text", scan, lambda found: found["light"]).count() == 3000
