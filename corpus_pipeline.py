"""Cleaning a corpus for language-model training, stage by stage.

Each stage takes (spark, documents, source folder) and returns the documents it
keeps; ``run`` writes what a stage returns as Parquet to the shared folder before
the next one reads it, so that a lost executor costs no finished stage.

Every row is a document of its own and decided by its own text, also if its id is
missing or another row has it, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import without_benchmark_text
from ledgerline.llm.jaccard_join import near_duplicate_groups
from ledgerline.llm.line_dedup import remove_repeated_lines
from ledgerline.llm.piece_encoding import encode_documents, with_digests
from ledgerline.llm.queries import piece_model
from ledgerline.llm.toxicity import without_toxic
from ledgerline.sources.tables import new_work_folder, read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not likelier toxic than not."""
    return without_toxic(docs, read_source(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of three lines that an earlier one has; those with nothing left go."""
    cleaned = remove_repeated_lines(docs, removed_col="_removed")
    emptied = (F.col("_removed") > 0) & (F.trim("text") == "")
    n_chars = F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates; one without an id only if none has one."""
    # The documents come from files, so each gets the same number whenever it is read.
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = near_duplicate_groups(numbered, id_col="_row").withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = groups.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("_first"))
    return numbered.join(kept.select("_first._row"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark_text(docs, read_source(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Text, ids and the source bytes of each piece of every document that is left, with token count and digests."""
    model = piece_model()
    return with_digests(encode_documents(docs, model), model)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    work = new_work_folder(spark, "corpus")
    docs = read_source(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
