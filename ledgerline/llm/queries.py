"""Each corpus operator over the whole of its table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import find_benchmark_text
from ledgerline.llm.embedding_dups import link_near_vectors
from ledgerline.llm.jaccard_join import near_duplicate_groups
from ledgerline.llm.licenses import find_licenses
from ledgerline.llm.line_dedup import remove_repeated_lines
from ledgerline.llm.passage_dedup import remove_repeated_passages
from ledgerline.llm.periodic_runs import find_periodic_runs
from ledgerline.llm.personal_data import find_personal_data
from ledgerline.llm.piece_encoding import encoding_digests
from ledgerline.llm.repeated_phrases import remove_recurring_passages
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.toxicity import score_toxicity
from ledgerline.sources.tables import read_source


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later occurrences of any three consecutive lines."""
    return remove_repeated_lines(read_source(spark, folder, "documents"), removed_col="n_lines_removed")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(read_source(spark, folder, "documents"), piece_model())


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document, and what they decode to, as digests."""
    return encoding_digests(read_source(spark, folder, "documents"), piece_model())


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_benchmark_text(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training, to measure by."""
    docs, labels = (read_source(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = score_toxicity(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document names."""
    return find_licenses(read_source(spark, folder, "documents"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: 85 per cent of four-word shingles in common."""
    return near_duplicate_groups(read_source(spark, folder, "documents"), width=4, percent=85)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, payment cards and telephone numbers in every document."""
    return find_personal_data(read_source(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9."""
    return link_near_vectors(read_source(spark, folder, "embeddings"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that the corpus repeats, as a digest."""
    left = remove_repeated_passages(read_source(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def recurring_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has, as a digest."""
    left = remove_recurring_passages(read_source(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the one with most periods, and digests of all and of the rest."""
    periods = "array_max(transform(runs, r -> struct(r.length / r.period as periods, -r.start as a, -r.period as p, r.length as n)))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    found = find_periodic_runs(docs).select("*", F.expr(periods).alias("most"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.a")).alias("start"),
        F.col("most.n").alias("length"),
        (-F.col("most.p")).alias("period"),
        F.expr("(1000 * most.n) div -most.p").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
