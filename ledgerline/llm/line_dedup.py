"""Removing passages of whole lines that an earlier document, or an earlier place, already has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import new_work_folder


#: A line of nothing else is blank.
BLANKS = " \t\r\v\f"


def _key(id_col: str, text_col: str):
    """Tells documents apart; rows with equal id and text are one document."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h1"), F.crc32(text_col).alias("h2"))


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """A row for every ``size`` consecutive lines: two 64-bit hashes, document and first line."""
    lines = docs.select("doc", F.split("text", "\n").alias("lines")).where(F.size("lines") >= size)
    hashes = lines.select(
        "doc",
        F.transform("lines", lambda x: F.xxhash64(x)).alias("a"),
        F.transform("lines", lambda x: F.xxhash64(F.lit("second"), x)).alias("b"),
        F.transform("lines", lambda x: F.btrim(x, F.lit(BLANKS)) == "").alias("blank"),
    )
    at = F.sequence(F.lit(0), F.size("a") - size)
    window = lambda i: F.struct(
        F.xxhash64(*[F.get("a", i + k) for k in range(size)]).alias("a"),
        F.xxhash64(*[F.get("b", i + k) for k in range(size)]).alias("b"),
        F.forall(F.slice("blank", i + 1, size), lambda x: x).alias("blank"),
        i.alias("line"),
    )
    return hashes.select("doc", F.inline(F.transform(at, window))).where(~F.col("blank")).drop("blank")


def remove_repeated_lines(
    docs: DataFrame, size: int = 3, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None
) -> DataFrame:
    """Take out every line of a later occurrence of ``size`` consecutive lines.

    Overlapping windows of ``size`` lines are hashed and counted over the whole
    table.  The occurrence with the smallest id, then the earliest line, stays;
    lines that any other covers go, overlapping ones merged.  Where a passage
    overlaps its own first occurrence, the lines of that occurrence stay.

    Returns the columns of ``docs``, with ``removed_col`` (if named) holding the
    number of lines taken out.  Null texts stay null; texts of fewer lines, and
    windows of blank lines only (white space included), are left alone.  Rows that agree in id and text
    are one document and get the same text.  A null id sorts first.  A document
    of which nothing is left keeps its row, with an empty text.
    """
    keyed = docs.select(_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    windows = _windows(keyed.where(F.col("text").isNotNull()), size)
    repeated = (
        windows.groupBy("a", "b")
        .agg(F.min(F.struct("doc", "line")).alias("first"), F.max(F.struct("doc", "line")).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("a", "b", "first")
    )
    # Read from files, the places of a very common window can be split among tasks when joined.
    folder = new_work_folder(docs.sparkSession, "lines")
    repeated.write.parquet(folder)
    repeated = docs.sparkSession.read.parquet(folder)
    same_doc = F.col("doc") == F.col("first.doc")
    # The lines from which on a later occurrence is taken out.
    start = F.when(same_doc, F.greatest("line", F.col("first.line") + size)).otherwise(F.col("line"))
    covered = (
        windows.join(repeated, ["a", "b"])
        .where(~(same_doc & (F.col("line") == F.col("first.line"))))
        .select("doc", F.explode(F.sequence(start, F.col("line") + size - 1)).alias("line"))
        .groupBy("doc")
        .agg(F.collect_set("line").alias("gone"))
        .select(F.col("doc.id").alias("_id"), F.col("doc.h1").alias("_h1"), F.col("doc.h2").alias("_h2"), "gone")
    )
    key = _key(id_col, text_col)
    # Packed under names of their own, columns of any name come through.
    packed = docs.select(F.struct("*").alias("_row"), key.alias("_key"))
    joined = packed.join(
        covered,
        (F.col("_key.h1") == F.col("_h1")) & (F.col("_key.h2") == F.col("_h2")) & F.col("_key.id").eqNullSafe(F.col("_id")),
        "left",
    )
    text = F.col("_row").getField(text_col)
    kept = F.array_join(
        F.filter(
            F.transform(F.split(text, "\n"), lambda x, i: F.when(~F.array_contains("gone", i), x)),
            lambda x: x.isNotNull(),
        ),
        "\n",
    )
    cleaned = F.when(F.col("gone").isNull(), text).otherwise(kept)
    columns = [cleaned.alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in docs.columns]
    if removed_col:
        columns.append(F.coalesce(F.size("gone"), F.lit(0)).alias(removed_col))
    return joined.select(*columns)
