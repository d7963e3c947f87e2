"""Reading store CSV files directly with Spark's CSV reader.

For export files already on storage (rather than as line records), this reads
them with Spark's distributed CSV source: Latin-1 text, a header line per
file, ``"`` quoting with doubled inner quotes.  Header names are normalised
(trimmed, lower-cased, blanks and hyphens to ``_``) and must name the 21
record fields; numbers are cast to their raw types and dates stay text, as in
the raw table.  What is wrong with a record is said in a column of its own
instead of failing the read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.text import normalize_header_name
from ledgerline.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA

CORRUPT = "_malformed"


def normalized_name(name: str) -> str:
    """Trim, lower-case, blanks and hyphens to ``_`` (``" Sub-Category "`` -> ``sub_category``)."""
    return re.sub(r"[\s\-]", "_", name.strip(" ").lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; reject names that collide."""
    names = [normalized_name(c) for c in df.columns]
    seen = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def read_sales_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read CSV export files at ``path`` into typed record columns (plus ``_malformed``).

    Each file's own header says which column is which, in any order.
    ``_malformed`` says what is wrong with a record: the whole record if it has
    another number of fields, the columns whose numbers can't be read (they are
    NULL), or that its file has no header naming the 21 record fields.
    """
    places = [f"_c{i}" for i in range(len(RECORD_COLUMNS))]
    schema = StructType([StructField(c, StringType()) for c in [*places, CORRUPT]])
    lines = (
        spark.read.option("encoding", encoding)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(schema)
        .csv(path)
        .select(F.col("_metadata.file_path").alias("_file"), F.array(*places).alias("_values"), CORRUPT)
    )
    names = F.transform("_values", normalize_header_name)
    is_header = F.coalesce(F.sort_array(names) == F.array(*map(F.lit, sorted(RECORD_COLUMNS))), F.lit(False))
    headers = lines.where(is_header).groupBy("_file").agg(F.first(names).alias("_names"))
    rows = lines.where(~is_header).join(headers, "_file", "left")
    text = {c: F.get("_values", F.array_position("_names", c).cast("int") - 1) for c in RECORD_COLUMNS}
    typed, unread = [], []
    for f in RECORD_SCHEMA.fields:
        value = text[f.name].try_cast(f.dataType)
        typed.append(value.alias(f.name))
        unread.append(F.when(text[f.name].isNotNull() & value.isNull(), F.lit(f.name)))
    wrong = F.concat_ws(", ", *unread)
    problem = (
        F.when(F.col("_names").isNull(), F.lit("no header with the record fields"))
        .when(F.col(CORRUPT).isNotNull(), F.col(CORRUPT))
        .when(wrong != "", F.concat(F.lit("unreadable: "), wrong))
    )
    return rows.select(*typed, problem.alias(CORRUPT))
