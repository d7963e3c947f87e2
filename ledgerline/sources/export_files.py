"""Loading the store's weekly CSV export files.

Export files arrive as lines of Latin-1 bytes (``export_lines``: file name,
line number, bytes).  Line 1 of a file is its header; a file whose normalised
header is not exactly the 21 record fields in order is rejected whole.  Other
lines are CSV records (``"`` quoting, doubled inner quotes).  Parsing is done
with Spark's own CSV function, so the work runs in the JVM, spreads by line and
takes fields of any length.  The only shuffle
groups lines by file to attach the header check; a file holds at most a few
hundred lines.

Malformed records (unterminated quote, wrong field count, a number that does
not parse) go to a quarantine with file, line and reason instead of failing
the load.

:func:`load_new_export_files` loads incrementally: each run takes only files
absent from the load log, writes their records as one all-or-nothing run
folder, and only then records the files in the log.  A run stopped halfway
leaves an unlogged folder that readers ignore, and its files load whole on
the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from ledgerline.functions.text import normalize_header_name
from ledgerline.operators.joins import salted_join
from ledgerline.sources.tables import (
    RECORD_COLUMNS,
    Files,
    new_work_folder,
    pin,
    read_source,
    read_table,
    table_location,
    write_table,
)

# One CSV field after a separating comma: quoted (with doubled inner quotes),
# unquoted, or empty.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'

_NUMERIC_TYPES = {
    "row_id": LongType(),
    "quantity": IntegerType(),
    "sales": DecimalType(18, 4),
    "discount": DecimalType(18, 4),
    "profit": DecimalType(18, 4),
}

RECORD_OUTPUT_COLUMNS = ["file_name", "line_no"] + RECORD_COLUMNS


def decoded_text(line: Column) -> Column:
    """Latin-1 bytes to text, with one trailing carriage return dropped."""
    return F.regexp_replace(F.decode(line, "ISO-8859-1"), r"\r\z", "")


def csv_tokens(text: Column) -> Column:
    """Raw fields of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def unquote(tokens: Column) -> Column:
    """Field values from raw fields: enclosing quotes removed, doubled quotes kept as one."""
    return F.transform(
        tokens,
        lambda t: F.when(
            t.startswith('"'), F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(t),
    )


def split_fields(text: Column) -> Column:
    """Field values of a CSV line (quotes removed, doubled quotes kept as one)."""
    return unquote(csv_tokens(text))


def _expected_names() -> Column:
    return F.array(*[F.lit(c) for c in RECORD_COLUMNS])


def file_headers(export_lines: DataFrame) -> DataFrame:
    """Per file: header names as written, normalised names, and whether the layout matches."""
    header = export_lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(decoded_text(F.col("line"))).alias("header_names")
    )
    normalized = F.transform("header_names", normalize_header_name)
    return header.select(
        "file_name",
        "header_names",
        normalized.alias("normalized_names"),
        F.coalesce(normalized == _expected_names(), F.lit(False)).alias("valid"),
    )


def _parsed_lines(export_lines: DataFrame) -> DataFrame:
    """Every line with its decoded text and what its file's header says; lines of a large file stay on many tasks."""
    text = decoded_text(F.col("line"))
    right = F.coalesce(F.transform(split_fields(text), normalize_header_name) == _expected_names(), F.lit(False))
    headers = export_lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.max(right).alias("_file_ok"))
    lines = export_lines.select("file_name", "line_no", text.alias("text"))
    sizes = export_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return salted_join(lines, headers, "file_name", sizes, "left").withColumn("_has_header", F.col("_file_ok").isNotNull())


def _record_checks(lines: DataFrame) -> DataFrame:
    """Data lines of accepted files, with fields and a quarantine reason (NULL when clean)."""
    data = lines.where(
        F.col("_file_ok") & (F.col("line_no") > 1) & ~F.col("text").rlike(r"^\s*$")
    )
    schema = ", ".join([*(f"{c} string" for c in RECORD_COLUMNS), "_bad string"])
    options = {"escape": '"', "columnNameOfCorruptRecord": "_bad", "mode": "PERMISSIVE"}
    parsed = data.select("file_name", "line_no", "text", F.from_csv("text", schema, options).alias("_r"))
    quotes = F.length("text") - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))
    with_fields = parsed.select(
        "file_name",
        "line_no",
        (quotes % 2 == 0).alias("_well_formed"),
        F.col("_r._bad").isNull().alias("_complete"),
        F.array(*[F.col(f"_r.{c}") for c in RECORD_COLUMNS]).alias("_f"),
    )
    values = {c: F.nullif(F.get(F.col("_f"), i), F.lit("")) for i, c in enumerate(RECORD_COLUMNS)}
    bad_number = [
        F.when(values[c].isNotNull() & values[c].try_cast(t).isNull(), F.lit(f"bad_{c}"))
        for c, t in _NUMERIC_TYPES.items()
    ]
    reason = (
        F.when(~F.col("_well_formed"), F.lit("unterminated_quote"))
        .when(~F.col("_complete"), F.lit("field_count"))
        .otherwise(F.coalesce(*bad_number))
    )
    return with_fields.select("file_name", "line_no", "_f", reason.alias("reason"))


def _typed(records: DataFrame) -> DataFrame:
    cols = []
    for i, c in enumerate(RECORD_COLUMNS):
        v = F.nullif(F.get(F.col("_f"), i), F.lit(""))
        cols.append((v.cast(_NUMERIC_TYPES[c]) if c in _NUMERIC_TYPES else v).alias(c))
    return records.select("file_name", "line_no", *cols)


class ParsedExport:
    """The three results of parsing export lines."""

    def __init__(self, export_lines: DataFrame):
        lines = _parsed_lines(export_lines)
        # Parse once: the checked lines are checkpointed to the shared folder
        # and every output is derived from them.  Filtering the unpinned plan
        # would let the optimizer inline the tokenizer into each field test.
        checked = pin(_record_checks(lines))
        self.records = _typed(checked.where(F.col("reason").isNull()))
        self.quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
        self.rejected_files = (
            lines.where(~F.coalesce(F.col("_file_ok"), F.lit(False)))
            .groupBy("file_name")
            .agg(F.max("_has_header").alias("_h"))
            .select(
                "file_name",
                F.when(F.col("_h"), F.lit("header_mismatch")).otherwise(F.lit("missing_header")).alias("reason"),
            )
        )


def parse_export_lines(export_lines: DataFrame) -> DataFrame:
    """Typed records of all accepted files (file_name, line_no and the 21 record fields)."""
    return ParsedExport(export_lines).records


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header names before and after normalisation for each export file in ``folder``."""
    return file_headers(read_source(spark, folder, "export_lines"))


def load_export_files(export_lines: DataFrame, namespace: str) -> None:
    """Replace the raw table of ``namespace`` with the parsed export files.

    Writes ``raw_export`` (records), ``export_quarantine`` and ``rejected_files``.
    """
    parsed = ParsedExport(export_lines)
    write_table(parsed.records, namespace, "raw_export", replace=True)
    write_table(parsed.quarantine, namespace, "export_quarantine", replace=True)
    write_table(parsed.rejected_files, namespace, "rejected_files", replace=True)


def ingest_export_files(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Load every export file in ``folder`` into a fresh raw table and return its rows."""
    ns = namespace or new_work_folder(spark, "export-ingest")
    load_export_files(read_source(spark, folder, "export_lines"), ns)
    return read_table(spark, ns, "raw_export").select(*RECORD_OUTPUT_COLUMNS)


# --- incremental loading -----------------------------------------------------


def _runs(spark: SparkSession, namespace: str, name: str) -> DataFrame | None:
    base = table_location(namespace, name)
    if not any(n.startswith("run=") for n in Files(spark, base).list_names(base)):
        return None
    return spark.read.parquet(base)


def loaded_records(spark: SparkSession, namespace: str) -> DataFrame | None:
    """Records of all completed runs (those present in the load log)."""
    log = _runs(spark, namespace, "load_log")
    data = _runs(spark, namespace, "raw_runs")
    if log is None or data is None:
        return None
    done = log.select("run").distinct()
    return data.join(done, "run", "left_semi").select(*RECORD_OUTPUT_COLUMNS)


def load_new_export_files(export_lines: DataFrame, namespace: str) -> str | None:
    """Load the files of ``export_lines`` not yet in the load log; return the run id.

    Returns None when there was nothing new.
    """
    spark = export_lines.sparkSession
    log = _runs(spark, namespace, "load_log")
    new = export_lines if log is None else export_lines.join(log.select("file_name"), "file_name", "left_anti")
    files = new.select("file_name").distinct()
    if files.isEmpty():
        return None
    run = "r" + uuid.uuid4().hex[:16]  # never numeric, so partition discovery keeps it a string
    parsed = ParsedExport(new)
    for name, rows in (
        ("raw_runs", parsed.records),
        ("quarantine_runs", parsed.quarantine),
        ("rejected_runs", parsed.rejected_files),
    ):
        rows.write.parquet(f"{table_location(namespace, name)}/run={run}")
    # The log entry is written last, as a single file: a run is complete exactly when it is logged.
    logged = files.withColumn("loaded_at", F.current_timestamp()).repartition(1)
    logged.write.parquet(f"{table_location(namespace, 'load_log')}/run={run}")
    return run


def ingest_new_export_files(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Run one incremental load of the export files in ``folder`` and return all loaded records."""
    ns = namespace or new_work_folder(spark, "export-incremental")
    load_new_export_files(read_source(spark, folder, "export_lines"), ns)
    records = loaded_records(spark, ns)
    if records is None:
        return parse_export_lines(read_source(spark, folder, "export_lines")).limit(0)
    return records


__all__ = [
    "ParsedExport",
    "RECORD_OUTPUT_COLUMNS",
    "file_headers",
    "ingest_export_files",
    "ingest_new_export_files",
    "load_export_files",
    "load_new_export_files",
    "loaded_records",
    "normalize_headers",
    "parse_export_lines",
]
