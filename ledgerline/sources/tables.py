"""Reading source tables and writing result tables safely.

A table is a folder of versions, each a Parquet folder of its own that is never
changed once written.  Spark marks a version complete with its ``_SUCCESS`` file,
written after all data files; readers take the newest complete version.  So a
write needs no rename, and a stop at any point leaves the table as it was before.

Earlier versions stay, as running readers may still use them.  Whoever runs the
jobs may clear all but the newest complete version once no older reader runs.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 21 record fields of a store export line, in export order.
RECORD_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]

_DECIMAL_FIELDS = {"sales", "discount", "profit"}


def _record_field(name: str) -> StructField:
    if name == "row_id":
        return StructField(name, LongType())
    if name == "quantity":
        return StructField(name, IntegerType())
    if name in _DECIMAL_FIELDS:
        return StructField(name, DecimalType(18, 4))
    return StructField(name, StringType())


RECORD_SCHEMA = StructType([_record_field(c) for c in RECORD_COLUMNS])
RAW_SCHEMA = StructType(RECORD_SCHEMA.fields + [StructField("loaded_at", TimestampType())])
RAW_COLUMNS = RECORD_COLUMNS + ["loaded_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, name: str = "order_rows") -> DataFrame:
    """Read raw order rows with the 22 raw columns in their standard order."""
    return read_source(spark, folder, name).select(*RAW_COLUMNS)


# --- shared work folder ------------------------------------------------------


def shared_work_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``).

    Raises when the session names none: intermediate data must never land in
    a machine-local folder on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, computing it once.

    A reliable checkpoint runs the plan a second time to write its files
    unless the data is cached, so the rows are cached for the duration of the
    write and released afterwards.  The result has no lineage beyond the
    checkpoint files.
    """
    shared_work_folder(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_work_folder(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"


#: Bytes of source files whose rows one task gets, about: some 200,000 order rows.
TASK_BYTES = 8 << 20


def tasks_for(rows: DataFrame) -> int:
    """Among how many tasks to deal ``rows``, judged by the files they come from.

    Given to ``repartition``, it keeps what a task holds the same however large the
    tables grow, while every core gets a share of small ones.
    """
    spark = rows.sparkSession
    size = sum(Files(spark, name).size(name) for name in rows.inputFiles())
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


# --- atomic table writes -----------------------------------------------------


class Files:
    """Minimal Hadoop FileSystem access for existence checks and listings."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path, self._URI = jvm.org.apache.hadoop.fs.Path, jvm.java.net.URI
        self.fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def size(self, uri: str) -> int:
        """Bytes of a file named by its URI, as Spark lists input files."""
        return int(self.fs.getFileStatus(self._Path(self._URI(uri))).getLen())

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]


def table_location(namespace: str, name: str) -> str:
    return f"{namespace.rstrip('/')}/{name}"


def _versions(spark: SparkSession, location: str) -> list[str]:
    """Names of all versions, whether complete or not, oldest first."""
    return sorted(n for n in Files(spark, location).list_names(location) if n.startswith("version-"))


def current_version(spark: SparkSession, namespace: str, name: str) -> str | None:
    """Folder of the newest complete version of a table, if there is one."""
    location = table_location(namespace, name)
    files = Files(spark, location)
    for version in reversed(_versions(spark, location)):
        if files.exists(f"{location}/{version}/_SUCCESS"):
            return f"{location}/{version}"
    return None


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    """True when ``name`` is a complete table in ``namespace``."""
    return current_version(spark, namespace, name) is not None


def write_table(
    df: DataFrame,
    namespace: str,
    name: str,
    replace: bool = True,
    partition_by: list[str] | None = None,
) -> bool:
    """Write ``df`` as table ``name`` of ``namespace``, all or nothing.

    With ``replace=False`` an existing table is left unchanged (create if
    absent).  ``df`` may read the table it replaces.  Returns True when this
    call wrote the table.
    """
    spark = df.sparkSession
    if not replace and table_exists(spark, namespace, name):
        return False
    location = table_location(namespace, name)
    last = _versions(spark, location)[-1:]
    number = int(last[0].split("-")[1]) + 1 if last else 1
    writer = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{location}/version-{number:08d}-{uuid.uuid4().hex[:12]}")
    return True


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """The newest complete version of a table."""
    version = current_version(spark, namespace, name)
    if version is None:
        raise FileNotFoundError(f"no complete table {table_location(namespace, name)}")
    return spark.read.parquet(version)


# --- logs: tables that only grow ---------------------------------------------


def append_rows(df: DataFrame, namespace: str, name: str) -> None:
    """Add ``df`` to the log ``name`` of ``namespace``, all or nothing; earlier rows are not touched."""
    write_table(df, namespace, name, replace=True)


def read_log(spark: SparkSession, namespace: str, name: str) -> DataFrame | None:
    """All rows ever added to a log, or None if there are no complete ones."""
    location = table_location(namespace, name)
    files = Files(spark, location)
    parts = [f"{location}/{v}" for v in _versions(spark, location) if files.exists(f"{location}/{v}/_SUCCESS")]
    return spark.read.parquet(*parts) if parts else None
