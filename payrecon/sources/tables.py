"""Scans and writes with declared schemas.

Tables are read with their declared ``StructType`` (never inferred), so Parquet and
CSV inputs load with the same decimal, date and timestamp types. Writes replace the
target folder; run outputs go to a fresh folder per run so earlier runs stay intact.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payrecon.schemas import TABLES

# A CSV file with line breaks inside values is read by one task, so large exports take several files.
CSV_ROWS_PER_FILE = 1_000_000

# Names under which export_report writes the four reconciliation reports.
REPORT_NAMES = {
    "monthly": "Monthly Summary",
    "discrepancies": "Discrepancies",
    "reconciliation": "Seller Reconciliation",
    "categories": "Category Performance",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a Parquet table (file or folder) with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables from a data folder holding ``<name>.parquet`` for each."""
    return [load_table(spark, table_path(data_dir, n), n) for n in names]


def load_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the headered CSV form of a table with its declared schema."""
    return read_csv(spark, path, TABLES[name])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``export_csv`` wrote, with the schema that it had.

    A malformed line fails the read instead of being dropped or nulled.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("enforceSchema", False)
        .csv(path)
    )


def save_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> str:
    """Replace the whole table stored at ``path`` (Parquet), optionally partitioned."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> str:
    """Write a table or report as headered CSV that ``load_csv`` reads back losslessly.

    Nulls are written as unquoted empty fields and empty strings as quoted empty
    fields, so the two stay distinct; leading and trailing spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path


def export_report(
    monthly: DataFrame,
    discrepancies: DataFrame,
    reconciliation: DataFrame,
    categories: DataFrame,
    path: str,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Write the four reconciliation reports as named datasets under one folder.

    Returns the location of each report. ``fmt`` is ``parquet`` or ``csv``.
    """
    frames = {
        "monthly": monthly,
        "discrepancies": discrepancies,
        "reconciliation": reconciliation,
        "categories": categories,
    }
    def write(item):
        key, df = item
        target = os.path.join(path, REPORT_NAMES[key])
        if fmt == "csv":
            export_csv(df, target)
        else:
            df.write.mode("overwrite").format(fmt).save(target)
        return REPORT_NAMES[key], target

    # The reports are independent jobs; submitting them together lets the
    # scheduler overlap their stages instead of running four jobs back to back.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return dict(pool.map(write, frames.items()))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(at)


def work_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for lineage cuts and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster, jobs that write refuse to guess a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is as shared as it gets.
        folder = tempfile.mkdtemp(prefix="payrecon-work-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise RuntimeError("no shared work folder: set spark.checkpoint.dir to a folder every executor can reach")


def new_run_folder(base: str, prefix: str = "run") -> str:
    """A new, unique folder name under ``base`` for one run's outputs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(base, f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}")
