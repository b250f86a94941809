"""CSV exchange of the ledger and the seller register, and CSV downloads of reports."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.schemas import TOTAL
from payrecon.sources.tables import export_csv, load_csv, new_run_folder, read_csv


def csv_round_trip(spark: SparkSession, df: DataFrame, name: str, out_dir: str) -> DataFrame:
    """Write ``df`` (a ``name`` table) as headered CSV to a new folder under
    ``out_dir`` and read it back with the declared schema of ``name``."""
    folder = os.path.join(new_run_folder(out_dir, prefix=f"{name}-csv"), name)
    export_csv(df, folder)
    return load_csv(spark, folder, name)


def export_views(spark: SparkSession, views: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Writes each view as headered CSV to a new folder under ``out_dir``.

    Returns one row per view, taken from the written files: its rows and its GMV (0.00 for a
    view without any).
    """
    folder = new_run_folder(out_dir, prefix="export")

    def written(name: str, view: DataFrame) -> DataFrame:
        back = read_csv(spark, export_csv(view, os.path.join(folder, name)), view.schema)
        gmv = next((F.sum(c) for c in ("total_gmv", "gmv") if c in view.columns), F.lit(0))
        return back.agg(F.lit(name).alias("view"), F.count("*").alias("row_count"), F.coalesce(gmv, F.lit(0)).cast(TOTAL).alias("gmv"))

    return reduce(DataFrame.unionAll, [written(name, view) for name, view in views.items()])
