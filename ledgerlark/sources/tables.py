"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.operators.kpis import Star

WAREHOUSE_TABLES = ("wh_fact_sales", "wh_dim_product", "wh_dim_region", "wh_dim_channel", "wh_dim_date")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_star(spark: SparkSession, folder: str, prefix: str = "wh_") -> Star:
    """The warehouse star schema stored in ``folder``."""
    return Star(
        fact=read_table(spark, folder, f"{prefix}fact_sales"),
        product=read_table(spark, folder, f"{prefix}dim_product"),
        region=read_table(spark, folder, f"{prefix}dim_region"),
        channel=read_table(spark, folder, f"{prefix}dim_channel"),
        date=read_table(spark, folder, f"{prefix}dim_date"),
    )
