"""Reading and writing ERP table snapshots (Parquet, one folder per table)."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from kontor.session import new_folder

ERP_TABLES = (
    "partners", "contacts", "legacy_users", "products", "vendor_products",
    "bom_lines", "sales_orders", "order_lines", "invoices", "payments",
    "workbook_rows", "inbox_files",
)


def table_path(location: str, name: str) -> str:
    """Path of one table of a snapshot: `<location>/<name>.parquet`."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table of a snapshot; Catalyst prunes columns and pushes filters
    into the Parquet scan from whatever the caller selects afterwards."""
    return spark.read.parquet(table_path(location, name))


def read_snapshot(spark: SparkSession, location: str,
                  tables: Iterable[str] = ERP_TABLES) -> dict[str, DataFrame]:
    """Read the named tables of a snapshot as a name -> DataFrame mapping."""
    return {name: read_table(spark, location, name) for name in tables}


def tenant_scope(df: DataFrame, client: int, org: int | None = None,
                 active_only: bool = True) -> DataFrame:
    """Rows of one client that the given org may see: org 0 is visible to every
    org. With active_only, inactive (soft-deleted) rows are left out."""
    cond = F.col("ad_client_id") == F.lit(client)
    if org is not None:
        cond = cond & F.col("ad_org_id").isin(0, org)
    if active_only:
        cond = cond & (F.col("isactive") == F.lit("Y"))
    return df.filter(cond)


def write_snapshot(tables: dict[str, DataFrame], location: str,
                   partition_by: dict[str, list[str]] | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Write result tables to a new location and report the rows written.

    Rows are counted while writing with an observed metric, so the data is
    scanned once. The report is a small DataFrame (table, rows).
    """
    from pyspark.sql import Observation

    spark = next(iter(tables.values())).sparkSession if tables else None
    counts = []
    for name, df in tables.items():
        obs = Observation(f"rows_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode(mode)
        parts = (partition_by or {}).get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(table_path(location, name))
        counts.append((name, int(obs.get["rows"])))
    if spark is None:
        raise ValueError("write_snapshot needs at least one table")
    return spark.createDataFrame(counts, "table string, rows bigint")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder in the session's shared folder and read it back, so
    that several outputs can be made of it and a lost executor costs only its tasks."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
