"""The issue log: every rejection and warning of a run as one table.

Each operator that can reject input reports it as rows of
`(operator, source, key, severity, code, detail)`; a run's issue report is the
union of these with counts per source and code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ISSUE_SCHEMA = ("operator string, source string, key string, severity string, "
                "code string, detail string")
ISSUE_COLUMNS = ["operator", "source", "key", "severity", "code", "detail"]


def _lit_or_col(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(value).cast("string")


def make_issues(df: DataFrame, operator: str, source, key, code,
                severity: str = "error", detail=None) -> DataFrame:
    """Turn rows of df into issue rows; arguments are literals or Columns."""
    return df.select(
        F.lit(operator).alias("operator"),
        _lit_or_col(source).alias("source"),
        _lit_or_col(key).alias("key"),
        _lit_or_col(severity).alias("severity"),
        _lit_or_col(code).alias("code"),
        _lit_or_col(detail).alias("detail"),
    )


def empty_issues(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ISSUE_SCHEMA)


def union_issues(*frames: DataFrame) -> DataFrame:
    frames = [f.select(*ISSUE_COLUMNS) for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames)


def issue_report(*frames: DataFrame) -> DataFrame:
    """Counts of a run's issues per operator, source, severity and code."""
    return (union_issues(*frames)
            .groupBy("operator", "source", "severity", "code")
            .agg(F.count(F.lit(1)).alias("n_issues")))
