"""Labels for master data from translation exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kontor.sources.documents import parse_translations, translation_values, unreadable_issues
from kontor.sources.tables import read_table


def read_translations(spark: SparkSession, root: str) -> DataFrame:
    """Translated texts of master data, one row per table, language, id and column."""
    return translation_values(parse_translations(read_table(spark, root, "translation_files")))


def unreadable_translations(spark: SparkSession, root: str) -> DataFrame:
    """Issues of translation exports that are cut off or hold something else; their texts aren't used."""
    return unreadable_issues(parse_translations(read_table(spark, root, "translation_files")), "read_translations")


def product_labels(spark: SparkSession, root: str, language: str = "en_US") -> DataFrame:
    """Each product with its name in a language: the translated text where the
    export marks it translated, else the product's own name."""
    names = (read_translations(spark, root)
             .filter((F.lower("table") == "m_product") & (F.lower("column") == "name") & (F.col("language") == language) & F.col("translated"))
             .groupBy(F.col("id").alias("m_product_id")).agg(F.max("text").alias("text")))
    return (read_table(spark, root, "products").select("m_product_id", "value", "name").distinct()
            .join(names, "m_product_id", "left")
            .select("m_product_id", "value", "name", F.lit(language).alias("language"), F.coalesce("text", "name").alias("label"),
                    F.col("text").isNotNull().alias("translated")))
