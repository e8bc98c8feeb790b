"""Catalog access: databases, tables, inserts, listings.

Where the catalog keeps its data (warehouse folder, metastore) is session
configuration; nothing here names a location except for external tables
over existing data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.session import unique_name
from flowyard.sources.tables import table_path


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def ensure_table(spark: SparkSession, qualified: str, columns_ddl: str, fmt: str = "parquet") -> None:
    """Creates a typed table if it is absent (a second call is not an error)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns_ddl}) USING {fmt}")


def insert_into(spark: SparkSession, rows: DataFrame, qualified: str) -> None:
    """Appends ``rows`` with a qualified ``INSERT INTO``; a rerun appends again."""
    view = unique_name("insert_rows")
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {qualified} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def save_as_table(rows: DataFrame, qualified: str, mode: str = "overwrite") -> None:
    """Persists ``rows`` as a managed table under ``qualified``."""
    rows.write.mode(mode).saveAsTable(qualified)


def register_tables(spark: SparkSession, data_dir: str, database: str, names: Iterable[str]) -> None:
    """External catalog tables over the Parquet tables of ``data_dir``."""
    ensure_database(spark, database)
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet "
                  f"LOCATION '{table_path(data_dir, name)}'")


def catalog_listing(spark: SparkSession, database: str) -> DataFrame:
    """Databases, the tables of ``database`` and the functions, as one table
    of (kind, namespace, name)."""
    dbs = spark.sql("SHOW DATABASES").select(F.lit("database").alias("kind"), F.lit(None).cast("string")
                                             .alias("namespace"), F.col("namespace").alias("name"))
    tables = spark.sql(f"SHOW TABLES IN {database}").select(
        F.lit("table").alias("kind"), F.col("namespace"), F.col("tableName").alias("name"))
    funcs = spark.sql("SHOW FUNCTIONS").select(F.lit("function").alias("kind"),
                                               F.lit(None).cast("string").alias("namespace"),
                                               F.col("function").alias("name"))
    return dbs.unionByName(tables).unionByName(funcs)
