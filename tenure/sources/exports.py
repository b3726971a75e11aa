"""Readers for a data folder with one Parquet file or folder per table, named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.model.tables import Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, which avoids running a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_feed(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Read and deduplicate a feed that has at-least-once delivery."""
    return deduplicate_feed(read_table(spark, data_dir, feed), feed)


def deduplicate_feed(df: DataFrame, feed: Table) -> DataFrame:
    """Deduplicate on the key columns only, so that unused columns are still pruned from the scan."""
    return df.dropDuplicates(list(feed.key))


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.types.items()
        )
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    null_columns = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in table.types.items()
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
