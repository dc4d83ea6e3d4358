"""JDBC reads and writes for warehouse tables and published marts.

Connection details are always passed in by the caller (URL and properties);
nothing is built in.  Reads can be split into parallel range scans on a
numeric column; writes append in a given order (parents before children, so
foreign keys hold at every step) or replace a table, passing table options
such as a storage engine and sort key through to ``CREATE TABLE``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table; with a partition column, as ``num_partitions`` parallel range scans."""
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=dict(properties))
    return spark.read.jdbc(url, table, properties=dict(properties))


def jdbc_append(tables: Iterable[tuple[str, DataFrame]], url: str,
                properties: Mapping[str, str]) -> list[str]:
    """Append each table in the given order; returns the names written."""
    written = []
    for name, df in tables:
        df.write.jdbc(url, name, mode="append", properties=dict(properties))
        written.append(name)
    return written


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                   create_table_options: str | None = None) -> None:
    """Replace a table; ``create_table_options`` is appended to its ``CREATE TABLE``."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        writer = writer.option(key, value)
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.save()
