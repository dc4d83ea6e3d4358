"""Reading the warehouse export and the raw shard table from a folder.

Tables are Parquet files or folders named ``<table>.parquet`` under one base
path.  Reads are lazy; Catalyst prunes columns and pushes filters into each
scan, so a job that needs three columns reads three columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = (
    "wh_sales", "wh_customers", "wh_sellers", "wh_products", "wh_countries",
    "wh_product_names", "wh_product_categories", "wh_product_sizes",
    "wh_product_colors", "wh_product_brands", "wh_product_materials",
)

RAW_SALES_TABLE = "raw_pet_sales"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


@dataclass
class Warehouse:
    """Lazily bound warehouse tables under one folder.

    ``layout`` maps a table name to its path below ``base``; by default the
    export layout ``<name>.parquet`` is used.
    """

    spark: SparkSession
    base: str
    layout: dict | None = None
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.layout is None:
                self._cache[name] = read_table(self.spark, self.base, name)
            else:
                self._cache[name] = self.spark.read.parquet(f"{self.base.rstrip('/')}/{self.layout[name]}")
        return self._cache[name]

    @property
    def sales(self) -> DataFrame:
        return self.table("wh_sales")

    @property
    def customers(self) -> DataFrame:
        return self.table("wh_customers")

    @property
    def sellers(self) -> DataFrame:
        return self.table("wh_sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("wh_products")

    @property
    def countries(self) -> DataFrame:
        return self.table("wh_countries")


def warehouse(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse(spark, base)


def raw_sales(spark: SparkSession, base: str) -> DataFrame:
    """The raw shard rows as exported (one row per sale, all attributes)."""
    return read_table(spark, base, RAW_SALES_TABLE)


def snowflake_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """The tables written by the normalising job, bound under the warehouse names."""
    layout = {name: name[len("wh_"):] for name in WAREHOUSE_TABLES}
    return Warehouse(spark, target, layout)
