"""Shard files: reading, shard numbers, global ids and typed staging.

Shard files are exports named ``pet_sales.csv`` (shard 0) and
``pet_sales (N).csv`` (shard N).  Ids inside a file are local to it; a
global id is ``local + stride * shard``.  That is only unique while every
local id lies in ``1..stride``, so the scan checks it first and fails,
naming the shards at fault, before producing any output.

The validation is a single aggregate per source file; only the names of
failing files (bounded by the number of files) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import is_bad_date_text, iso_date
from ..session import materialize

# Stride of the original loader, and the one these exports need (product
# ids run past 1000).
REFERENCE_STRIDE = 1000
DEFAULT_STRIDE = 10000

# Columns that hold ids local to a shard file.
LOCAL_ID_COLUMNS = ("id", "sale_customer_id", "sale_seller_id", "sale_product_id")

# Columns of a shard file.
RAW_SCHEMA = """
    id bigint, customer_first_name string, customer_last_name string, customer_age int, customer_email string,
    customer_country string, customer_postal_code string, customer_pet_type string, customer_pet_name string,
    customer_pet_breed string, seller_first_name string, seller_last_name string, seller_email string,
    seller_country string, seller_postal_code string, product_name string, product_category string,
    product_price decimal(18,2), product_quantity int, sale_date string, sale_customer_id bigint,
    sale_seller_id bigint, sale_product_id bigint, sale_quantity int, sale_total_price decimal(18,2),
    store_name string, store_location string, store_city string, store_state string, store_country string,
    store_phone string, store_email string, pet_category string, product_weight decimal(18,2),
    product_color string, product_size string, product_brand string, product_material string,
    product_description string, product_rating decimal(3,1), product_reviews int, product_release_date string,
    product_expiry_date string, supplier_name string, supplier_contact string, supplier_email string,
    supplier_phone string, supplier_address string, supplier_city string, supplier_country string"""

# Text date columns of the raw rows.
RAW_DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")


class StrideError(ValueError):
    """Raised when local ids do not fit the shard stride."""


class StagingLoadError(ValueError):
    """Raised when a value does not fit the typed staging schema."""


def shard_number(source_file) -> Column:
    """Integer in parentheses in the file name; 0 for a name without one."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    digits = F.regexp_extract(col, r"\((\d+)\)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0)).cast("int")


def stride_violations(raw: DataFrame, stride: int,
                      id_cols: Sequence[str] = LOCAL_ID_COLUMNS) -> DataFrame:
    """Per source file, whether any local id lies outside ``1..stride``."""
    lows = [F.min(c) for c in id_cols]
    highs = [F.max(c) for c in id_cols]
    return (raw.groupBy("source_file")
            .agg(F.least(*lows).alias("min_local_id"), F.greatest(*highs).alias("max_local_id"))
            .where((F.col("min_local_id") < 1) | (F.col("max_local_id") > stride)))


def check_stride(raw: DataFrame, stride: int, id_cols: Sequence[str] = LOCAL_ID_COLUMNS) -> None:
    """Fail when a local id does not fit the stride, naming every shard at fault."""
    offenders = stride_violations(raw, stride, id_cols).orderBy("source_file").collect()
    if offenders:
        names = ", ".join(f"{r['source_file']} (ids {r['min_local_id']}..{r['max_local_id']})"
                          for r in offenders)
        raise StrideError(f"{len(offenders)} shard file(s) have local ids outside 1..{stride}: {names}")


def with_global_ids(raw: DataFrame, stride: int,
                    id_cols: Sequence[str] = LOCAL_ID_COLUMNS) -> DataFrame:
    """Add ``shard`` and replace each local id by ``local + stride * shard``."""
    shard = shard_number("source_file")
    withshard = raw.withColumn("shard", shard)
    return withshard.withColumns({c: (F.col(c) + F.lit(stride).cast("bigint") * F.col("shard"))
                                  .cast("bigint") for c in id_cols})


def scan_with_offset(raw: DataFrame, stride: int = DEFAULT_STRIDE, validate: bool = True,
                     id_cols: Sequence[str] = LOCAL_ID_COLUMNS) -> DataFrame:
    """Every raw row (repeats kept) with its shard and global ids."""
    if validate:
        check_stride(raw, stride, id_cols)
    return with_global_ids(raw, stride, id_cols)


def distinct_rows(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(source_file, id)``; equal keys are exact copies.

    Project first so the de-duplicating shuffle carries only what is needed.
    Because copies are identical, a distinct over the projected columns is
    the same as a de-duplication on the key, and runs as a hash aggregate.
    """
    keep = list(dict.fromkeys(["source_file", "id", *(columns or raw.columns)]))
    return raw.select(*keep).distinct()


def global_rows(raw: DataFrame, columns: Sequence[str] | None = None,
                stride: int = DEFAULT_STRIDE, validate: bool = True, repeats: bool = False) -> DataFrame:
    """Raw rows with global ids; ``id`` is the global row id.

    Repeated rows are left out unless ``repeats`` is set.  Lookups and
    dimensions that keep the first row of a value or id don't mind them, and
    so save a shuffle of all rows.
    """
    cols = list(columns or raw.columns)
    needed = list(dict.fromkeys([*cols, *[c for c in LOCAL_ID_COLUMNS if c in raw.columns]]))
    if validate:
        check_stride(raw, stride)
    rows = raw.select("source_file", "id", *[c for c in needed if c not in ("source_file", "id")]) if repeats else distinct_rows(raw, needed)
    return with_global_ids(rows, stride)


# --------------------------------------------------------------- CSV shards

def shard_csv_paths(folder: str, stem: str, shards: int) -> list[str]:
    """``stem.csv`` then ``stem (i).csv`` for i = 1..shards-1."""
    base = folder.rstrip("/")
    return [f"{base}/{stem}.csv"] + [f"{base}/{stem} ({i}).csv" for i in range(1, shards)]


def _read_path() -> Column:
    """Path of the file that a row was read from; a plus sign in it is a plus sign, not an encoded blank."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_csv_shards(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None,
                    multiline: bool = True, null_values: Sequence[str] = ()) -> DataFrame:
    """Read header CSV shards in one scan and tag rows with their file name.

    Without a schema, types are inferred.  ``multiline`` keeps quoted line
    breaks inside a record (it makes each file one split).  The file name is
    URL-decoded from the scan metadata, so ``pet_sales (3).csv`` keeps its
    space and parentheses.
    """
    reader = (spark.read.option("header", True).option("multiLine", multiline)
              .option("escape", '"').option("mode", "FAILFAST" if schema is not None else "PERMISSIVE"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(list(paths))
    df = df.withColumn("source_file", F.element_at(F.split(_read_path(), "/"), -1))
    for token in null_values:
        df = df.replace(token, None)
    return df


def shard_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the CSV files in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path")
    return sorted(row["path"] for row in files.collect())


def files_by_header(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files that have each header.

    One scan finds the first line of every file, and only one file of each
    different line is opened for its column names.
    """
    lines = spark.read.text(list(paths)).where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
    firsts = (lines.select(_read_path().alias("path"), "value", F.monotonically_increasing_id().alias("place"))
              .groupBy("path").agg(F.min_by("value", "place").alias("line")).collect())

    def location(path: str) -> str:
        return path.split(":", 1)[-1].lstrip("/")

    line_of = {location(row["path"]): row["line"] for row in firsts}
    alike: dict[str | None, list[str]] = {}
    for path in paths:
        alike.setdefault(line_of.get(location(path)), []).append(path)
    headers: dict[tuple[str, ...], list[str]] = {}
    for files in alike.values():
        names = tuple(spark.read.option("header", True).option("escape", '"').csv(files[0]).columns)
        headers.setdefault(names, []).extend(files)
    return headers


def read_shards_by_name(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV shards as one table whose columns follow ``schema`` by header name, whatever their order in each file.

    Files with the same header are read in one scan.  Further columns are left
    out; a file that lacks one is an error.  An empty text is NULL.
    """
    headers = files_by_header(spark, paths)
    for names, files in headers.items():
        if missing := [c for c in schema.names if c not in names]:
            raise StagingLoadError(f"{files[0]} has no column {', '.join(missing)}")
    types = {field.name: field.dataType for field in schema}
    shards = [read_csv_shards(spark, files, schema=T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in names]))
              .select(*schema.names, "source_file") for names, files in headers.items()]
    return union_shards(shards)


def wide_table(spark: SparkSession, folder: str, stride: int = DEFAULT_STRIDE) -> DataFrame:
    """All CSV shard files of ``folder`` as one typed table with global ids, repeats kept.

    The files are parsed once, into a table in the checkpoint folder; the ids are checked there.
    """
    schema = T.StructType.fromDDL(RAW_SCHEMA)
    raw = materialize(read_shards_by_name(spark, shard_files(spark, folder), schema), "csv-shards")
    return scan_with_offset(raw, stride).select(*schema.names, "source_file")


def union_shards(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all of shard frames aligned by column name."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


# ------------------------------------------------------- typed staging load

def typed_staging_load(raw: DataFrame, date_cols: Sequence[str] = RAW_DATE_COLUMNS) -> DataFrame:
    """All raw rows with the date columns typed as dates; all or nothing.

    Every non-NULL, non-empty date text must be a real ``yyyy-MM-dd`` day.
    The check is one aggregate; on the first failing column the load raises
    and nothing is returned or written.
    """
    cleaned = {c: F.nullif(F.col(c), F.lit("")) for c in date_cols}
    counts = raw.agg(*[F.count_if(is_bad_date_text(cleaned[c])).alias(c) for c in date_cols]).first()
    for c in date_cols:
        if counts[c]:
            raise StagingLoadError(f"column {c}: {counts[c]} value(s) are not yyyy-MM-dd dates")
    return raw.withColumns({c: iso_date(cleaned[c]) for c in date_cols})


def load_typed_shards(spark: SparkSession, paths: Sequence[str], schema: T.StructType | str,
                      date_cols: Sequence[str] = RAW_DATE_COLUMNS) -> DataFrame:
    """CSV shards into the typed staging table, all or nothing.

    Values are read with the given schema in fail-fast mode (a value that
    does not fit its column fails the read), ids are kept local, and the
    text date columns become dates under the rules of :func:`typed_staging_load`.
    """
    return typed_staging_load(read_csv_shards(spark, paths, schema=schema), date_cols)
