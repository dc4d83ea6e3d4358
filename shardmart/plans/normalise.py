"""Normalising shard rows into the seventeen-table snowflake.

Input is the raw shard table with every id made global
(``sources.shards.global_rows``); the global row id stands for file order.
Jobs that build several tables take the rows with their repeats: suppliers and
sales drop them over their own columns, so that long texts aren't shuffled for
it, and all other tables keep first rows anyway.  Lookups are numbered by first appearance (``operators.ids``),
entities keep their first row's attributes, and the fact keeps the sale
columns unchanged.

Lookups of pet and product attributes treat NULL as a member with its own
id, so they are joined with null-safe equality; countries and cities have no
NULL member, so a NULL text gets a NULL id.  Lookups are joined without a
broadcast hint: their size follows the data, and adaptive execution turns
the joins into broadcasts at runtime when they are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import CITY_SOURCES, COUNTRY_SOURCES, PET_LOOKUPS, PRODUCT_LOOKUPS, Lookup
from ..operators.ids import build_lookup, build_lookups, dense_ids, stacked_first_appearance
from ..operators import joins
from ..operators.joins import hot_keys, split_hot_join
from ..operators.runs import consecutive_runs
from ..operators.validity import with_valid_version
from ..session import materialize
from ..sources.shards import distinct_rows

STORE_COLUMNS = ("store_name", "store_location", "store_state", "store_phone", "store_email",
                 "store_country", "store_city")


# ------------------------------------------------------------------ lookups

def dim_countries(rows: DataFrame) -> DataFrame:
    return stacked_first_appearance(rows, COUNTRY_SOURCES, "id", "country", "country_id")


def dim_cities(rows: DataFrame) -> DataFrame:
    return stacked_first_appearance(rows, CITY_SOURCES, "id", "city", "city_id")


def value_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """One-column lookup numbered by first appearance, NULL a member if present."""
    return build_lookup(rows, lookup.source, "id", lookup.value, lookup.key,
                        keep_null=lookup.null_is_member)


def _lookup(name: str) -> Lookup:
    for lk in (*PET_LOOKUPS, *PRODUCT_LOOKUPS):
        if lk.table == name:
            return lk
    raise KeyError(name)


def all_value_lookups(rows: DataFrame, lookups, store: bool = False) -> dict[str, DataFrame]:
    """Several pet or product lookups built in one pass over the rows.

    With ``store``, the combined lookup (small: distinct values) is written
    once, so several writers can each take a cheap filter of it; otherwise
    it stays part of the caller's plan.
    """
    combined = build_lookups(rows, [lk.source for lk in lookups], "id")
    if store:
        combined = materialize(combined, "lookups")
    return {lk.table: combined.where(F.col("source") == lk.source)
            .select(F.col("value").cast(rows.schema[lk.source].dataType).alias(lk.value),
                    F.col("id").alias(lk.key))
            for lk in lookups}


def lookup_source(table: str) -> str:
    """Raw shard column a pet or product lookup is built from."""
    return _lookup(table).source


def dim_lookup(rows: DataFrame, table: str) -> DataFrame:
    """Build the pet or product lookup named ``table`` (e.g. ``product_names``)."""
    return value_lookup(rows, _lookup(table))


def encode(df: DataFrame, source_col: str, lookup: DataFrame, value_col: str, key_col: str,
           null_safe: bool) -> DataFrame:
    """Replace ``source_col`` by the lookup id of its value (left join)."""
    lk = lookup.select(F.col(value_col).alias("_value"), F.col(key_col).alias(key_col))
    cond = (df[source_col].eqNullSafe(lk["_value"]) if null_safe
            else df[source_col] == lk["_value"])
    return df.join(lk, cond, "left").drop("_value", source_col)


# ---------------------------------------------------------------- entities

def dim_stores(rows: DataFrame, countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Each distinct combination of the seven store columns, numbered by first row."""
    firsts = rows.groupBy(*STORE_COLUMNS).agg(F.min("id").alias("_first"))
    stores = dense_ids(firsts, ["_first"], "store_id")
    stores = encode(stores, "store_country", countries, "country", "country_id", False)
    stores = encode(stores, "store_city", cities, "city", "city_id", False)
    return stores.select(F.col("store_name").alias("name"), F.col("store_location").alias("location"),
                         F.col("store_state").alias("state"), F.col("store_phone").alias("phone"),
                         F.col("store_email").alias("email"), "country_id", "city_id", "store_id")


def first_rows(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per key, the attributes of its row with the smallest global row id."""
    first = F.min(F.struct("id", *attrs)).alias("_first")
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{a}").alias(a) for a in attrs]))


CUSTOMER_ATTRS = ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
                  "customer_postal_code", "customer_pet_name", "customer_pet_type",
                  "customer_pet_breed", "pet_category", "customer_country"]


def dim_customers(rows: DataFrame, pet_types: DataFrame, pet_breeds: DataFrame,
                  pet_categories: DataFrame, countries: DataFrame) -> DataFrame:
    firsts = first_rows(rows, "sale_customer_id", CUSTOMER_ATTRS)
    firsts = encode(firsts, "customer_pet_type", pet_types, "type", "pet_type_id", True)
    firsts = encode(firsts, "customer_pet_breed", pet_breeds, "breed", "pet_breed_id", True)
    firsts = encode(firsts, "pet_category", pet_categories, "category", "pet_category_id", True)
    firsts = encode(firsts, "customer_country", countries, "country", "country_id", False)
    return firsts.select(
        F.col("customer_first_name").alias("first_name"), F.col("customer_last_name").alias("last_name"),
        F.col("customer_age").alias("age"), F.col("customer_email").alias("email"),
        F.col("customer_postal_code").alias("postal_code"), F.col("customer_pet_name").alias("pet_name"),
        F.col("sale_customer_id").alias("id"), "pet_type_id", "pet_breed_id", "pet_category_id",
        "country_id")


SELLER_ATTRS = ["seller_first_name", "seller_last_name", "seller_email", "seller_postal_code",
                "seller_country"]


def dim_sellers(rows: DataFrame, countries: DataFrame) -> DataFrame:
    firsts = first_rows(rows, "sale_seller_id", SELLER_ATTRS)
    firsts = encode(firsts, "seller_country", countries, "country", "country_id", False)
    return firsts.select(
        F.col("seller_first_name").alias("first_name"), F.col("seller_last_name").alias("last_name"),
        F.col("seller_email").alias("email"), F.col("seller_postal_code").alias("postal_code"),
        F.col("sale_seller_id").alias("id"), "country_id")


SUPPLIER_ATTRS = ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
                  "supplier_country", "supplier_city"]


def dim_suppliers(rows: DataFrame, countries: DataFrame, cities: DataFrame) -> DataFrame:
    """One supplier row per distinct raw row (suppliers are not de-duplicated)."""
    sup = rows.select(F.col("id").alias("_row"), "supplier_name", "supplier_contact", "supplier_email",
                      "supplier_phone", "supplier_address", "supplier_country", "supplier_city")
    sup = dense_ids(sup, ["_row"], "id")
    sup = encode(sup, "supplier_country", countries, "country", "country_id", False)
    sup = encode(sup, "supplier_city", cities, "city", "city_id", False)
    return sup.select(F.col("supplier_name").alias("name"), F.col("supplier_contact").alias("contact"),
                      F.col("supplier_email").alias("email"), F.col("supplier_phone").alias("phone"),
                      F.col("supplier_address").alias("address"), "country_id", "city_id", "id")


PRODUCT_ATTRS = ["product_price", "product_quantity", "product_weight", "product_description",
                 "product_rating", "product_reviews", "product_release_date", "product_expiry_date",
                 *[lk.source for lk in PRODUCT_LOOKUPS]]


def dim_products(rows: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """One row per global product id with its first row's attributes and lookup ids."""
    firsts = first_rows(rows, "sale_product_id", PRODUCT_ATTRS)
    for lk in PRODUCT_LOOKUPS:
        firsts = encode(firsts, lk.source, lookups[lk.table], lk.value, lk.key, True)
    pid = F.col("sale_product_id")
    return firsts.select(
        F.col("product_price").alias("price"), F.col("product_quantity").alias("quantity"),
        pid.alias("product_id"), F.col("product_weight").alias("weight"),
        F.col("product_description").alias("description"), F.col("product_rating").alias("rating"),
        F.col("product_reviews").alias("reviews"), F.col("product_release_date").alias("release_date"),
        F.col("product_expiry_date").alias("expiry_date"), *[lk.key for lk in PRODUCT_LOOKUPS],
        pid.alias("id"))


FACT_COLUMNS = ("id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
                "sale_quantity", "sale_total_price")


def fact_sales(rows: DataFrame) -> DataFrame:
    """One row per distinct raw row: global ids, sale columns unchanged."""
    return rows.select(*FACT_COLUMNS)


def with_combination_id(rows: DataFrame, columns, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Number the distinct combinations of ``columns`` and give each row its combination's number.

    Returns the rows and the table of combinations.  NULLs are equal, so a row
    without any value has a number too.  Numbers follow the first row of each
    combination.  Rows meet the table on the combination as one JSON text,
    and texts that many rows share are spread by salt.
    """
    keyed = rows.withColumn("_combination", F.to_json(F.struct(*columns)))
    firsts = rows.groupBy(*columns).agg(F.min("id").alias("_first"))
    table = materialize(dense_ids(firsts, ["_first"], id_col).select(id_col, *columns), "combinations")
    numbers = table.select(F.to_json(F.struct(*columns)).alias("_text"), id_col)
    hot = hot_keys(keyed, ["_combination"], min_rows=joins.HOT_KEY_ROWS)["_combination"]
    return split_hot_join(keyed, numbers, "_combination", "_text", hot).drop("_combination", "_text"), table


def write_sales_with_store_and_supplier(rows: DataFrame, target: str) -> DataFrame:
    """Write ``stores``, ``suppliers`` and then ``sales`` with a key to each; returns the sales.

    A store or supplier is a distinct combination of its columns, kept as in the shards.
    """
    rows = materialize(rows, "shard-rows")
    rows, stores = with_combination_id(rows, STORE_COLUMNS, "store_id")
    rows, suppliers = with_combination_id(rows, SUPPLIER_ATTRS, "supplier_id")
    sales = rows.select(*FACT_COLUMNS[:5], "store_id", "supplier_id", *FACT_COLUMNS[5:])
    for name, table in (("stores", stores), ("suppliers", suppliers), ("sales", sales)):
        table.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{name}")
    return rows.sparkSession.read.parquet(f"{target.rstrip('/')}/sales")


# ------------------------------------------------------------ whole schema

def build_snowflake(rows: DataFrame) -> dict[str, DataFrame]:
    """All seventeen tables as lazy plans over the global rows."""
    countries = dim_countries(rows)
    cities = dim_cities(rows)
    pets = all_value_lookups(rows, PET_LOOKUPS)
    products = all_value_lookups(rows, PRODUCT_LOOKUPS)
    tables = {
        "countries": countries,
        "cities": cities,
        "stores": dim_stores(rows, countries, cities),
        **pets,
        "customers": dim_customers(rows, pets["pet_types"], pets["pet_breeds"],
                                   pets["pet_categories"], countries),
        "sellers": dim_sellers(rows, countries),
        "suppliers": dim_suppliers(distinct_rows(rows, SUPPLIER_ATTRS), countries, cities),
        **products,
        "products": dim_products(rows, products),
        "sales": fact_sales(distinct_rows(rows, FACT_COLUMNS)),
    }
    return tables


# Raw columns checked by the decode round trip, with the snowflake column
# each is rebuilt from.
DECODED_COLUMNS = {
    "customer_first_name": "c_first_name", "customer_last_name": "c_last_name",
    "customer_age": "c_age", "customer_email": "c_email", "customer_country": "c_country",
    "customer_postal_code": "c_postal_code", "customer_pet_type": "c_pet_type",
    "customer_pet_name": "c_pet_name", "customer_pet_breed": "c_pet_breed",
    "seller_first_name": "s_first_name", "seller_last_name": "s_last_name",
    "seller_email": "s_email", "seller_country": "s_country", "seller_postal_code": "s_postal_code",
    "product_name": "p_name", "product_category": "p_category", "product_price": "p_price",
    "product_quantity": "p_quantity", "product_weight": "p_weight", "product_color": "p_color",
    "product_size": "p_size", "product_brand": "p_brand", "product_material": "p_material",
    "product_description": "p_description", "product_rating": "p_rating",
    "product_reviews": "p_reviews", "product_release_date": "p_release_date",
    "product_expiry_date": "p_expiry_date",
    "sale_date": "f_sale_date", "sale_customer_id": "f_sale_customer_id",
    "sale_seller_id": "f_sale_seller_id", "sale_product_id": "f_sale_product_id",
    "sale_quantity": "f_sale_quantity", "sale_total_price": "f_sale_total_price",
}


def _decode(table: DataFrame, key: str, lookup: DataFrame, value: str, out: str) -> DataFrame:
    lk = lookup.select(F.col(key).alias("_k"), F.col(value).alias(out))
    return table.join(lk, table[key] == lk["_k"], "left").drop("_k")


def _decoded_from(prefix: str) -> list[str]:
    """Raw columns that are rebuilt from the table with ``prefix``."""
    return [raw for raw, built in DECODED_COLUMNS.items() if built.startswith(prefix)]


def _differences(rebuilt: DataFrame, prefix: str) -> DataFrame:
    """``rebuilt`` with a flag in place of each raw column of ``prefix``: whether the rebuilt value differs."""
    return rebuilt.withColumns({raw: ~F.col(raw).eqNullSafe(F.col(DECODED_COLUMNS[raw])) for raw in _decoded_from(prefix)})


def decode_consistency(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw column, the rows whose value rebuilt from the snowflake differs; ``rows`` may repeat."""
    countries = tables["countries"]
    customers = tables["customers"]
    for lk, out in ((PET_LOOKUPS[0], "c_pet_type"), (PET_LOOKUPS[1], "c_pet_breed")):
        customers = _decode(customers, lk.key, tables[lk.table], lk.value, out)
    customers = _decode(customers, "country_id", countries, "country", "c_country")
    customers = customers.select(
        F.col("id").alias("_cid"), F.col("first_name").alias("c_first_name"),
        F.col("last_name").alias("c_last_name"), F.col("age").alias("c_age"),
        F.col("email").alias("c_email"), F.col("postal_code").alias("c_postal_code"),
        F.col("pet_name").alias("c_pet_name"), "c_pet_type", "c_pet_breed", "c_country")
    sellers = _decode(tables["sellers"], "country_id", countries, "country", "s_country").select(
        F.col("id").alias("_sid"), F.col("first_name").alias("s_first_name"),
        F.col("last_name").alias("s_last_name"), F.col("email").alias("s_email"),
        F.col("postal_code").alias("s_postal_code"), "s_country")
    products = tables["products"]
    for lk in PRODUCT_LOOKUPS:
        products = _decode(products, lk.key, tables[lk.table], lk.value, "p_" + lk.source.split("_", 1)[1])
    products = products.select(
        F.col("id").alias("_pid"), F.col("price").alias("p_price"), F.col("quantity").alias("p_quantity"),
        F.col("weight").alias("p_weight"), F.col("description").alias("p_description"),
        F.col("rating").alias("p_rating"), F.col("reviews").alias("p_reviews"),
        F.col("release_date").alias("p_release_date"), F.col("expiry_date").alias("p_expiry_date"),
        "p_name", "p_category", "p_size", "p_color", "p_brand", "p_material")
    fact = tables["sales"].select(*[F.col(c).alias("f_" + c) for c in FACT_COLUMNS])
    keys = ["sale_customer_id", "sale_seller_id", "sale_product_id"]
    hot = hot_keys(rows.select(*keys), keys, min_rows=joins.HOT_KEY_ROWS)
    # One shuffle by id drops repeats and meets the fact; after it, each join carries only the columns that it compares.
    once = rows.select("source_file", "id", *DECODED_COLUMNS).repartition("id").distinct()
    rebuilt = materialize(_differences(once.join(fact, once["id"] == fact["f_id"], "left"), "f_"), "decoded-sales")
    differing = []
    for prefix, table, key in (("c_", customers, keys[0]), ("s_", sellers, keys[1]), ("p_", products, keys[2])):
        part = rebuilt.select("id", f"f_{key}", *_decoded_from(prefix))
        differing.append(_differences(split_hot_join(part, table, f"f_{key}", f"_{prefix[0]}id", hot[key], "left"), prefix)
                         .select(*_decoded_from(prefix)))
    differing.append(rebuilt.select(*_decoded_from("f_")))
    return reduce(DataFrame.unionByName, [
        flags.agg(*[F.count_if(c).alias(c) for c in flags.columns]).unpivot([], flags.columns, "column", "mismatches")
        for flags in differing])


# ------------------------------------------------------- customer history

HISTORY_ATTRS = ("customer_first_name", "customer_last_name", "customer_email",
                 "customer_country", "customer_postal_code")


def customer_history_scd2(rows: DataFrame) -> DataFrame:
    """Version history of each customer: one row per run of unchanged attributes."""
    runs = consecutive_runs(rows.where(F.col("sale_customer_id").isNotNull()),
                            "sale_customer_id", "id", list(HISTORY_ATTRS), run_col="version")
    return runs.select(
        F.col("sale_customer_id").alias("customer_id"), "version",
        F.col("customer_first_name").alias("first_name"), F.col("customer_last_name").alias("last_name"),
        F.col("customer_email").alias("email"), F.col("customer_country").alias("country"),
        F.col("customer_postal_code").alias("postal_code"),
        F.col("first_id").alias("first_row_id"), F.col("last_id").alias("last_row_id"), "is_current")


def write_sales_by_version(rows: DataFrame, target: str) -> DataFrame:
    """Write ``customer_history`` and then ``sales`` with the customer version that applied to each; returns the sales.

    A sale carries the version's number, e-mail address and country, as reports of that time need them.
    """
    spark, base = rows.sparkSession, target.rstrip("/")
    rows = materialize(rows, "shard-rows")
    customer_history_scd2(rows).write.mode("errorifexists").parquet(f"{base}/customer_history")
    history = spark.read.parquet(f"{base}/customer_history")
    sales = with_valid_version(fact_sales(rows), "sale_customer_id", "id", history, "customer_id", "first_row_id", "last_row_id",
                               ["version", "email", "country", "is_current"])
    sales.write.mode("errorifexists").parquet(f"{base}/sales")
    return spark.read.parquet(f"{base}/sales")


def write_snowflake(rows: DataFrame, target: str) -> DataFrame:
    """Write the seventeen tables to ``target/<table>``, every parent before its children.

    ``target`` must not hold the tables yet (nothing is overwritten).  The
    global rows, which may repeat, are materialised once; each child is built from its parents
    as written, so what is stored is exactly what it references.  Returns
    ``(table, write_order, rows)``.
    """
    spark = rows.sparkSession
    rows = materialize(rows, "shard-rows")
    written: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> None:
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)

    save("countries", dim_countries(rows))
    save("cities", dim_cities(rows))
    save("stores", dim_stores(rows, written["countries"], written["cities"]))
    for table, lookup in all_value_lookups(rows, PET_LOOKUPS, store=True).items():
        save(table, lookup)
    save("customers", dim_customers(rows, written["pet_types"], written["pet_breeds"],
                                    written["pet_categories"], written["countries"]))
    save("sellers", dim_sellers(rows, written["countries"]))
    save("suppliers", dim_suppliers(distinct_rows(rows, SUPPLIER_ATTRS), written["countries"], written["cities"]))
    for table, lookup in all_value_lookups(rows, PRODUCT_LOOKUPS, store=True).items():
        save(table, lookup)
    save("products", dim_products(rows, {lk.table: written[lk.table] for lk in PRODUCT_LOOKUPS}))
    save("sales", fact_sales(distinct_rows(rows, FACT_COLUMNS)))
    counts = [written[name].agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), F.lit(i).alias("write_order"), "rows")
              for i, name in enumerate(written, start=1)]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out
