"""The retail snowflake, described once as data.

Normalising, joining, constraint checks and publish order all read these
descriptions instead of repeating table and column names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lookup:
    """A value lookup: ``(value, dense id)``; ``source`` is the raw shard column."""

    table: str
    value: str
    key: str
    source: str
    null_is_member: bool


# Product attribute lookups, in the order products are decoded.
PRODUCT_LOOKUPS = (
    Lookup("product_names", "name", "product_name_id", "product_name", True),
    Lookup("product_categories", "category", "product_category_id", "product_category", True),
    Lookup("product_sizes", "size", "product_size_id", "product_size", True),
    Lookup("product_colors", "color", "product_color_id", "product_color", True),
    Lookup("product_brands", "brand", "product_brand_id", "product_brand", True),
    Lookup("product_materials", "material", "product_material_id", "product_material", True),
)

# Pet lookups of the customer dimension.
PET_LOOKUPS = (
    Lookup("pet_types", "type", "pet_type_id", "customer_pet_type", True),
    Lookup("pet_breeds", "breed", "pet_breed_id", "customer_pet_breed", True),
    Lookup("pet_categories", "category", "pet_category_id", "pet_category", True),
)

# Country and city lookups: stacked from several columns, NULL is not a member.
COUNTRY_SOURCES = ("customer_country", "seller_country", "store_country", "supplier_country")
CITY_SOURCES = ("store_city", "supplier_city")

# Warehouse export: primary key of each table.
WAREHOUSE_KEYS = {
    "wh_sales": "id",
    "wh_customers": "id",
    "wh_sellers": "id",
    "wh_products": "id",
    "wh_countries": "country_id",
    "wh_product_names": "product_name_id",
    "wh_product_categories": "product_category_id",
    "wh_product_sizes": "product_size_id",
    "wh_product_colors": "product_color_id",
    "wh_product_brands": "product_brand_id",
    "wh_product_materials": "product_material_id",
}

# Warehouse export: (child table, child column, parent table, parent key).
WAREHOUSE_FOREIGN_KEYS = (
    ("wh_sales", "sale_customer_id", "wh_customers", "id"),
    ("wh_sales", "sale_seller_id", "wh_sellers", "id"),
    ("wh_sales", "sale_product_id", "wh_products", "id"),
    ("wh_customers", "country_id", "wh_countries", "country_id"),
    ("wh_sellers", "country_id", "wh_countries", "country_id"),
    ("wh_products", "product_name_id", "wh_product_names", "product_name_id"),
    ("wh_products", "product_category_id", "wh_product_categories", "product_category_id"),
    ("wh_products", "product_size_id", "wh_product_sizes", "product_size_id"),
    ("wh_products", "product_color_id", "wh_product_colors", "product_color_id"),
    ("wh_products", "product_brand_id", "wh_product_brands", "product_brand_id"),
    ("wh_products", "product_material_id", "wh_product_materials", "product_material_id"),
)

# Declared text lengths: every text column is varchar(50) except these.
DEFAULT_TEXT_LENGTH = 50
TEXT_LENGTH_EXCEPTIONS = {("wh_products", "description"): 1024}

# Columns declared as 32-bit integers besides every id column (``id``,
# ``*_id``): ages, quantities and review counts.
INT32_COLUMN_NAMES = ("age", "quantity", "sale_quantity", "reviews")

# Text columns that must hold a yyyy-MM-dd day.
DATE_TEXT_COLUMNS = ("sale_date", "release_date", "expiry_date")


def product_lookup_table(lookup: Lookup) -> str:
    """Warehouse export name of a product lookup."""
    return f"wh_{lookup.table}"
