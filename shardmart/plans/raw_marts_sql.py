"""Reference SQL (DuckDB) for the shard-row jobs and the snowflake builders.

Views carry the table names of the data folder.  ``GLOBAL_ROWS`` is the
shared definition: exact repeats removed, shard number taken from the file
name, and local ids made global with stride 10000.
"""

from __future__ import annotations

_SHARD = "coalesce(try_cast(nullif(regexp_extract(source_file, '\\((\\d+)\\)', 1), '') AS INTEGER), 0)"

GLOBAL_ROWS = f"""
r AS (SELECT DISTINCT * FROM raw_pet_sales),
g AS (SELECT *, {_SHARD} AS shard FROM r),
rows AS (SELECT * REPLACE (id + 10000 * shard AS id,
                           sale_customer_id + 10000 * shard AS sale_customer_id,
                           sale_seller_id + 10000 * shard AS sale_seller_id,
                           sale_product_id + 10000 * shard AS sale_product_id) FROM g)"""

DISTINCT_ROWS = "r AS (SELECT DISTINCT * FROM raw_pet_sales)"

_MONEY = "CAST(sum(sale_total_price) AS DECIMAL(28,2))"
_ISO = ("CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END")

SUPPLIER_TOP_REVENUE_SQL = f"""WITH {DISTINCT_ROWS}
SELECT supplier_name, supplier_email, {_MONEY} AS revenue, count(*) AS sales
FROM r GROUP BY supplier_name, supplier_email
ORDER BY revenue DESC NULLS LAST, supplier_name ASC NULLS FIRST, supplier_email ASC NULLS FIRST LIMIT 5"""

SUPPLIER_AVG_PRODUCT_PRICE_SQL = f"""WITH {DISTINCT_ROWS}
SELECT supplier_name, supplier_email,
       CAST(sum(product_price) AS DOUBLE) / nullif(count(product_price), 0) AS avg_product_price,
       count(DISTINCT product_name) AS product_count
FROM r GROUP BY supplier_name, supplier_email"""

SUPPLIER_COUNTRY_SALES_SQL = f"""WITH {DISTINCT_ROWS}
SELECT supplier_country, count(*) AS sales, {_MONEY} AS revenue,
       CAST(sum(sale_quantity) AS BIGINT) AS quantity
FROM r GROUP BY supplier_country"""

_STORE = "store_name, store_location, store_state, store_phone, store_email, store_country, store_city"

STORE_TOP_REVENUE_SQL = f"""WITH {DISTINCT_ROWS}
SELECT {_STORE}, {_MONEY} AS revenue, count(*) AS sales
FROM r GROUP BY {_STORE}
ORDER BY revenue DESC NULLS LAST, store_email ASC NULLS FIRST, store_name ASC NULLS FIRST,
         store_state ASC NULLS FIRST LIMIT 5"""

STORE_CITY_COUNTRY_SALES_SQL = f"""WITH {DISTINCT_ROWS},
s AS (SELECT {_STORE}, count(*) AS sales, sum(sale_total_price) AS revenue FROM r GROUP BY {_STORE})
SELECT store_country, store_city, CAST(sum(sales) AS BIGINT) AS sales,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(*) AS stores
FROM s GROUP BY store_country, store_city"""

STORE_AVG_SALE_SQL = f"""WITH {DISTINCT_ROWS}
SELECT {_STORE}, count(*) AS sales,
       CAST(sum(sale_total_price) AS DOUBLE) / nullif(count(sale_total_price), 0) AS avg_sale
FROM r GROUP BY {_STORE}"""

PET_CATEGORY_REVENUE_SQL = f"""WITH {GLOBAL_ROWS}
SELECT pet_category, count(*) AS sales, {_MONEY} AS revenue,
       count(DISTINCT sale_customer_id) AS customers
FROM rows GROUP BY pet_category"""

LATE_SALES_BY_DELAY_SQL = f"""WITH {DISTINCT_ROWS},
d AS (SELECT *, date_diff('day', {_ISO}, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay FROM r)
SELECT CASE WHEN delay IS NULL THEN 'unparsed' WHEN delay < 0 THEN 'negative'
            WHEN delay <= 7 THEN '0-7' WHEN delay <= 30 THEN '8-30' WHEN delay <= 90 THEN '31-90'
            WHEN delay <= 365 THEN '91-365' ELSE 'over_365' END AS bucket,
       count(*) AS sales, {_MONEY} AS revenue
FROM d GROUP BY bucket"""

REPEAT_CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {GLOBAL_ROWS},
c AS (SELECT sale_customer_id AS customer_id, count(*) AS "rows",
             count(DISTINCT customer_first_name) + max(CASE WHEN customer_first_name IS NULL THEN 1 ELSE 0 END) AS f,
             count(DISTINCT customer_last_name) + max(CASE WHEN customer_last_name IS NULL THEN 1 ELSE 0 END) AS l,
             count(DISTINCT customer_email) + max(CASE WHEN customer_email IS NULL THEN 1 ELSE 0 END) AS emails,
             count(DISTINCT customer_country) + max(CASE WHEN customer_country IS NULL THEN 1 ELSE 0 END) AS countries
      FROM rows WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id)
SELECT customer_id, "rows", CAST(emails AS BIGINT) AS emails, CAST(countries AS BIGINT) AS countries
FROM c WHERE f > 1 OR l > 1 OR emails > 1 OR countries > 1"""

RAW_VALID_SALES_SQL = f"""WITH {GLOBAL_ROWS},
v AS (SELECT *, {_ISO} AS d FROM rows)
SELECT id AS sale_id, sale_product_id AS id, product_name AS name, product_category AS category,
       product_brand AS brand, product_rating AS rating, product_reviews AS reviews,
       sale_customer_id AS customer_id, customer_country, sale_seller_id AS seller_id, seller_country,
       sale_quantity, sale_total_price, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM v WHERE customer_country IS NOT NULL AND seller_country IS NOT NULL
  AND year(d) BETWEEN 1901 AND 2099"""

RAW_PRODUCT_SALES_SQL = f"""WITH s AS ({RAW_VALID_SALES_SQL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sale_id) AS rn FROM s) WHERE rn = 1)
SELECT s.id, min(f.name) AS name, min(f.category) AS category, min(f.brand) AS brand,
       CAST(sum(s.sale_total_price) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(s.sale_quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(s.rating) AS DOUBLE) / nullif(count(s.rating), 0) AS avg_rating,
       CAST(sum(s.reviews) AS BIGINT) AS total_reviews
FROM s JOIN f ON s.id = f.id GROUP BY s.id"""

SHARD_LOAD_AUDIT_SQL = f"""
SELECT source_file, {_SHARD} AS shard, count(*) AS "rows", count(DISTINCT id) AS distinct_rows,
       count(*) - count(DISTINCT id) AS repeated_rows,
       greatest(max(id), max(sale_customer_id), max(sale_seller_id), max(sale_product_id)) AS max_local_id,
       coalesce(least(min(id), min(sale_customer_id), min(sale_seller_id), min(sale_product_id)) >= 1
                AND greatest(max(id), max(sale_customer_id), max(sale_seller_id), max(sale_product_id)) <= 1000,
                true) AS fits_stride,
       timezone('UTC', min(loaded_at)) AS loaded_at
FROM raw_pet_sales GROUP BY source_file"""

FACT_SALES_EXTRACT_SQL = f"""WITH {GLOBAL_ROWS}
SELECT id, sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, sale_total_price
FROM rows"""


def _lookup_sql(source: str, value: str, key: str) -> str:
    return f"""WITH {GLOBAL_ROWS}
SELECT {source} AS {value}, CAST(row_number() OVER (ORDER BY min(id)) AS BIGINT) AS {key}
FROM rows GROUP BY {source}"""


def _stacked_sql(sources: tuple[str, ...], value: str, key: str) -> str:
    stacked = " UNION ALL ".join(f"SELECT {c} AS v, {i} AS pos, id FROM rows" for i, c in enumerate(sources))
    return f"""WITH {GLOBAL_ROWS},
s AS ({stacked}),
f AS (SELECT v, pos, min(id) AS first_row FROM s WHERE v IS NOT NULL GROUP BY v, pos),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY v ORDER BY pos, first_row) AS rn FROM f)
      WHERE rn = 1)
SELECT v AS {value}, CAST(row_number() OVER (ORDER BY pos, first_row) AS BIGINT) AS {key} FROM e"""


DIM_COUNTRIES_SQL = _stacked_sql(("customer_country", "seller_country", "store_country", "supplier_country"),
                                 "country", "country_id")
DIM_CITIES_SQL = _stacked_sql(("store_city", "supplier_city"), "city", "city_id")
DIM_PET_TYPES_SQL = _lookup_sql("customer_pet_type", "type", "pet_type_id")
DIM_PET_BREEDS_SQL = _lookup_sql("customer_pet_breed", "breed", "pet_breed_id")
DIM_PET_CATEGORIES_SQL = _lookup_sql("pet_category", "category", "pet_category_id")
DIM_PRODUCT_NAMES_SQL = _lookup_sql("product_name", "name", "product_name_id")
DIM_PRODUCT_CATEGORIES_SQL = _lookup_sql("product_category", "category", "product_category_id")
DIM_PRODUCT_SIZES_SQL = _lookup_sql("product_size", "size", "product_size_id")
DIM_PRODUCT_COLORS_SQL = _lookup_sql("product_color", "color", "product_color_id")
DIM_PRODUCT_BRANDS_SQL = _lookup_sql("product_brand", "brand", "product_brand_id")
DIM_PRODUCT_MATERIALS_SQL = _lookup_sql("product_material", "material", "product_material_id")

_COUNTRIES = DIM_COUNTRIES_SQL.replace(f"WITH {GLOBAL_ROWS},", "WITH", 1)
_CITIES = DIM_CITIES_SQL.replace(f"WITH {GLOBAL_ROWS},", "WITH", 1)

DIM_STORES_SQL = f"""WITH {GLOBAL_ROWS},
countries AS ({_COUNTRIES}),
cities AS ({_CITIES}),
st AS (SELECT {_STORE}, min(id) AS first_row FROM rows GROUP BY {_STORE})
SELECT store_name AS name, store_location AS location, store_state AS state, store_phone AS phone,
       store_email AS email, co.country_id, ci.city_id,
       CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS store_id
FROM st LEFT JOIN countries co ON st.store_country = co.country LEFT JOIN cities ci ON st.store_city = ci.city"""

SALES_FACT_WITH_STORE_AND_SUPPLIER_SQL = f"""WITH {GLOBAL_ROWS},
f AS (SELECT *, min(id) OVER (PARTITION BY {_STORE}) AS first_of_store,
             min(id) OVER (PARTITION BY supplier_name, supplier_contact, supplier_email, supplier_phone,
                                        supplier_address, supplier_city, supplier_country) AS first_of_supplier
      FROM rows)
SELECT id, sale_date, sale_customer_id, sale_seller_id, sale_product_id,
       dense_rank() OVER (ORDER BY first_of_store) AS store_id,
       dense_rank() OVER (ORDER BY first_of_supplier) AS supplier_id, sale_quantity, sale_total_price
FROM f"""

DIM_SELLERS_SQL = f"""WITH {GLOBAL_ROWS},
countries AS ({_COUNTRIES}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_seller_id ORDER BY id) AS rn
                     FROM rows WHERE sale_seller_id IS NOT NULL) WHERE rn = 1)
SELECT seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email,
       seller_postal_code AS postal_code, sale_seller_id AS id, co.country_id
FROM f LEFT JOIN countries co ON f.seller_country = co.country"""

DIM_SUPPLIERS_SQL = f"""WITH {GLOBAL_ROWS},
countries AS ({_COUNTRIES}),
cities AS ({_CITIES})
SELECT supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone,
       supplier_address AS address, co.country_id, ci.city_id,
       CAST(row_number() OVER (ORDER BY rows.id) AS BIGINT) AS id
FROM rows LEFT JOIN countries co ON rows.supplier_country = co.country
          LEFT JOIN cities ci ON rows.supplier_city = ci.city"""


def _lookup_cte(name: str, source: str, value: str, key: str) -> str:
    return (f"{name} AS (SELECT {source} AS {value}, CAST(row_number() OVER (ORDER BY min(id)) AS BIGINT) AS {key} "
            f"FROM rows GROUP BY {source})")


DIM_CUSTOMERS_SQL = f"""WITH {GLOBAL_ROWS},
countries AS ({_COUNTRIES}),
{_lookup_cte("pt", "customer_pet_type", "type", "pet_type_id")},
{_lookup_cte("pb", "customer_pet_breed", "breed", "pet_breed_id")},
{_lookup_cte("pc", "pet_category", "category", "pet_category_id")},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY id) AS rn
                     FROM rows WHERE sale_customer_id IS NOT NULL) WHERE rn = 1)
SELECT customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
       customer_email AS email, customer_postal_code AS postal_code, customer_pet_name AS pet_name,
       sale_customer_id AS id, pt.pet_type_id, pb.pet_breed_id, pc.pet_category_id, co.country_id
FROM f LEFT JOIN pt ON f.customer_pet_type IS NOT DISTINCT FROM pt.type
       LEFT JOIN pb ON f.customer_pet_breed IS NOT DISTINCT FROM pb.breed
       LEFT JOIN pc ON f.pet_category IS NOT DISTINCT FROM pc.category
       LEFT JOIN countries co ON f.customer_country = co.country"""

DIM_PRODUCTS_SQL = f"""WITH {GLOBAL_ROWS},
{_lookup_cte("pn", "product_name", "name", "product_name_id")},
{_lookup_cte("pca", "product_category", "category", "product_category_id")},
{_lookup_cte("ps", "product_size", "size", "product_size_id")},
{_lookup_cte("pco", "product_color", "color", "product_color_id")},
{_lookup_cte("pb", "product_brand", "brand", "product_brand_id")},
{_lookup_cte("pm", "product_material", "material", "product_material_id")},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY id) AS rn
                     FROM rows WHERE sale_product_id IS NOT NULL) WHERE rn = 1)
SELECT product_price AS price, product_quantity AS quantity, sale_product_id AS product_id,
       product_weight AS weight, product_description AS description, product_rating AS rating,
       product_reviews AS reviews, product_release_date AS release_date,
       product_expiry_date AS expiry_date, pn.product_name_id, pca.product_category_id,
       ps.product_size_id, pco.product_color_id, pb.product_brand_id, pm.product_material_id,
       sale_product_id AS id
FROM f LEFT JOIN pn ON f.product_name IS NOT DISTINCT FROM pn.name
       LEFT JOIN pca ON f.product_category IS NOT DISTINCT FROM pca.category
       LEFT JOIN ps ON f.product_size IS NOT DISTINCT FROM ps.size
       LEFT JOIN pco ON f.product_color IS NOT DISTINCT FROM pco.color
       LEFT JOIN pb ON f.product_brand IS NOT DISTINCT FROM pb.brand
       LEFT JOIN pm ON f.product_material IS NOT DISTINCT FROM pm.material"""
