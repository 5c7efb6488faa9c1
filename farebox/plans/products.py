"""Product catalogue pages: flatten to one record per product, average price per brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import rank_rows
from farebox.plans.common import run_dir, table
from farebox.sinks.files import write_json
from farebox.sources.payloads import explode_records, text_or_default, unreadable

MISSING_BRAND = "N/A"
RECORD_SCHEMA = "fetch_id bigint, position int, brand string, price double"


def product_records(feed: DataFrame) -> DataFrame:
    """One row per product element of every page, keeping only brand and price.

    A missing brand key reads 'N/A'; a JSON null brand stays NULL; brand text is
    kept exactly. The price is read as a double, NULL when null or absent.
    """
    items = explode_records(feed, "body", "products", ["fetch_id"])
    return items.select(
        "fetch_id", "position",
        text_or_default(F.col("record"), "brand", MISSING_BRAND).alias("brand"),
        F.col("record").getItem("price").try_cast("double").alias("price"),
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product records as JSON, quarantine unreadable pages, read the records back."""
    feed = table(spark, data_dir, "product_feed")
    work = run_dir(spark, "flatten_products")
    unreadable(feed, "body", "products").write.mode("overwrite").parquet(f"{work}/quarantine")
    write_json(product_records(feed), f"{work}/products")
    return spark.read.schema(RECORD_SCHEMA).json(f"{work}/products")


def brand_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per brand over all pages, rounded half away from zero to cents.

    The mean is taken over exact decimals, so rounding a half cent never depends on
    binary floating point. Ranked by price descending, NULL last, then brand.
    """
    records = product_records(table(spark, data_dir, "product_feed"))
    exact = F.col("price").cast("decimal(38,9)")
    per_brand = records.groupBy("brand").agg(
        F.round(F.avg(exact), 2).cast("double").alias("avg_price"))
    return rank_rows(per_brand, [F.col("avg_price").desc_nulls_last(),
                                 F.col("brand").asc_nulls_last()],
                     f"{run_dir(spark, 'brand_average_price')}/brands")


_ELEMENTS_SQL = """
WITH pages AS (SELECT fetch_id, body FROM product_feed WHERE json_valid(body)),
arr AS (
  SELECT fetch_id, json_extract(body, '$.products') AS products FROM pages
  WHERE json_type(json_extract(body, '$.products')) = 'ARRAY'),
e AS (
  SELECT fetch_id, CAST(pos AS INTEGER) AS position,
         json_extract(products, '$[' || pos || ']') AS rec
  FROM arr, range(CAST(json_array_length(products) AS BIGINT)) t(pos)),
r AS (
  SELECT fetch_id, position,
         CASE WHEN json_extract(rec, '$.brand') IS NULL THEN 'N/A'
              WHEN json_type(json_extract(rec, '$.brand')) = 'NULL' THEN NULL
              ELSE json_extract_string(rec, '$.brand') END AS brand,
         json_extract_string(rec, '$.price') AS price_text
  FROM e)
"""

FLATTEN_PRODUCTS_SQL = _ELEMENTS_SQL + """
SELECT fetch_id, position, brand, TRY_CAST(price_text AS DOUBLE) AS price FROM r
"""

BRAND_AVERAGE_PRICE_SQL = _ELEMENTS_SQL + """,
s AS (
  SELECT brand,
         SUM(CAST(TRY_CAST(price_text AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)) AS nanos,
         COUNT(TRY_CAST(price_text AS DOUBLE)) AS n
  FROM r GROUP BY brand),
a AS (
  SELECT brand,
         CASE WHEN n > 0 THEN
           CAST(sign(nanos) * ((abs(nanos) * 2 + n * 10000000) // (2 * n * 10000000)) AS DOUBLE)
           / 100.0 END AS avg_price
  FROM s)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_price DESC NULLS LAST, brand NULLS LAST) AS INTEGER)
         AS position, brand, avg_price
FROM a
"""
