"""Product list: star select with exclude and rename, and an insert into a
declared table with length limits and whole-number prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.operators.reshape import select_star
from stagecraft.session import new_work_path
from stagecraft.sources.tables import save_table

# Declared text limits of the product table, in characters.
TEXT_LIMITS = {"icecream_flavour": 15, "icecream_manufacturer": 50, "icecream_brand": 50,
               "icecreambrandowner": 50, "milktype": 15, "region_of_origin": 50}
PRICE_COLUMNS = ["recomendad_price", "wholesale_price"]


def star_select(products: DataFrame) -> DataFrame:
    return select_star(products, exclude=["milktype"], rename={"icecreambrandowner": "ice_cream_brand_owner"})


def coerced_insert(spark: SparkSession, products: DataFrame, out_path: str | None = None) -> DataFrame:
    """Insert into the declared table: prices rounded half away from zero to
    whole numbers; rows with an over-long text are rejected and reported with
    the offending columns."""
    too_long = F.array_compact(F.array(*[
        F.when(F.char_length(c) > F.lit(n), F.lit(c)) for c, n in TEXT_LIMITS.items()]))
    checked = products.withColumn("_too_long", too_long).select(
        *[F.round(F.col(c), 0).cast("decimal(38,0)").alias(c) if c in PRICE_COLUMNS else F.col(c)
          for c in products.columns], "_too_long")
    base = out_path or new_work_path(spark, "icecream")
    (checked.where(F.size("_too_long") > 0)
     .select("icecream_id", F.array_join("_too_long", ",").alias("columns_too_long"))
     .write.mode("errorifexists").parquet(f"{base}/rejected"))
    return save_table(checked.where(F.size("_too_long") == 0).drop("_too_long"), f"{base}/products")


# Result SQL (DuckDB dialect).
STAR_SELECT_SQL = ("SELECT * EXCLUDE (milktype) RENAME (icecreambrandowner AS ice_cream_brand_owner) "
                   "FROM icecream_products")
COERCED_INSERT_SQL = (
    "SELECT icecream_id, icecream_flavour, icecream_manufacturer, icecream_brand, icecreambrandowner, "
    "milktype, region_of_origin, CAST(round(recomendad_price) AS DECIMAL(38,0)) AS recomendad_price, "
    "CAST(round(wholesale_price) AS DECIMAL(38,0)) AS wholesale_price FROM icecream_products WHERE "
    + " AND ".join(f"coalesce(length({c}), 0) <= {n}" for c, n in TEXT_LIMITS.items()))
