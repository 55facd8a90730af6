"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.numeric import ratio


def bought_together(order_items: DataFrame) -> DataFrame:
    """Orders that hold both of two products, once per pair: low_id, high_id, together.

    Lines meet within their own order only, and orders of a pair are counted in the tasks that find
    them, so a product in every order doesn't gather its orders in one task. Lines without
    an order or a product are left out.
    """
    lines = order_items.select("order_id", "item_id").distinct()
    low = lines.withColumnRenamed("item_id", "low_id")
    high = lines.withColumnRenamed("item_id", "high_id")
    pairs = low.join(high, "order_id").where(F.col("low_id") < F.col("high_id"))
    return pairs.groupBy("low_id", "high_id").agg(F.count(F.lit(1)).alias("together"))


def basket_suggestions(order_items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that overlap most with each product: orders with both / orders with either.

    Ties go to more orders in common, then to the lower id. Products never bought with another have no rows.
    """
    sizes = order_items.groupBy("item_id").agg(F.count_distinct("order_id").alias("orders"))
    low, high = (sizes.select(F.col("item_id").alias(f"{side}_id"), F.col("orders").alias(f"{side}_orders")) for side in ("low", "high"))
    pairs = bought_together(order_items).join(low, "low_id").join(high, "high_id")
    pairs = pairs.withColumn("overlap", ratio("together", F.col("low_orders") + F.col("high_orders") - F.col("together")))
    ways = [F.struct(F.col(a).alias("item_id"), F.col(b).alias("suggested_id")) for a, b in (("low_id", "high_id"), ("high_id", "low_id"))]
    both_ways = pairs.select(F.explode(F.array(*ways)).alias("way"), "together", "overlap").select("way.*", "together", "overlap")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("overlap"), F.desc("together"), "suggested_id")
    # Each task keeps its own best k of a product before products are brought together.
    ranked = both_ways.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "suggested_id", "together", "overlap")
