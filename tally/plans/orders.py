"""Grocery-delivery order KPIs.

The order export repeats some orders as identical rows. Counts use distinct
ids directly; means and medians first keep one row per id (one hash shuffle
on the id, a key without skew), and only the columns a KPI reads survive
column pruning into that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.numeric import floor_div, ratio, truncated_percent
from tally.functions.timefuncs import seconds_between
from tally.operators.ranking import exact_median
from tally.operators.relational import equal_width_bin, one_per_key, top_k, value_counts, with_row

DELIVERED = "delivered"
ABANDONED = "abandoned"


def exact_mean(col: str) -> F.Column:
    """Mean of a decimal column as a double: the exact decimal sum divided once by the count."""
    return ratio(F.sum(col), F.count(col))


def truncated_mean(col: str) -> F.Column:
    """Mean of a money column truncated toward zero, exactly, from the sum in cents."""
    cents = F.sum(F.col(col) * 100).cast("decimal(38,0)")
    n = F.count(col).cast("decimal(38,0)")
    return F.signum(cents).cast("long") * floor_div(F.abs(cents), n * 100)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id."""
    return one_per_key(orders, "id")


def unique_customers(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("user_id").alias("customers"))


def average_check(orders: DataFrame) -> DataFrame:
    """Mean basket value over distinct orders (all states, zeros included) and its truncation."""
    return distinct_orders(orders).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean("item_total").alias("mean_item_total"),
        truncated_mean("item_total").alias("average_check"),
    )


def orders_per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(F.count_distinct("id").alias("orders"))


def active_customers(orders: DataFrame, more_than: int = 2) -> DataFrame:
    """Customers with more than ``more_than`` distinct orders, and their order counts."""
    return orders_per_customer(orders).where(F.col("orders") > more_than)


def active_customer_share(orders: DataFrame, more_than: int = 2) -> DataFrame:
    """customers, active (more than ``more_than`` orders) and the truncated percentage."""
    return (
        orders_per_customer(orders)
        .agg(
            F.count("user_id").alias("customers"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("orders") > more_than)).alias("active"),
        )
        .withColumn("share_pct", truncated_percent("active", "customers"))
    )


def order_state_counts(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("state").isNotNull()).groupBy("state").agg(F.count_distinct("id").alias("orders"))


def delivery_rate(orders: DataFrame, delivered_state: str = DELIVERED) -> DataFrame:
    rows = orders.where(F.col("id").isNotNull())
    return (
        rows.agg(
            F.count_distinct(F.when(F.col("state") == delivered_state, F.col("id"))).alias("delivered"),
            F.count_distinct("id").alias("orders"),
        )
        .withColumn("rate_pct", truncated_percent("delivered", "orders"))
    )


def _durations(orders: DataFrame, start: str, end: str, unique_ids: bool = False) -> DataFrame:
    rows = orders.select("id", start, end)
    rows = rows if unique_ids else distinct_orders(rows)
    return rows.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        seconds_between(start, end).alias("seconds")
    )


def median_duration(orders: DataFrame, start: str, end: str, unique_ids: bool = False) -> DataFrame:
    """orders_timed and the exact interpolated median of end - start (negatives kept).

    ``unique_ids`` says the input already has one row per id (a staged table).
    """
    return exact_median(_durations(orders, start, end, unique_ids), "seconds").select(
        F.col("n").alias("orders_timed"), F.col("median").alias("median_seconds")
    )


def median_delivery_time(orders: DataFrame) -> DataFrame:
    return median_duration(orders, "created_at", "shipped_at")


def median_processing_time(orders: DataFrame) -> DataFrame:
    return median_duration(orders, "created_at", "starts_at")


def approx_median_delivery_time(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median delivery time from a quantile sketch: rank error at most 1/accuracy of the orders."""
    return _durations(orders, "created_at", "shipped_at").agg(
        F.count(F.lit(1)).alias("orders_timed"),
        F.percentile_approx("seconds", 0.5, accuracy).cast("double").alias("approx_median_seconds"),
    )


def average_delivery_cost(orders: DataFrame) -> DataFrame:
    """Mean non-null fee, free deliveries included, and its truncation."""
    priced = distinct_orders(orders.select("id", "total_cost")).where(F.col("total_cost").isNotNull())
    return priced.agg(
        F.count(F.lit(1)).alias("priced_orders"),
        exact_mean("total_cost").alias("mean_cost"),
        truncated_mean("total_cost").alias("average_cost"),
    )


def paid_delivery_share(orders: DataFrame) -> DataFrame:
    """Orders with a present, non-zero fee as a truncated percentage of all orders."""
    return (
        orders.agg(
            F.count_distinct(F.when(F.col("total_cost").isNotNull() & (F.col("total_cost") != 0), F.col("id"))).alias(
                "paid"
            ),
            F.count_distinct("id").alias("orders"),
        )
        .withColumn("share_pct", truncated_percent("paid", "orders"))
    )


def retailer_popularity(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("retailer_id").isNotNull())
        .groupBy("retailer_id")
        .agg(F.count_distinct("id").alias("orders"))
    )


def city_retailer_popularity(orders: DataFrame) -> DataFrame:
    """Orders per (city, retailer); city compared exactly as written."""
    return (
        orders.where(F.col("city").isNotNull() & F.col("retailer_id").isNotNull())
        .groupBy("city", "retailer_id")
        .agg(F.count_distinct("id").alias("orders"))
    )


def line_event_counts(lines: DataFrame, name: str) -> DataFrame:
    """Rows per item_id of a cancellation or replacement log (each row is one order line)."""
    return value_counts(lines, "item_id", name)


def bivariate_grid(orders: DataFrame, pairs: dict[str, tuple[str, str]], bins: int = 10) -> DataFrame:
    """Orders per (pair, x_bin, y_bin) on equal-width grids spanning each axis's range."""
    base = distinct_orders(orders)
    out = None
    for name, (x, y) in pairs.items():
        pts = base.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
            F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
        )
        span = pts.agg(
            F.min("_x").alias("_x0"), F.max("_x").alias("_x1"), F.min("_y").alias("_y0"), F.max("_y").alias("_y1")
        )
        cells = (
            with_row(pts, span)
            .select(
                F.lit(name).alias("pair"),
                equal_width_bin(F.col("_x"), F.col("_x0"), F.col("_x1"), bins).alias("x_bin"),
                equal_width_bin(F.col("_y"), F.col("_y0"), F.col("_y1"), bins).alias("y_bin"),
            )
            .groupBy("pair", "x_bin", "y_bin")
            .agg(F.count(F.lit(1)).alias("orders"))
        )
        out = cells if out is None else out.unionByName(cells)
    return out


ORDER_PAIRS = {"value_quantity": ("item_total", "total_quantity"), "weight_fee": ("total_weight", "total_cost")}


def order_bivariate_grid(orders: DataFrame, bins: int = 10) -> DataFrame:
    return bivariate_grid(orders, ORDER_PAIRS, bins)


def _pearson(x: str, y: str) -> F.Column:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    ok = (F.count(xs) >= 2) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0)
    return F.when(ok, F.corr(xs, ys))


def order_correlations(orders: DataFrame) -> DataFrame:
    """Pearson correlations of basket value with quantity and of weight with fee."""
    return distinct_orders(orders).agg(
        _pearson("item_total", "total_quantity").alias("corr_value_quantity"),
        _pearson("total_weight", "total_cost").alias("corr_weight_fee"),
    )


def platform_kpis(orders: DataFrame, abandoned_state: str = ABANDONED) -> DataFrame:
    """Customers, orders, abandoned orders and abandon rate per platform."""
    return (
        orders.where(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(
            F.count_distinct("user_id").alias("customers"),
            F.count_distinct("id").alias("orders"),
            F.count_distinct(F.when(F.col("state") == abandoned_state, F.col("id"))).alias("abandoned"),
        )
        .withColumn("abandon_rate", ratio("abandoned", "orders"))
    )


def purchase_frequency(orders: DataFrame, delivered_state: str = DELIVERED) -> DataFrame:
    """Delivered orders per buying customer per calendar month."""
    return (
        orders.where(F.col("state") == delivered_state)
        .groupBy(F.trunc("created_at", "month").alias("month"))
        .agg(F.count_distinct("id").alias("orders"), F.count_distinct("user_id").alias("buyers"))
        .withColumn("orders_per_buyer", ratio("orders", "buyers"))
    )


def satisfaction_score(orders: DataFrame) -> DataFrame:
    rated = distinct_orders(orders.select("id", "rating")).where(F.col("rating").isNotNull())
    return rated.agg(F.count(F.lit(1)).alias("rated_orders"), F.avg("rating").cast("double").alias("mean_rating"))


def popular_items(order_items: DataFrame, k: int = 20) -> DataFrame:
    """The k items on the most distinct orders, ties broken by item_id."""
    per_item = order_items.groupBy("item_id").agg(F.count_distinct("order_id").alias("orders"))
    return top_k(per_item, [F.col("orders").desc(), F.col("item_id").asc()], k).select("rank", "item_id", "orders")


def monthly_order_kpis(orders: DataFrame, delivered_state: str = DELIVERED) -> DataFrame:
    base = distinct_orders(orders.select("id", "user_id", "state", "created_at", "item_total"))
    return (
        base.groupBy(F.trunc("created_at", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("state") == delivered_state).alias("delivered"),
            F.count_distinct("user_id").alias("customers"),
            exact_mean("item_total").alias("mean_item_total"),
        )
        .withColumn("delivery_rate", ratio("delivered", "orders"))
        .select("month", "orders", "delivered", "delivery_rate", "customers", "mean_item_total")
    )


def flag_time_order(orders: DataFrame) -> DataFrame:
    """One row per id with ``valid`` false when starts_at or shipped_at precedes created_at."""
    backwards = (F.col("starts_at").isNotNull() & (F.col("starts_at") < F.col("created_at"))) | (
        F.col("shipped_at").isNotNull() & (F.col("shipped_at") < F.col("created_at"))
    )
    return distinct_orders(orders).withColumn("valid", ~F.coalesce(backwards, F.lit(False)))


def kpi_summary(
    orders: DataFrame, delivered_state: str = DELIVERED, more_than: int = 2, unique_ids: bool = False
) -> DataFrame:
    """One row of headline KPIs over distinct orders.

    Counts, means and shares come from one aggregate over the deduplicated
    orders plus one over orders per customer; the two medians use the
    distributed exact median. ``unique_ids`` says the input already has one
    row per id (for instance a staged, deduplicated table), which saves the
    deduplicating shuffle in each of these passes.
    """
    base = orders if unique_ids else distinct_orders(orders)
    main = base.agg(
        F.count(F.lit(1)).alias("_orders"),
        truncated_mean("item_total").alias("average_check"),
        F.count_if(F.col("state") == delivered_state).alias("_delivered"),
        truncated_mean("total_cost").alias("average_cost"),
        F.count_if(F.col("total_cost").isNotNull() & (F.col("total_cost") != 0)).alias("_paid"),
    )
    per_customer = orders_per_customer(orders).agg(
        F.count("user_id").alias("customers"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("orders") > more_than)).alias("_active"),
    )
    delivery = median_duration(base, "created_at", "shipped_at", True).select(
        F.col("median_seconds").alias("median_delivery_seconds")
    )
    processing = median_duration(base, "created_at", "starts_at", True).select(
        F.col("median_seconds").alias("median_processing_seconds")
    )
    return (
        with_row(with_row(with_row(per_customer, main), delivery), processing)
        .select(
            F.col("customers").cast("long"),
            "average_check",
            truncated_percent("_active", "customers").alias("active_share_pct"),
            truncated_percent("_delivered", "_orders").alias("delivery_rate_pct"),
            "median_delivery_seconds",
            "median_processing_seconds",
            "average_cost",
            truncated_percent("_paid", "_orders").alias("paid_share_pct"),
        )
    )
