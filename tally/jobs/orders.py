"""Grocery-delivery order jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.functions.text import exact_value
from tally.jobs._common import tables
from tally.plans import baskets
from tally.plans import orders as plan
from tally.session import output_dir
from tally.sources import EXACT_CSV, SCHEMAS, write_table


def _orders(spark, tables_dir) -> DataFrame:
    (orders,) = tables(spark, tables_dir, "delivery_orders")
    return orders


def unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.unique_customers(_orders(spark, tables_dir))


def average_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.average_check(_orders(spark, tables_dir))


def active_customers(spark: SparkSession, tables_dir: str, more_than: int = 2) -> DataFrame:
    return plan.active_customers(_orders(spark, tables_dir), more_than)


def active_customer_share(spark: SparkSession, tables_dir: str, more_than: int = 2) -> DataFrame:
    return plan.active_customer_share(_orders(spark, tables_dir), more_than)


def order_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.order_state_counts(_orders(spark, tables_dir))


def delivery_rate(spark: SparkSession, tables_dir: str, delivered_state: str = plan.DELIVERED) -> DataFrame:
    return plan.delivery_rate(_orders(spark, tables_dir), delivered_state)


def median_delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.median_delivery_time(_orders(spark, tables_dir))


def median_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.median_processing_time(_orders(spark, tables_dir))


def approx_median_delivery_time(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    return plan.approx_median_delivery_time(_orders(spark, tables_dir), accuracy)


def average_delivery_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.average_delivery_cost(_orders(spark, tables_dir))


def paid_delivery_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.paid_delivery_share(_orders(spark, tables_dir))


def retailer_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.retailer_popularity(_orders(spark, tables_dir))


def city_retailer_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.city_retailer_popularity(_orders(spark, tables_dir))


def cancelled_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = tables(spark, tables_dir, "cancellations")
    return plan.line_event_counts(lines, "cancellations")


def replaced_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = tables(spark, tables_dir, "replacements")
    return plan.line_event_counts(lines, "replacements")


def order_bivariate_grid(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    return plan.order_bivariate_grid(_orders(spark, tables_dir), bins)


def order_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.order_correlations(_orders(spark, tables_dir))


def platform_kpis(spark: SparkSession, tables_dir: str, abandoned_state: str = plan.ABANDONED) -> DataFrame:
    return plan.platform_kpis(_orders(spark, tables_dir), abandoned_state)


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.purchase_frequency(_orders(spark, tables_dir))


def satisfaction_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.satisfaction_score(_orders(spark, tables_dir))


def popular_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    (items,) = tables(spark, tables_dir, "order_items")
    return plan.popular_items(items, k)


def monthly_order_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.monthly_order_kpis(_orders(spark, tables_dir))


KPI_COLUMNS = ["id", "user_id", "item_total", "state", "created_at", "starts_at", "shipped_at", "total_cost"]


def delivery_kpi_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headline KPI row of the order export, written to a table and read back.

    The export is deduplicated once into a staged table of the KPI columns;
    the several passes of the KPIs (aggregates, two exact medians) then scan
    that compact table instead of deduplicating the raw export again.
    """
    root = output_dir(spark, "delivery_kpis", out_dir)
    staged = write_table(plan.distinct_orders(_orders(spark, tables_dir).select(*KPI_COLUMNS)), f"{root}/orders")
    row = plan.kpi_summary(spark.read.parquet(staged), unique_ids=True)
    return spark.read.parquet(write_table(row, f"{root}/kpis"))


def ingest_delivery_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the order export once per id; orders whose times run backwards go to a quarantine table.

    Writes one table, in which the folder ``valid=true`` holds the valid orders and
    ``valid=false`` the others, and returns it.
    """
    path = output_dir(spark, "delivery_orders", out_dir)
    flagged = plan.flag_time_order(_orders(spark, tables_dir))
    flagged.write.mode("errorifexists").partitionBy("valid").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path).select(*flagged.columns)


# What the CSV reader is to take for null in place of the empty text: no character of any script.
NOTHING = "\uffff"


def load_order_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Load an order export from CSV text with a header into a typed table, and return the table.

    Columns are found by the names in the header, in any order, which every file must share. Types are
    declared. Timestamps are ISO text with their offset. A value that doesn't fit its column, such as a
    third decimal of an amount, makes the load fail. Unquoted nothing is null and quoted nothing is
    empty text; white space, quotes, backslashes and line breaks stay as they are.
    """
    schema = SCHEMAS["delivery_orders"]
    header = spark.read.options(**EXACT_CSV).csv(csv_path).columns
    if sorted(header) != sorted(schema.names):
        raise ValueError(f"the export's columns are {', '.join(header)}; expected {', '.join(schema.names)}")
    text = StructType([StructField(name, StringType()) for name in header])
    options = {"mode": "FAILFAST", "nullValue": NOTHING, "enforceSchema": False}
    rows = spark.read.schema(text).options(**EXACT_CSV).options(**options).csv(csv_path)
    typed = rows.select(*[exact_value(field.name, field.dataType).alias(field.name) for field in schema])
    return spark.read.schema(typed.schema).parquet(write_table(typed, output_dir(spark, "loaded_orders", out_dir)))


def basket_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every product, the products to offer with it."""
    (order_items,) = tables(spark, tables_dir, "order_items")
    return baskets.basket_suggestions(order_items, k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ONE_PER_ID = "o AS (SELECT DISTINCT * FROM delivery_orders)"


def _median_sql(end: str) -> str:
    return f"""WITH {_ONE_PER_ID},
d AS (SELECT (epoch_us({end}) - epoch_us(created_at)) / 1e6 AS s FROM o WHERE {end} IS NOT NULL AND created_at IS NOT NULL)
SELECT count(*) AS orders_timed, median(s) AS median_seconds FROM d"""


UNIQUE_CUSTOMERS_SQL = "SELECT count(DISTINCT user_id) AS customers FROM delivery_orders"
AVERAGE_CHECK_SQL = f"""WITH {_ONE_PER_ID}
SELECT count(*) AS orders, CAST(avg(item_total) AS DOUBLE) AS mean_item_total,
       CAST(trunc(avg(item_total)) AS BIGINT) AS average_check FROM o"""
ACTIVE_CUSTOMERS_SQL = """SELECT user_id, count(DISTINCT id) AS orders FROM delivery_orders
GROUP BY user_id HAVING count(DISTINCT id) > 2"""
ACTIVE_CUSTOMER_SHARE_SQL = """WITH c AS (SELECT user_id, count(DISTINCT id) AS n FROM delivery_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT count(*) AS customers, CAST(count(*) FILTER (WHERE n > 2) AS BIGINT) AS active,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(100 * count(*) FILTER (WHERE n > 2) // count(*) AS BIGINT) END AS share_pct
FROM c"""
ORDER_STATE_COUNTS_SQL = """SELECT state, count(DISTINCT id) AS orders FROM delivery_orders WHERE state IS NOT NULL GROUP BY state"""
DELIVERY_RATE_SQL = """SELECT count(DISTINCT id) FILTER (WHERE state = 'delivered') AS delivered, count(DISTINCT id) AS orders,
       CASE WHEN count(DISTINCT id) = 0 THEN NULL
            ELSE CAST(100 * count(DISTINCT id) FILTER (WHERE state = 'delivered') // count(DISTINCT id) AS BIGINT) END AS rate_pct
FROM delivery_orders WHERE id IS NOT NULL"""
MEDIAN_DELIVERY_TIME_SQL = _median_sql("shipped_at")
MEDIAN_PROCESSING_TIME_SQL = _median_sql("starts_at")
AVERAGE_DELIVERY_COST_SQL = f"""WITH {_ONE_PER_ID}
SELECT count(*) AS priced_orders, CAST(avg(total_cost) AS DOUBLE) AS mean_cost,
       CAST(trunc(avg(total_cost)) AS BIGINT) AS average_cost FROM o WHERE total_cost IS NOT NULL"""
PAID_DELIVERY_SHARE_SQL = """SELECT count(DISTINCT id) FILTER (WHERE total_cost IS NOT NULL AND total_cost <> 0) AS paid,
       count(DISTINCT id) AS orders,
       CASE WHEN count(DISTINCT id) = 0 THEN NULL
            ELSE CAST(100 * count(DISTINCT id) FILTER (WHERE total_cost IS NOT NULL AND total_cost <> 0) // count(DISTINCT id) AS BIGINT)
       END AS share_pct
FROM delivery_orders"""
RETAILER_POPULARITY_SQL = """SELECT retailer_id, count(DISTINCT id) AS orders FROM delivery_orders
WHERE retailer_id IS NOT NULL GROUP BY retailer_id"""
CITY_RETAILER_POPULARITY_SQL = """SELECT city, retailer_id, count(DISTINCT id) AS orders FROM delivery_orders
WHERE city IS NOT NULL AND retailer_id IS NOT NULL GROUP BY city, retailer_id"""
CANCELLED_ITEMS_SQL = "SELECT item_id, count(*) AS cancellations FROM cancellations WHERE item_id IS NOT NULL GROUP BY item_id"
REPLACED_ITEMS_SQL = "SELECT item_id, count(*) AS replacements FROM replacements WHERE item_id IS NOT NULL GROUP BY item_id"


def _grid_sql(name: str, x: str, y: str) -> str:
    return f"""SELECT '{name}' AS pair,
       CASE WHEN x1 = x0 THEN 1 ELSE least(CAST(floor((x - x0) / ((x1 - x0) / 10.0)) AS INTEGER) + 1, 10) END AS x_bin,
       CASE WHEN y1 = y0 THEN 1 ELSE least(CAST(floor((y - y0) / ((y1 - y0) / 10.0)) AS INTEGER) + 1, 10) END AS y_bin,
       count(*) AS orders
FROM (SELECT CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM o WHERE {x} IS NOT NULL AND {y} IS NOT NULL) p,
     (SELECT min(CAST({x} AS DOUBLE)) AS x0, max(CAST({x} AS DOUBLE)) AS x1, min(CAST({y} AS DOUBLE)) AS y0,
             max(CAST({y} AS DOUBLE)) AS y1 FROM o WHERE {x} IS NOT NULL AND {y} IS NOT NULL) s
GROUP BY ALL"""


ORDER_BIVARIATE_GRID_SQL = f"""WITH {_ONE_PER_ID}
{_grid_sql('value_quantity', 'item_total', 'total_quantity')}
UNION ALL
{_grid_sql('weight_fee', 'total_weight', 'total_cost')}"""


def _corr_sql(x: str, y: str, name: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xs, ys = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    return (
        f"(SELECT CASE WHEN count(*) >= 2 AND var_pop({xs}) > 0 AND var_pop({ys}) > 0 THEN corr({xs}, {ys}) END "
        f"FROM o WHERE {both}) AS {name}"
    )


ORDER_CORRELATIONS_SQL = f"""WITH {_ONE_PER_ID}
SELECT {_corr_sql('item_total', 'total_quantity', 'corr_value_quantity')},
       {_corr_sql('total_weight', 'total_cost', 'corr_weight_fee')}"""
PLATFORM_KPIS_SQL = """SELECT platform, count(DISTINCT user_id) AS customers, count(DISTINCT id) AS orders,
       count(DISTINCT id) FILTER (WHERE state = 'abandoned') AS abandoned,
       CAST(count(DISTINCT id) FILTER (WHERE state = 'abandoned') AS DOUBLE) / count(DISTINCT id) AS abandon_rate
FROM delivery_orders WHERE platform IS NOT NULL GROUP BY platform"""
PURCHASE_FREQUENCY_SQL = """SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
       count(DISTINCT id) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(count(DISTINCT id) AS DOUBLE) / count(DISTINCT user_id) AS orders_per_buyer
FROM delivery_orders WHERE state = 'delivered' GROUP BY 1"""
SATISFACTION_SCORE_SQL = f"""WITH {_ONE_PER_ID}
SELECT count(*) AS rated_orders, avg(rating) AS mean_rating FROM o WHERE rating IS NOT NULL"""
POPULAR_ITEMS_SQL = """SELECT CAST(row_number() OVER (ORDER BY orders DESC, item_id) AS INTEGER) AS rank, item_id, orders
FROM (SELECT item_id, count(DISTINCT order_id) AS orders FROM order_items GROUP BY item_id)
ORDER BY orders DESC, item_id LIMIT 20"""
MONTHLY_ORDER_KPIS_SQL = f"""WITH {_ONE_PER_ID}
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE state = 'delivered') AS delivered,
       CAST(count(*) FILTER (WHERE state = 'delivered') AS DOUBLE) / count(*) AS delivery_rate,
       count(DISTINCT user_id) AS customers, CAST(avg(item_total) AS DOUBLE) AS mean_item_total
FROM o GROUP BY 1"""
DELIVERY_KPI_SUMMARY_SQL = f"""WITH {_ONE_PER_ID},
c AS (SELECT user_id, count(DISTINCT id) AS n FROM delivery_orders WHERE user_id IS NOT NULL GROUP BY user_id),
m AS (SELECT count(*) AS orders, avg(item_total) AS chk, count(*) FILTER (WHERE state = 'delivered') AS delivered,
             avg(total_cost) AS cost, count(*) FILTER (WHERE total_cost IS NOT NULL AND total_cost <> 0) AS paid,
             median((epoch_us(shipped_at) - epoch_us(created_at)) / 1e6) FILTER (WHERE shipped_at IS NOT NULL) AS md,
             median((epoch_us(starts_at) - epoch_us(created_at)) / 1e6) FILTER (WHERE starts_at IS NOT NULL) AS mp
      FROM o),
a AS (SELECT count(*) AS customers, count(*) FILTER (WHERE n > 2) AS active FROM c)
SELECT customers, CAST(trunc(chk) AS BIGINT) AS average_check,
       CASE WHEN customers = 0 THEN NULL ELSE CAST(100 * active // customers AS BIGINT) END AS active_share_pct,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(100 * delivered // orders AS BIGINT) END AS delivery_rate_pct,
       md AS median_delivery_seconds, mp AS median_processing_seconds,
       CAST(trunc(cost) AS BIGINT) AS average_cost,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(100 * paid // orders AS BIGINT) END AS paid_share_pct
FROM m, a"""
INGEST_DELIVERY_ORDERS_SQL = f"""WITH {_ONE_PER_ID}
SELECT id, user_id, item_total, state, timezone('UTC', created_at) AS created_at, timezone('UTC', starts_at) AS starts_at,
       timezone('UTC', shipped_at) AS shipped_at, total_cost, retailer_id, city, total_quantity, total_weight, platform, rating,
       NOT coalesce((starts_at IS NOT NULL AND starts_at < created_at) OR (shipped_at IS NOT NULL AND shipped_at < created_at), false)
         AS valid
FROM o"""

BASKET_SUGGESTIONS_SQL = """WITH l AS (SELECT DISTINCT order_id, item_id FROM order_items),
n AS (SELECT item_id, count(*) AS orders FROM l GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS suggested_id, count(*) AS together
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY ALL),
o AS (SELECT p.*, CAST(together AS DOUBLE) / (x.orders + y.orders - together) AS overlap
      FROM p JOIN n x ON x.item_id = p.item_id JOIN n y ON y.item_id = suggested_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY overlap DESC, together DESC, suggested_id) AS INTEGER) AS rank,
       suggested_id, together, overlap
FROM o QUALIFY rank <= 5"""

REFERENCE_SQL = {
    "basket_suggestions": BASKET_SUGGESTIONS_SQL,
    "unique_customers": UNIQUE_CUSTOMERS_SQL,
    "average_check": AVERAGE_CHECK_SQL,
    "active_customers": ACTIVE_CUSTOMERS_SQL,
    "active_customer_share": ACTIVE_CUSTOMER_SHARE_SQL,
    "order_state_counts": ORDER_STATE_COUNTS_SQL,
    "delivery_rate": DELIVERY_RATE_SQL,
    "median_delivery_time": MEDIAN_DELIVERY_TIME_SQL,
    "median_processing_time": MEDIAN_PROCESSING_TIME_SQL,
    "average_delivery_cost": AVERAGE_DELIVERY_COST_SQL,
    "paid_delivery_share": PAID_DELIVERY_SHARE_SQL,
    "retailer_popularity": RETAILER_POPULARITY_SQL,
    "city_retailer_popularity": CITY_RETAILER_POPULARITY_SQL,
    "cancelled_items": CANCELLED_ITEMS_SQL,
    "replaced_items": REPLACED_ITEMS_SQL,
    "order_bivariate_grid": ORDER_BIVARIATE_GRID_SQL,
    "order_correlations": ORDER_CORRELATIONS_SQL,
    "platform_kpis": PLATFORM_KPIS_SQL,
    "purchase_frequency": PURCHASE_FREQUENCY_SQL,
    "satisfaction_score": SATISFACTION_SCORE_SQL,
    "popular_items": POPULAR_ITEMS_SQL,
    "monthly_order_kpis": MONTHLY_ORDER_KPIS_SQL,
    "delivery_kpi_summary": DELIVERY_KPI_SUMMARY_SQL,
    "ingest_delivery_orders": INGEST_DELIVERY_ORDERS_SQL,
}
