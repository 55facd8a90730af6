"""Declared schemas of the input tables and of the daily slices table.

Reading with a declared schema keeps types stable across files and lets a
reader fail fast on a malformed export instead of inferring something new.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FEED_ACTIONS = _schema(
    ("user_id", LongType()),
    ("post_id", LongType()),
    ("action", StringType()),
    ("time", TimestampType()),
    ("exp_group", IntegerType()),
    ("age", IntegerType()),
    ("gender", IntegerType()),
    ("os", StringType()),
)

MESSAGE_ACTIONS = _schema(
    ("user_id", LongType()),
    ("receiver_id", LongType()),
    ("time", TimestampType()),
)

DELIVERY_ORDERS = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("item_total", MONEY),
    ("state", StringType()),
    ("created_at", TimestampType()),
    ("starts_at", TimestampType()),
    ("shipped_at", TimestampType()),
    ("total_cost", MONEY),
    ("retailer_id", LongType()),
    ("city", StringType()),
    ("total_quantity", LongType()),
    ("total_weight", DoubleType()),
    ("platform", StringType()),
    ("rating", IntegerType()),
)

ORDER_ITEMS = _schema(
    ("order_id", LongType()),
    ("item_id", LongType()),
    ("quantity", LongType()),
)

ORDER_LINE_EVENTS = _schema(
    ("item_id", LongType()),
    ("order_id", LongType()),
)

PLAYER_EVENTS = _schema(
    ("player_id", LongType()),
    ("event_timestamp", LongType()),
    ("event_name", StringType()),
)

PAYMENTS = _schema(
    ("event_timestamp", LongType()),
    ("inapp_size", MONEY),
    ("player_id", LongType()),
)

DAILY_SLICES = _schema(
    ("day", DateType()),
    ("slice", StringType()),
    ("metric_values", StringType()),
    ("likes", LongType()),
    ("views", LongType()),
    ("messages_received", LongType()),
    ("messages_sent", LongType()),
    ("users_received", LongType()),
    ("users_sent", LongType()),
)

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "delivery_orders": DELIVERY_ORDERS,
    "order_items": ORDER_ITEMS,
    "cancellations": ORDER_LINE_EVENTS,
    "replacements": ORDER_LINE_EVENTS,
    "player_events": PLAYER_EVENTS,
    "payments": PAYMENTS,
}
