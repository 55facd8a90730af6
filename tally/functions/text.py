"""Typed values from text, without changing any."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StringType, TimestampType

from tally.functions.timefuncs import parse_timestamp


def exact_value(name: str, kind: DataType) -> Column:
    """The text column ``name`` as a value of type ``kind``; text that is no such value makes the query fail.

    A plain cast would round an amount with too many decimals, cut a fraction off a whole
    number, or give null where ANSI mode is off.
    """
    text = F.col(name)
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, TimestampType):
        return parse_timestamp(text)
    if isinstance(kind, DecimalType):
        form = rf"^[+-]?\d+(\.\d{{0,{kind.scale}}}0*)?$"
    elif isinstance(kind, DoubleType):
        form = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^NaN$|^[+-]?Infinity$"
    else:
        form = r"^[+-]?\d+$"
    value = F.when(text.rlike(form), text.try_cast(kind))
    refused = F.raise_error(F.concat(F.lit(f"{name} is no {kind.simpleString()}: "), text))
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(refused)
