"""Names shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"


def is_delivered(status: Column | None = None) -> Column:
    """Status exactly ``delivered``; case and spaces matter."""
    return (F.col("order_status") if status is None else status) == F.lit(DELIVERED)


def result_money(value: Column) -> Column:
    """A summed amount in the result type ``decimal(22,2)``."""
    return value.cast("decimal(22,2)")
