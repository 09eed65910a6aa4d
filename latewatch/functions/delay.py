"""Column expressions for order delivery status and delays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Delay buckets from best to worst: early, on time, slightly late and severely late.
DELAY_BUCKETS = ("entregue_adiantado", "no_prazo", "atraso_leve", "atraso_grave")
# Exclusive lower bounds, in days, of the second, third and fourth buckets.
BUCKET_EDGES = (-3, 0, 7)


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds between two wall-clock timestamps, unaffected by DST in the session time zone."""
    return F.expr(f"cast({end} - {start} AS decimal(18,6))")


def days_between(start: str, end: str) -> Column:
    return seconds_between(start, end) / float(SECONDS_PER_DAY)


def delay_seconds() -> Column:
    return seconds_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )


def delay_days() -> Column:
    """Return fractional days from the estimated to the actual delivery date; negative when early."""
    return days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )


def is_delivered() -> Column:
    """Return whether the order was delivered to the customer. Expects a normalised ``order_status``."""
    return F.expr(
        "order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL"
    )


def is_delayed(days: str = "delay_days") -> Column:
    """Return 1 for a late order, else 0. An order without an estimated delivery date is never late."""
    return F.expr(f"if({days} > 0, 1, 0)")


def delay_bucket(days: str = "delay_days") -> Column:
    """Map a delay to its bucket. A null delay falls into the first bucket."""
    cases = [
        f"WHEN {days} > {edge} THEN '{name}'"
        for edge, name in zip(BUCKET_EDGES, DELAY_BUCKETS[1:])
    ]
    return F.expr(f"CASE {' '.join(reversed(cases))} ELSE '{DELAY_BUCKETS[0]}' END")


def bucket_position(bucket: str = "delay_bucket") -> Column:
    """Return the bucket's ordinal position, from 1 (early) to 4 (severely late)."""
    return F.array_position(F.lit(list(DELAY_BUCKETS)), F.col(bucket)).cast("int")


def purchase_features() -> dict[str, Column]:
    """Return the timestamp-derived features available at purchase time. Sunday is day 0."""
    return {
        "estimated_delivery_days": days_between(
            "order_purchase_timestamp", "order_estimated_delivery_date"
        ),
        "purchase_month": F.expr("month(order_purchase_timestamp)"),
        "purchase_day_of_week": F.expr("dayofweek(order_purchase_timestamp) - 1"),
    }
