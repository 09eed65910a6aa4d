"""Streaming jobs over the order change log. Each order's latest update is kept in Spark's state store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import delay
from latewatch.functions.text import clean_name
from latewatch.operators.frames import union_all
from latewatch.operators.joins import lookup_join, seek
from latewatch.operators.sizing import materialize_if_large
from latewatch.plans.changes import ORDER_COLUMNS, latest_update_agg
from latewatch.plans.models import Models
from latewatch.session import run_concurrently
from latewatch.sources import files
from latewatch.sources.warehouse import Warehouse
from latewatch.streaming.repeats import deduplicate_stream
from latewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def with_delay(updates_df: DataFrame) -> DataFrame:
    """Normalize the status and add delay_days and delay_bucket, which are null unless the order is delivered."""
    return (
        updates_df.withColumn("order_status", clean_name("order_status"))
        .withColumn("delay_days", F.when(delay.is_delivered(), delay.delay_days()))
        .withColumn("delay_bucket", F.when(delay.is_delivered(), delay.delay_bucket()))
    )


def stream_order_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the current status and delay of every changed order into ``order_state``.

    Updates without an order id go to ``live_rejected_updates``.
    """
    outputs = Warehouse(spark, target)
    orders_table = outputs.keyed_table("order_state")
    rejected_table = outputs.table("live_rejected_updates")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_df = with_delay(batch_df.filter("order_id IS NOT NULL")).selectExpr(
            "order_id",
            "update_id AS last_update_id",
            "changed_at",
            "n_updates",
            "order_status",
            "delay_days",
            "delay_bucket",
        )
        rejected_df = batch_df.filter("order_id IS NULL").drop("n_updates")
        writes = {
            "orders": partial(orders_table.patch, current_df, batch=batch_id),
            "rejected": partial(rejected_table.append, rejected_df, batch_id),
        }
        run_concurrently(spark, writes)

    updates_df = Warehouse(spark, source).read_stream(
        "order_updates", pace.files_per_batch
    )
    # Give each update with a null order id its own group, so it is emitted exactly once and creates no hot key.
    orphan_id = F.expr("if(order_id IS NULL, update_id, NULL) AS orphan_id")
    latest_df = (
        deduplicate_stream(updates_df, "update_id")
        .groupBy("order_id", orphan_id)
        .agg(
            latest_update_agg("received_at", *ORDER_COLUMNS),
            F.count("*").alias("n_updates"),
        )
    )
    run_stream(
        latest_df.select("winner.*", "n_updates"),
        outputs,
        "order_state",
        write_batch,
        pace,
        "update",
    )
    return orders_table.read()


def stream_late_rate_by_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_late_rates`` per customer state, accounting for corrections and cancellations.

    A ledger stores each order's latest contribution to the counts. When an order changes, its old contribution
    is retracted and the new one added, so the rates never need a full recompute. The ledger and the customer
    state lookup are stored sorted by id, so a small batch reads only a few Parquet pages of each.
    """
    outputs = Warehouse(spark, target)
    rates_table = outputs.table("live_late_rates")
    ledger_table = outputs.keyed_table(
        "_progress/late_rate_ledger", "order_id", in_key_order=True
    )
    state_lookup_df = _get_customer_state_lookup(
        Models.at(spark, source).staged("customers"), outputs
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        states_df = seek(state_lookup_df, batch_df, "customer_id")
        contributions_df = materialize_if_large(
            lookup_join(batch_df, states_df, "customer_id").drop("customer_id")
        )
        count_dfs = [contributions_df.drop("order_id")]
        if ledger_table.exists():
            previous_df = ledger_table.read(keys_of=batch_df)
            count_dfs.append(
                previous_df.selectExpr(
                    "customer_state", "-n_delivered AS n_delivered", "-n_late AS n_late"
                )
            )
            count_dfs.append(rates_table.read().drop("late_rate"))
        totals = union_all(count_dfs).groupBy("customer_state")
        totals = totals.agg(
            F.sum("n_delivered").alias("n_delivered"), F.sum("n_late").alias("n_late")
        )
        # Write the rates first, because they depend on the ledger from before this batch.
        rates_table.replace(
            totals.filter("n_delivered > 0").selectExpr(
                "*", "n_late / n_delivered AS late_rate"
            ),
            batch_id,
        )
        ledger_table.patch(contributions_df, batch=batch_id)

    updates_df = Warehouse(spark, source).read_stream(
        "order_updates", pace.files_per_batch
    )
    flagged_df = with_delay(updates_df.filter("order_id IS NOT NULL")).withColumns(
        {
            "n_delivered": F.when(delay.is_delivered(), 1).otherwise(0),
            "n_late": delay.is_delayed(),
        }
    )
    latest_df = flagged_df.groupBy("order_id").agg(
        latest_update_agg("customer_id", "n_delivered", "n_late")
    )
    changes_df = latest_df.select(
        "order_id", "winner.customer_id", "winner.n_delivered", "winner.n_late"
    )
    run_stream(changes_df, outputs, "live_late_rates", write_batch, pace, "update")
    return rates_table.read()


def _get_customer_state_lookup(
    customers_df: DataFrame, outputs: Warehouse
) -> DataFrame:
    """Return each customer's alphabetically first state, stored sorted by id and rebuilt only if customers change."""
    lookup_table = outputs.table("_progress/customer_states")
    fingerprint = files.fingerprint(customers_df)
    if lookup_table.note() == fingerprint:
        return lookup_table.read()
    states_df = customers_df.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state")
    )
    return lookup_table.replace(states_df.orderBy("customer_id"), note=fingerprint)
