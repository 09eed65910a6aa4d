"""The data model: staging, intermediate and mart layers as lazy DataFrames over the raw tables.

Nothing is deduplicated. An order with two payments has two rows in the delivery mart, a duplicate seller row
duplicates that seller's order lines, and null join keys never match. The quality checks and the fan-out audit
report these cases. Models that only aggregate such rows weight them by multiplicity to avoid the fan-out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import delay
from latewatch.functions.arithmetic import exact_mean
from latewatch.operators.joins import lookup_join, restrict, salted_join
from latewatch.operators.sizing import is_small, materialize_for_broadcast
from latewatch.operators.skew import (
    NO_HOT_KEYS,
    HotKeyFinder,
    HotKeys,
    find_inherited_hot_keys,
    merge_hot_keys,
    drop_null_key,
)
from latewatch.plans.staging import STAGING_SPECS, stage_feed
from latewatch.sources.scratch import materialize
from latewatch.sources.warehouse import Warehouse

# Model names by layer, in dependency order.
LAYERS = {
    "staging": tuple(f"stg_{feed}" for feed in STAGING_SPECS),
    "intermediate": (
        "int_orders_with_delivery_delay",
        "int_order_reviews_joined",
        "int_order_items_enriched",
    ),
    "marts": (
        "dim_customers",
        "dim_sellers",
        "fct_order_items",
        "fct_delivery_performance",
        "fct_seller_performance",
    ),
}
MODEL_NAMES = (
    *(name for names in LAYERS.values() for name in names),
    "order_item_summary",
)

BASKET_COLUMNS = (
    "n_items",
    "order_total_value",
    "avg_freight_value",
    "primary_seller_state",
    "primary_product_category",
)
DELIVERY_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_state",
    "customer_city",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delay_days",
    "is_delayed",
    "delay_bucket",
    "total_delivery_days",
    "estimated_delivery_days",
    "purchase_month",
    "purchase_day_of_week",
    "review_score",
    *BASKET_COLUMNS,
    "payment_type",
    "payment_installments",
    "payment_value",
)

_ITEM_TOTAL_EXPR = "cast(price + freight_value AS decimal(18,2)) AS item_total_value"
_SELLER_DETAILS = ("seller_name", "seller_state", "seller_city")
# The (feed, join key) pairs used to build the delivery mart.
_ORDER_JOIN_KEYS = (
    ("orders", "order_id"),
    ("order_reviews", "order_id"),
    ("order_payments", "order_id"),
    ("orders", "customer_id"),
    ("customers", "customer_id"),
)
_LINE_JOIN_KEYS = (("order_items", "product_id"), ("order_items", "seller_id"))


class Models:
    """All models over one set of raw tables. Each plan is built on first access, and nothing is published.

    ``read_raw`` returns a raw table by name. Pass already materialized models by name in ``stored``
    so that downstream models read them instead of recomputing them.
    """

    def __init__(self, read_raw: Callable[[str], DataFrame], **stored: DataFrame):
        self.read_raw = cache(read_raw)
        self.stored = stored
        self.hot = HotKeyFinder(self.staged)

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> Models:
        """Create models derived from the raw tables in the ``source`` folder."""
        return cls(Warehouse(spark, source).read)

    @classmethod
    def published(cls, spark: SparkSession, source: str) -> Models:
        """Like ``at``, but read any marts already published in ``source`` instead of deriving them."""
        warehouse = Warehouse(spark, source)
        return cls(
            warehouse.read,
            **{
                name: warehouse.read(name)
                for name in warehouse.present(LAYERS["marts"])
            },
        )

    def named(self, name: str) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        if name in LAYERS["staging"]:
            return self.staged(name.removeprefix("stg_"))
        if name not in MODEL_NAMES:
            raise KeyError(f"there is no model named {name!r}")
        return getattr(self, name)

    def for_many_passes(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Select ``columns`` from a model, materializing them to scratch storage unless the model is stored."""
        df = self.named(name).selectExpr(*columns)
        return df if name in self.stored else materialize(df)

    def raw(self, feed: str) -> DataFrame:
        return self.read_raw(f"raw_{feed}")

    def staged(self, feed: str) -> DataFrame:
        name = f"stg_{feed}"
        if name not in self.stored:
            self.stored[name] = stage_feed(feed, self.raw(feed))
        return self.stored[name]

    def using(self, **overrides: DataFrame) -> Models:
        """Return a copy with the named models overridden by the given DataFrames."""
        return Models(self.read_raw, **{**self.stored, **overrides})

    def _join(
        self, left_df: DataFrame, feed: str, key: str, how: str, left_hot_keys: HotKeys
    ) -> DataFrame:
        return salted_join(
            left_df, self.staged(feed), key, how, left_hot_keys, self.hot(key, feed)
        )

    @cached_property
    def int_orders_with_delivery_delay(self) -> DataFrame:
        """Delivered orders with their delivery delay."""
        delivered_df = (
            self.staged("orders").filter(delay.is_delivered()).drop("order_status")
        )
        delays_df = delivered_df.withColumns(
            {
                "delay_days": delay.delay_days(),
                "total_delivery_days": delay.days_between(
                    "order_purchase_timestamp", "order_delivered_customer_date"
                ),
                **delay.purchase_features(),
            }
        )
        return delays_df.withColumns(
            {"is_delayed": delay.is_delayed(), "delay_bucket": delay.delay_bucket()}
        )

    @cached_property
    def int_order_reviews_joined(self) -> DataFrame:
        """Delivered orders with one row per review. Orders without a review are excluded."""
        self.hot.search([("orders", "order_id"), ("order_reviews", "order_id")])
        delivered_df = self.int_orders_with_delivery_delay
        hot_order_keys = self.hot("order_id", "orders")
        return self._join(
            delivered_df, "order_reviews", "order_id", "inner", hot_order_keys
        ).drop("review_id")

    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        """Order lines with their seller, product category and total value."""
        # Join products first to keep rows narrow: they add only the category, while seller names can be long.
        items_df = self.staged("order_items")
        dimensions = (("products", "product_id"), ("sellers", "seller_id"))
        self.hot.search(_LINE_JOIN_KEYS + dimensions)
        for feed, key in dimensions:
            items_df = self._join(
                items_df, feed, key, "left", self.hot(key, "order_items")
            )
        return items_df.selectExpr(
            "order_id",
            "order_item_id",
            "product_id",
            "product_category_name",
            "seller_id",
            *_SELLER_DETAILS,
            "price",
            "freight_value",
            _ITEM_TOTAL_EXPR,
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.staged("customers").drop("customer_zip_code_prefix")

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self.staged("sellers").drop("seller_zip_code_prefix")

    @property
    def fct_order_items(self) -> DataFrame:
        return self.int_order_items_enriched

    @cached_property
    def order_item_summary(self) -> DataFrame:
        """Basket summary with one row per order. The primary state and category are the first alphabetically."""
        mean_freight = exact_mean(
            "sum(freight_value * copies)", "sum(nvl2(freight_value, copies, 0))"
        )
        return (
            self._basket_lines()
            .groupBy("order_id")
            .agg(
                F.expr("sum(copies) AS n_items"),
                F.expr(
                    "cast(sum(item_total_value * copies) AS decimal(28,2)) AS order_total_value"
                ),
                mean_freight.alias("avg_freight_value"),
                F.expr("min(seller_state) AS primary_seller_state"),
                F.expr("min(product_category_name) AS primary_product_category"),
            )
        )

    def baskets_of(self, orders_df: DataFrame) -> DataFrame:
        """Return the ``order_item_summary`` rows for a small set of orders. Other orders may also be included.

        Unless the order lines table is small, it is filtered to ``orders_df`` before the product and seller joins.
        """
        items_df = self.staged("order_items")
        if is_small(items_df):
            return self.order_item_summary
        return self.using(
            stg_order_items=materialize(restrict(items_df, orders_df, "order_id"))
        ).order_item_summary

    def _basket_lines(self) -> DataFrame:
        """Return enriched order lines with ``copies``, the number of ``fct_order_items`` rows each represents."""
        if "fct_order_items" in self.stored:
            return self.stored["fct_order_items"].withColumn("copies", F.lit(1))
        products = self.staged("products").groupBy("product_id")
        products = products.agg(
            F.expr("count(*) AS product_rows"),
            F.expr("min(product_category_name) AS product_category_name"),
        )
        sellers = self.staged("sellers").groupBy("seller_id")
        sellers = sellers.agg(
            F.expr("count(*) AS seller_rows"),
            F.expr("min(seller_state) AS seller_state"),
        )
        df = lookup_join(
            self.staged("order_items"),
            products,
            "product_id",
            hot=self.hot("product_id", "order_items"),
        )
        df = lookup_join(
            df, sellers, "seller_id", hot=self.hot("seller_id", "order_items")
        )
        return df.selectExpr(
            "*",
            _ITEM_TOTAL_EXPR,
            "coalesce(product_rows, 1) * coalesce(seller_rows, 1) AS copies",
        )

    @cached_property
    def fct_seller_performance(self) -> DataFrame:
        """Order count, revenue and mean price per seller, over all order lines whether delivered or not."""
        # Only the few duplicate product ids affect the result. Materializing them gives Spark an accurate
        # size estimate, so it can broadcast them and avoid shuffling the order lines.
        product_counts_df = (
            self.staged("products")
            .groupBy("product_id")
            .agg(F.count("*").alias("product_rows"))
        )
        dupes_df = materialize_for_broadcast(
            product_counts_df.filter("product_rows > 1")
        )
        df = lookup_join(
            self.staged("order_items"),
            dupes_df,
            "product_id",
            hot=self.hot("product_id", "order_items"),
        )
        weighted_df = df.selectExpr("*", "coalesce(product_rows, 1) AS copies")
        return self.seller_sales(weighted_df, self.staged("sellers"), _SELLER_DETAILS)

    def seller_sales(
        self, items_df: DataFrame, sellers_df: DataFrame, seller_columns: Sequence[str]
    ) -> DataFrame:
        """Aggregate order count, revenue and mean price by seller id and ``seller_columns``.

        Lines are weighted by ``copies`` and count once per matching seller row. Aggregating before the seller join
        avoids skew from high-volume sellers and avoids shuffling the seller name with every line.
        """
        sales_df = items_df.groupBy("seller_id").agg(
            F.expr("count(DISTINCT order_id) AS total_orders"),
            F.expr("sum((price + freight_value) * copies) AS revenue"),
            exact_mean("sum(price * copies)", "sum(nvl2(price, copies, 0))").alias(
                "avg_item_price"
            ),
        )
        counts_df = sellers_df.groupBy("seller_id", *seller_columns).agg(
            F.count("*").alias("seller_rows")
        )
        joined_df = salted_join(
            sales_df,
            counts_df,
            "seller_id",
            "left",
            NO_HOT_KEYS,
            self.hot("seller_id", "sellers"),
        )
        return joined_df.selectExpr(
            "seller_id",
            *seller_columns,
            "total_orders",
            "cast(revenue * coalesce(seller_rows, 1) AS decimal(28,2)) AS total_revenue",
            "avg_item_price",
        )

    @cached_property
    def fct_delivery_performance(self) -> DataFrame:
        """Delivered, reviewed orders with their delay, customer, basket and payment."""
        return self._delivery_facts(basket=True).selectExpr(*DELIVERY_COLUMNS)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The delivery mart without the basket columns, which avoids scanning the order lines."""
        if "fct_delivery_performance" in self.stored:
            return self.stored["fct_delivery_performance"].drop(*BASKET_COLUMNS)
        facts_df = self._delivery_facts(basket=False)
        return facts_df.selectExpr(
            *(name for name in DELIVERY_COLUMNS if name not in BASKET_COLUMNS)
        )

    def _delivery_facts(self, basket: bool) -> DataFrame:
        needs_item_joins = basket and not self.stored.keys() & {
            "fct_order_items",
            "order_item_summary",
        }
        self.hot.search(
            _ORDER_JOIN_KEYS + _LINE_JOIN_KEYS if needs_item_joins else _ORDER_JOIN_KEYS
        )
        return self.with_order_details(
            self.int_order_reviews_joined, ["orders", "order_reviews"], basket
        )

    def with_order_details(
        self, df: DataFrame, upstream_feeds: Sequence[str], basket: bool = True
    ) -> DataFrame:
        """Left join the orders in ``df`` to payments, customers and, if ``basket`` is set, the basket summary.

        Assumes that ``df`` has no null ``order_id`` and shares the hot keys of its ``upstream_feeds``. The joins
        on ``order_id`` run first so that they reuse the same partitioning.
        """
        hot_order_keys = drop_null_key(self.hot("order_id", *upstream_feeds))
        if basket:
            df = lookup_join(
                df, self.named("order_item_summary"), "order_id", hot=hot_order_keys
            )
        with_payments_df = self._join(
            df, "order_payments", "order_id", "left", hot_order_keys
        )
        return self.with_customers(
            with_payments_df,
            self.staged("customers"),
            [*upstream_feeds, "order_payments"],
        )

    def with_customers(
        self, df: DataFrame, customers_df: DataFrame, upstream_feeds: Sequence[str]
    ) -> DataFrame:
        """Left join orders to customers. Heavy review or payment fan-out makes an order's customer a hot key."""
        fanout_keys = self.hot(
            "order_id", *(feed for feed in upstream_feeds if feed != "orders")
        )
        inherited_keys = find_inherited_hot_keys(
            self.staged("orders"), "customer_id", "order_id", fanout_keys
        )
        hot_keys = merge_hot_keys([self.hot("customer_id", "orders"), inherited_keys])
        return salted_join(
            df,
            customers_df,
            "customer_id",
            "left",
            hot_keys,
            self.hot("customer_id", "customers"),
        )


def load_delivery_mart(
    spark: SparkSession, source: str, basket: bool = True
) -> DataFrame:
    """Read the delivery mart from ``source``, or derive it from the raw tables if it is not published.

    Pass ``basket=False`` to omit the basket columns and avoid scanning the order lines, the largest table.
    """
    models = Models.published(spark, source)
    return models.named("fct_delivery_performance") if basket else models.deliveries


def load_seller_mart(spark: SparkSession, source: str) -> DataFrame:
    """Read the seller mart from ``source``, or derive it from the raw tables if it is not published."""
    return Models.published(spark, source).named("fct_seller_performance")
