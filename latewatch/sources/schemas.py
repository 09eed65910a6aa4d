"""Schemas for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
# The marketplace records wall-clock times without a time zone, so results do not depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The seven feeds of a delivery, each with the schema of its target table, raw_<feed>.
FEEDS = {
    "customers": columns(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "sellers": columns(
        seller_id=TEXT,
        seller_name=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "products": columns(
        product_id=TEXT,
        product_category_name=TEXT,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    "orders": columns(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP_NTZ,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TIMESTAMP_NTZ,
        order_delivered_customer_date=TIMESTAMP_NTZ,
        order_estimated_delivery_date=TIMESTAMP_NTZ,
    ),
    "order_items": columns(
        order_id=TEXT,
        order_item_id=BIGINT,
        product_id=TEXT,
        seller_id=TEXT,
        price=MONEY,
        freight_value=MONEY,
    ),
    "order_payments": columns(
        order_id=TEXT, payment_type=TEXT, payment_installments=INT, payment_value=MONEY
    ),
    "order_reviews": columns(
        order_id=TEXT,
        review_id=TEXT,
        review_score=INT,
        review_creation_date=TIMESTAMP_NTZ,
        review_comment_message=TEXT,
    ),
}

# Columns that a source may omit and that CSV deliveries never include. They are read as null when missing.
OPTIONAL_COLUMNS = frozenset({"seller_name"})

RAW_TABLES = {f"raw_{feed}": schema for feed, schema in FEEDS.items()}

# Features of the late-delivery model, all known at purchase time.
ORDER_FEATURES = columns(
    estimated_delivery_days=DOUBLE,
    order_total_value=DOUBLE,
    avg_freight_value=DOUBLE,
    n_items=INT,
    payment_installments=INT,
    purchase_month=INT,
    purchase_day_of_week=INT,
    customer_state=TEXT,
    primary_seller_state=TEXT,
    primary_product_category=TEXT,
    payment_type=TEXT,
)

INPUT_TABLES = {
    **RAW_TABLES,
    # A CSV delivery that is already split into records.
    "csv_lines": columns(
        line_id=BIGINT,
        feed=TEXT,
        file_name=TEXT,
        line_no=INT,
        landed_at=TIMESTAMP_NTZ,
        line=TEXT,
    ),
    # The order change log (CDC); each entry holds the full order row after the change.
    "order_updates": StructType(
        [
            *columns(
                update_id=BIGINT, changed_at=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ
            ),
            *FEEDS["orders"],
        ]
    ),
    # Requests for a delay prediction, each with a JSON body.
    "score_requests": columns(
        request_id=BIGINT,
        requested_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        body=TEXT,
    ),
    # Labelled features: 'reference' rows for training and 'current' rows from production.
    "feature_exports": StructType(
        [
            *columns(row_id=BIGINT, dataset=TEXT, export_date=DateType()),
            *ORDER_FEATURES,
            *columns(is_delayed=INT),
        ]
    ),
    # Predictions from deployed models for the exported rows.
    "model_scores": columns(
        score_id=BIGINT,
        row_id=BIGINT,
        model_name=TEXT,
        scored_at=TIMESTAMP_NTZ,
        probability=DOUBLE,
    ),
}

# The log of training and model selection runs. It is read with this schema, so older entries may lack some columns.
MODEL_RUNS = columns(
    run_id=TEXT,
    logged_at=TimestampType(),
    job=TEXT,
    model_name=TEXT,
    parameters=TEXT,
    selected=BooleanType(),
    **dict.fromkeys(
        (
            "accuracy",
            "precision",
            "recall",
            "f1",
            "roc_auc",
            "cv_auc_mean",
            "cv_auc_std",
        ),
        DOUBLE,
    ),
    n_rows=BIGINT,
    n_test=BIGINT,
    model_path=TEXT,
)
DECLARED_TABLES = {**INPUT_TABLES, "model_runs": MODEL_RUNS}
