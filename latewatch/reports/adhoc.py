"""Ad hoc Spark SQL queries over the warehouse."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from latewatch.plans.models import MODEL_NAMES, Models
from latewatch.sources.warehouse import Warehouse


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the models and Parquet tables in ``source``.

    Each referenced model or table is registered as a temporary view. Unpublished marts are computed on demand.
    """
    warehouse = Warehouse(spark, source)
    models = Models.published(spark, source)
    readers = {
        **dict.fromkeys(warehouse.names(), warehouse.read),
        **dict.fromkeys(MODEL_NAMES, models.named),
    }
    for name in readers.keys() & set(re.findall(r"\w+", statement.lower())):
        readers[name](name).createOrReplaceTempView(name)
    return spark.sql(statement)
