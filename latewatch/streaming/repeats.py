"""Stream deduplication, regardless of how often or how late a row is redelivered."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a streaming DataFrame on the integer column ``key``.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine, so a burst of retries
    would be shuffled to a single task. Deduplicating each Arrow batch before the shuffle limits that skew.
    """
    return deduplicate_within_arrow_batches(stream_df, key).dropDuplicates([key])


def deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key`` in each Arrow batch of about 10,000 rows. Only the keys leave the JVM."""

    @F.arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    # The result depends on other rows in the batch, so Spark must not reorder or duplicate the filter.
    return df.filter(is_first.asNondeterministic()(key))
