"""Running sums and minimums over groups of any size.

A window function processes each group in a single task. To avoid that, the caller splits each group into ordered
buckets. One window runs within each bucket, and a second runs over the bucket totals to carry values forward.
The input is evaluated twice, once per window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    shiftright,
    xxhash64,
)

from fleetledger.operators.frames import shuffle_partitions

# Maximum number of buckets that `exclusive_prefix_sum` will collect and broadcast.
MAX_BUCKETS = 2**17

Order = Sequence[Column | str]


def hash_bucket_and_order(
    df: DataFrame, *columns: str, min_buckets: int = 1
) -> tuple[Column, Order]:
    """Return a hash bucket expression and a sort order within it, for when any deterministic order will do.

    There are a few evenly sized buckets per shuffle partition. Buckets are hash ranges, so the overall order
    doesn't depend on the number of buckets.
    """
    bucket_bits = (
        min(max(8 * shuffle_partitions(df), min_buckets), MAX_BUCKETS) - 1
    ).bit_length()
    return shiftright(xxhash64(*columns), 64 - bucket_bits), [
        xxhash64(*columns),
        *columns,
    ]


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the inclusive running sum of `value` per group, ordered by `bucket` and then `order`."""
    return _running_aggregate(
        df,
        keys,
        bucket,
        order,
        F.sum,
        value,
        name,
        lambda acc, x: coalesce(acc, lit(0)) + x,
    )


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the running minimum of `value` per group, ignoring nulls. Ordered as in `running_sum`."""
    return _running_aggregate(df, keys, bucket, order, F.min, value, name, least)


def exclusive_prefix_sum(
    df: DataFrame, bucket: Column, order: Order, value: Column, name: str
) -> tuple[DataFrame, int]:
    """Add column `name` with the sum of the integer `value` over all preceding rows. Also return the grand total.

    Rows are ordered by `bucket`, which must be an integer, and then by `order`.
    """
    df = df.withColumn("_bucket", bucket.cast("bigint"))
    bucket_totals = (
        df.groupBy("_bucket").agg(F.sum(value)).orderBy("_bucket").take(MAX_BUCKETS + 1)
    )
    if len(bucket_totals) > MAX_BUCKETS:
        raise ValueError(f"The bucket expression gives more than {MAX_BUCKETS} buckets")
    *start_offsets, total = accumulate(
        (subtotal for _, subtotal in bucket_totals), initial=0
    )
    columns = {
        "_bucket": [bucket_id for bucket_id, _ in bucket_totals],
        "_start": start_offsets,
    }
    offset_table = pa.table(
        {column: pa.array(values, pa.int64()) for column, values in columns.items()}
    )
    preceding_rows = (
        Window.partitionBy("_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = (
        df.withColumn(name, coalesce(F.sum(value).over(preceding_rows), lit(0)))
        .join(broadcast(df.sparkSession.createDataFrame(offset_table)), "_bucket")
        .withColumn(name, col(name) + col("_start"))
    )
    return result.drop("_bucket", "_start"), total


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Order,
    agg_func: Callable[[Column | str], Column],
    value: Column,
    name: str,
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    df = df.withColumn("_bucket", bucket)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_prefixes = (
        df.groupBy(*keys, "_bucket")
        .agg(agg_func(value).alias("_total"))
        .select(
            *keys,
            "_bucket",
            agg_func("_total").over(preceding_buckets).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    within_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(name, agg_func(value).over(within_bucket))
        .join(bucket_prefixes, [*keys, "_bucket"], "left")
        .withColumn(name, merge_func(col("_carried"), col(name)))
        .drop("_bucket", "_carried")
    )
