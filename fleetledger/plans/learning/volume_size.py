"""Regression model for expected volume size."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, expr, lit, log1p

from fleetledger.functions.text import can_write
from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import lookup_join, with_totals
from fleetledger.operators.running import hash_bucket_and_order, exclusive_prefix_sum
from fleetledger.parallel import run_concurrently
from fleetledger.schema import VOLUME_KINDS, VOLUME_KEY
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize, replace_materialized

NUM_FOLDS = 4
# Fallback estimate (1 GiB) when the inventory has only one volume and therefore no training data.
DEFAULT_SIZE_KB = 2.0**20
MAX_LOG_SIZE = math.log(2**31)

# Expressions summed per token and fold to get the count, sum and sum of squares of the log sizes.
_MOMENTS = {"n": "1D", "total": "label", "squares": "label * label"}


def estimate_volume_size(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each volume's `expected_kb` from its kind, path and mounts, to detect over- and undersized volumes.

    Each path token, alone and crossed with the kind, is target-encoded using the mean and variance of the log
    sizes of other volumes with that token. The statistics are attached by a join, so vocabulary size is not
    limited. A ridge regression combines them with the kind and mount features. Both the statistics and the
    regression are fitted out-of-fold, so a volume's own size never leaks into its estimate.
    """
    volumes, num_volumes = _prepare_volumes(open_inventory(spark, source))
    if num_volumes < 2:
        return volumes.select(
            *VOLUME_KEY, "size_kb", lit(DEFAULT_SIZE_KB).alias("expected_kb")
        )
    examples = replace_materialized(
        volumes,
        volumes.drop("words").join(_build_word_features(volumes), "number", "left"),
    )
    folds = range(min(NUM_FOLDS, num_volumes))
    predictions = union_all(
        run_concurrently(
            spark, [partial(_score_fold, examples, fold) for fold in folds]
        )
    )
    expected_kb_sql = (
        f"exp(least(greatest(prediction, 0), {MAX_LOG_SIZE})) AS expected_kb"
    )
    return predictions.selectExpr(*VOLUME_KEY, "size_kb", expected_kb_sql)


def _prepare_volumes(inventory: Inventory) -> tuple[DataFrame, int]:
    """Return the volume features, with a sequential `number` and round-robin `fold`, and the volume count."""
    mount_stats = (
        inventory["volume_mounts"]
        .groupBy(*VOLUME_KEY)
        .agg(
            log1p(count("*")).alias("log_mounts"),
            avg(can_write().cast("int")).alias("writer_share"),
        )
    )
    volumes = inventory["storage_volumes"].filter("size_kb >= 1")
    indexed_volumes, num_volumes = exclusive_prefix_sum(
        volumes, *hash_bucket_and_order(volumes, *VOLUME_KEY), lit(1), "number"
    )
    tokens_sql = "array_distinct(array_remove(split(physical_path, '/'), ''))"
    volume_features = with_totals(indexed_volumes, VOLUME_KEY, mount_stats).selectExpr(
        "number",
        *VOLUME_KEY,
        "size_kb",
        "log_mounts",
        "writer_share",
        f"flatten(transform({tokens_sql}, word -> array(xxhash64(word), xxhash64(kind, word)))) AS words",
        "ln(size_kb) AS label",
        f"number % {NUM_FOLDS} AS fold",
    )
    return materialize(volume_features), num_volumes


def _build_word_features(volumes: DataFrame) -> DataFrame:
    """Target-encode path tokens per volume `number`, with one `words_f` column for each held-out fold f.

    Each column holds the sum and the weighted average of the tokens' deviations from the mean log size, with
    more weight on tokens that predict size precisely. The statistics exclude both fold f and the volume's own
    fold, and are smoothed with one pseudo-observation at the mean.
    """
    moment_exprs = [
        f"sum(if(fold = {f}, {value}, 0)) AS {name}_{f}"
        for name, value in _MOMENTS.items()
        for f in range(NUM_FOLDS)
    ]
    global_stats = volumes.selectExpr(*moment_exprs).first()
    volume_tokens = volumes.select(
        "number", "fold", "label", explode("words").alias("word")
    )
    token_stats = (
        volume_tokens.groupBy("word")
        .agg(count("*").alias("uses"), *map(expr, moment_exprs))
        .filter("uses > 1")
    )

    def build_fold_features(held_out_fold: int) -> Column:
        def sum_out_of_fold(col_template: str) -> str:
            return f"({' + '.join(f'if(fold = {f}, 0, {col_template.format(f)})' for f in range(NUM_FOLDS) if f != held_out_fold)})"

        n, total, sum_squares = (sum_out_of_fold(f"{name}_{{}}") for name in _MOMENTS)
        global_n, global_total, global_sum_squares = (
            sum_out_of_fold(f"all_{name}_{{}}") for name in _MOMENTS
        )
        mean = f"({global_total} / greatest({global_n}, 1))"
        variance = f"greatest({global_sum_squares} / greatest({global_n}, 1) - pow({mean}, 2), 1E-6)"
        deviation = f"({total} - {n} * {mean}) / ({n} + 1)"
        weight = f"pow({n} / ({sum_squares} - pow({total}, 2) / greatest({n}, 1) + {variance}), 2)"
        weighted_mean = (
            f"coalesce(try_divide(sum({weight} * {deviation}), sum({weight})), 0)"
        )
        return expr(
            f"array(round(sum({deviation}), 9), round({weighted_mean}, 9)) AS words_{held_out_fold}"
        )

    return (
        lookup_join(volume_tokens.drop("label"), token_stats, "word")
        .withColumns(
            {f"all_{name}": lit(value) for name, value in global_stats.asDict().items()}
        )
        .groupBy("number")
        .agg(*map(build_fold_features, range(NUM_FOLDS)))
    )


def _score_fold(examples: DataFrame, fold: int) -> DataFrame:
    kind_one_hot_sql = ", ".join(f"double(kind = '{kind}')" for kind in VOLUME_KINDS)
    feature_array = expr(
        f"array(log_mounts, writer_share, {kind_one_hot_sql}) || coalesce(words_{fold}, array(0D, 0D))"
    )
    examples = examples.withColumn("features", array_to_vector(feature_array))
    model = LinearRegression(solver="normal", regParam=0.01).fit(
        examples.filter(col("fold") != fold)
    )
    return model.transform(examples.filter(col("fold") == fold)).select(
        *VOLUME_KEY, "size_kb", "prediction"
    )
