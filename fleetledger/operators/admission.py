"""Compute in bulk which numbered units of work a database would accept if it processed them serially.

A unit offers (inserts) some keys and requires others. It is admitted if earlier admitted units offered every
key it requires and none that it offers. Rejecting a unit can therefore allow a retry to be admitted and cause
the unit's dependants to be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from fleetledger.operators.chains import fold_to_end
from fleetledger.operators.joins import lookup_join
from fleetledger.sources.scratch import ScratchTable, materialize

# A pass that leaves more than this fraction of its claims pending has stalled on long dependency chains.
STALL_THRESHOLD = 0.8
# A task starts a new range once it holds this many keys in memory. This does not affect the result.
MAX_KEYS_PER_RANGE = 1_000_000

_CLAIM_COLUMNS = ("unit", "key", "offers")
# True if all of a unit's claims are met, false if any claim fails, and null while still pending.
_VERDICT_SQL = (
    "CASE WHEN NOT bool_and(met) THEN false WHEN count(met) = count(*) THEN true END"
)


def admit_in_order(claims: DataFrame) -> DataFrame:
    """Return each inserted `key` with the admitted `unit` that offered it.

    `claims` has one row per `unit` (bigint, in arrival order) and `key`. `offers` is true if the unit
    inserts the key and false if it requires it.

    Each pass range-partitions the pending units, and each task processes its range sequentially. This resolves
    all units that don't depend on an earlier range, however deep or complex their dependencies. Only the rest
    carry over to the next pass. If a pass stalls, the next one resolves dependencies across ranges. The first
    range is never blocked, so the loop always terminates.
    """
    passes = ScratchTable(
        _decide_by_range(
            _evaluate_claims(claims.selectExpr(*_CLAIM_COLUMNS, "false AS admitted"))
        )
    )
    prev_pending = None
    while num_pending := passes.newest().where("NOT admitted").count():
        stalled = (
            prev_pending is not None and num_pending > STALL_THRESHOLD * prev_pending
        )
        prev_pending = None if stalled else num_pending
        passes.append(
            (_decide_across_ranges if stalled else _decide_by_range)(
                _evaluate_claims(passes.newest())
            )
        )
    return passes.read().where("admitted AND offers").select("key", "unit")


def _decide_by_range(claims: DataFrame) -> DataFrame:
    """Return the offers of `admitted` units, and the offers and unresolved requirements of pending units."""
    max_keys = MAX_KEYS_PER_RANGE

    def decide_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        # key_status tracks the keys that this range has inserted (True) or may still insert (None).
        range_start = None
        key_status = {}
        output_rows = []
        for unit, unit_claims in groupby(rows, itemgetter(0)):
            if range_start is None or len(key_status) > max_keys:
                range_start, key_status = unit, {}
            evaluated = []
            for _, key, offers, met, awaits in unit_claims:
                if (
                    met is None
                    and (
                        exists := key_status.get(
                            key, None if awaits < range_start else False
                        )
                    )
                    is not None
                ):
                    met = exists != offers
                evaluated.append((key, offers, met))
            if any(met is False for _, _, met in evaluated):
                continue
            admitted = all(met for _, _, met in evaluated)
            key_status.update(
                (key, admitted or None) for key, offers, _ in evaluated if offers
            )
            output_rows += [
                (unit, key, offers, admitted)
                for key, offers, met in evaluated
                if offers or not met
            ]
            if len(output_rows) > 10_000:
                yield pa.record_batch(list(zip(*output_rows)), arrow_schema)
                output_rows = []
        if output_rows:
            yield pa.record_batch(list(zip(*output_rows)), arrow_schema)

    schema = claims.select(*_CLAIM_COLUMNS, "admitted").schema
    arrow_schema = to_arrow_schema(schema)
    sorted_df = (
        claims.select(*_CLAIM_COLUMNS, "met", "awaits")
        .repartitionByRange("unit")
        .sortWithinPartitions("unit")
    )
    return sorted_df.mapInArrow(decide_partition, schema)


def _decide_across_ranges(claims: DataFrame) -> DataFrame:
    """Like `_decide_by_range`, but for dependencies that span many ranges.

    No rejection can affect the units before the first one with a key conflict or a missing key, so they are all
    admitted regardless of their dependencies on each other. For the remaining units, verdicts are propagated
    along dependency chains by pointer jumping.
    """
    claims = materialize(claims)
    first_conflict = (
        claims.where("NOT met OR (offers AND met IS NULL)")
        .agg(F.min("unit"))
        .first()[0]
    )
    if first_conflict is None:
        return claims.selectExpr(*_CLAIM_COLUMNS, "true AS admitted")
    verdicts = _propagate_verdicts(
        claims.withColumn("met", expr(f"unit < {first_conflict}L OR met"))
    )
    not_rejected = verdicts.where("verdict IS NOT FALSE").selectExpr(
        "unit", "verdict IS TRUE AS admitted"
    )
    return lookup_join(
        claims.where("offers OR met IS NULL").select(*_CLAIM_COLUMNS),
        not_rejected,
        "unit",
    )


def _evaluate_claims(claims: DataFrame) -> DataFrame:
    """Compute `met` for each pending claim. An unresolved (null) claim `awaits` the first unit offering its key."""
    offers_by_key = (
        claims.where("offers")
        .groupBy("key")
        .agg(F.min("unit").alias("awaits"), bool_or("admitted").alias("taken"))
    )
    # An admitted offer is always the earliest remaining offer for its key.
    return lookup_join(
        claims.where("NOT admitted"), offers_by_key, "key", "left"
    ).selectExpr(
        "unit",
        "key",
        "offers",
        "admitted",
        "CASE WHEN awaits IS NULL OR awaits >= unit THEN offers WHEN taken THEN NOT offers END AS met",
        "awaits",
    )


def _propagate_verdicts(claims: DataFrame) -> DataFrame:
    """Return the known verdicts and those that follow from them transitively through single dependencies.

    Each pending unit is linked to the latest unit it awaits, and records its own outcome if that unit is
    admitted or rejected (null if still undetermined). These conditional outcomes compose along the chain.
    """
    second_offers = (
        claims.where("offers AND unit > awaits")
        .groupBy("key")
        .agg(F.min("unit").alias("second"))
    )
    dependencies = lookup_join(claims, second_offers, "key", "left").selectExpr(
        "unit",
        "offers",
        "met",
        "if(met IS NULL, awaits, NULL) AS awaits",
        "second IS NULL OR second >= unit AS no_alternative",
    )
    units = dependencies.groupBy("unit").agg(
        expr(f"{_VERDICT_SQL} AS verdict"),
        expr("max(awaits) AS latest"),
        expr("min(awaits) = max(awaits) AS single_wait"),
        expr("max(if(offers, awaits, NULL)) AS latest_rival"),
        expr(
            "max(if(NOT offers AND no_alternative, awaits, NULL)) AS latest_sole_provider"
        ),
        expr(
            "bool_and(met IS NOT NULL OR (offers AND no_alternative)) AS next_in_line"
        ),
    )
    edges = units.selectExpr(
        "unit AS node",
        "if(verdict IS NULL, latest, NULL) AS parent",
        """named_struct(
               'if_admitted', coalesce(verdict, CASE WHEN latest_rival = latest THEN false
                                                     WHEN single_wait THEN true END),
               'if_refused', coalesce(verdict, CASE WHEN latest_sole_provider = latest THEN false
                                                    WHEN single_wait AND next_in_line THEN true END)
           ) AS value""",
    )
    return fold_to_end(edges, _compose_outcomes).selectExpr(
        "node AS unit", "value.if_admitted AS verdict"
    )


def _compose_outcomes(nearer: Column, farther: Column) -> Column:
    cases = ("if_admitted", "if_refused")
    outcomes = (
        when(farther[c], nearer.if_admitted).when(~farther[c], nearer.if_refused)
        for c in cases
    )
    return struct(
        *(outcome.alias(case) for outcome, case in zip(outcomes, cases, strict=True))
    )
