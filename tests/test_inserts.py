import random
from collections import defaultdict

import pytest

from fleetledger.operators import admission
from fleetledger.operators.admission import admit_in_order
from fleetledger.plans.changes.inserts import insert_skip_invalid, insert_strict
from fleetledger.schema import NUMBER_TYPES, TABLES
from tests.support import model
from tests.support.session import configured
from tests.support.tables import to_multiset, make_df, read_tables, collect_tuples

KEY_DEPENDENCIES_SCHEMA = "unit bigint, key string, offers boolean"


def assert_published(before, target, applied):
    after = read_tables(target, [*TABLES, "quarantine", "set_aside"])
    rows_before = model.index_rows_by_id(before)
    rows_after = model.index_rows_by_id(after)
    inserted = {
        model.row_id(request["table_name"], request["payload"]): request["payload"]
        for request in applied
    }
    assert sum(len(after[table]) for table in TABLES) == len(rows_before) + len(
        inserted
    )
    assert all(rows_after[key] == row for key, row in rows_before.items())
    for key, payload in inserted.items():
        for column, value in rows_after[key].items():
            payload_value = (
                int(payload[column]) if column in NUMBER_TYPES else payload[column]
            )
            is_other_kind = (
                TABLES[key[0]].kind_columns.get(column, payload["kind"])
                != payload["kind"]
            )
            assert value == (None if is_other_kind else payload_value)

    requests_by_id = {
        request["request_id"]: request for request in model.requests(before, "insert")
    }
    rejected_ids = requests_by_id.keys() - {
        request["request_id"] for request in applied
    }
    assert sorted(row["request_id"] for row in after["quarantine"]) == sorted(
        rejected_ids
    )
    assert all(
        row["payload"].items() >= requests_by_id[row["request_id"]]["payload"].items()
        for row in after["quarantine"]
    )
    handled_ids = requests_by_id.keys() | {
        request["request_id"] for request in model.requests(before, "delete")
    }
    unhandled_ids = {
        request["request_id"] for request in before["write_requests"]
    } - handled_ids
    assert sorted(row["request_id"] for row in after["set_aside"]) == sorted(
        unhandled_ids
    )


@pytest.mark.parametrize("dataset", ["typical", "messy"])
def test_insert_skip_invalid_matches_sequential_inserts(
    spark, request, dataset, tmp_path
):
    folder = request.getfixturevalue(dataset)
    before = read_tables(folder)
    reasons, applied = model.simulate_inserts(before, "request_id")
    table_names = {r["request_id"]: r["table_name"] for r in before["write_requests"]}
    expected = [
        (request_id, table_names[request_id], reason is None, reason)
        for request_id, reason in reasons.items()
    ]
    assert to_multiset(
        insert_skip_invalid(spark, folder, str(tmp_path))
    ) == to_multiset(expected)
    assert_published(before, tmp_path, applied)


@pytest.mark.parametrize("dataset", ["typical", "messy"])
def test_insert_strict_matches_sequential_batch_commits(
    spark, request, dataset, tmp_path
):
    folder = request.getfixturevalue(dataset)
    before = read_tables(folder)
    reasons, applied = model.simulate_inserts(before, "batch_id")
    invalid_flags = defaultdict(list)
    for insert_request in model.requests(before, "insert"):
        invalid_flags[insert_request["batch_id"]].append(
            reasons[insert_request["request_id"]] is not None
        )
    expected = [
        (batch_id, len(flags), sum(flags), not any(flags))
        for batch_id, flags in invalid_flags.items()
    ]
    assert to_multiset(insert_strict(spark, folder, str(tmp_path))) == to_multiset(
        expected
    )
    assert_published(before, tmp_path, applied)


def admit_sequentially(dependencies):
    inserted, keys_by_unit = {}, defaultdict(list)
    for unit, key, is_insert in dependencies:
        keys_by_unit[unit].append((key, is_insert))
    for unit, unit_keys in sorted(keys_by_unit.items()):
        if all((key in inserted) != is_insert for key, is_insert in unit_keys):
            inserted.update((key, unit) for key, is_insert in unit_keys if is_insert)
    return inserted


@pytest.fixture(params=["one range", "many ranges"])
def ranges(spark, request, monkeypatch):
    """Run the test with a single range and with many small ranges.

    Small inputs fit in one range. Forcing many makes dependencies cross range boundaries, as they do at scale.
    """
    use_many_ranges = request.param == "many ranges"
    if use_many_ranges:
        monkeypatch.setattr(admission, "MAX_KEYS_PER_RANGE", 10)
    with configured(
        spark,
        {"spark.sql.adaptive.coalescePartitions.enabled": str(not use_many_ranges)},
    ):
        yield


def test_units_depending_on_two_predecessors_resolve_in_few_passes(
    spark, scratch_writes, ranges
):
    dependencies = []
    for i in range(400):
        # One chain is fully admitted; the other has a missing dependency halfway through.
        for unit, chain in ((2 * i, "whole"), (2 * i + 1, "broken")):
            dependencies += [
                (unit, f"{chain}{i}", True),
                *((unit, f"{chain}{n}", False) for n in range(i)[-2:]),
            ]
    dependencies.append((401, "never offered", False))
    assert dict(
        collect_tuples(
            admit_in_order(make_df(spark, KEY_DEPENDENCIES_SCHEMA, dependencies))
        )
    ) == admit_sequentially(dependencies)
    assert len(scratch_writes) < 25


def test_long_dependency_chains_resolve_in_few_passes(spark, scratch_writes, ranges):
    dependencies = []
    for i in range(400):
        # Three chains: fully admitted, rejected due to a missing root, and alternately rejected on key conflicts.
        dependencies += [
            (3 * i, f"good{i}", True),
            *[(3 * i, f"good{i - 1}", False)] * (i > 0),
        ]
        dependencies += [
            (3 * i + 1, f"lost{i}", True),
            (3 * i + 1, f"lost{i - 1}", False),
        ]
        dependencies += [
            (3 * i + 2, f"rival{i}", True),
            (3 * i + 2, f"rival{i + 1}", True),
        ]
    assert dict(
        collect_tuples(
            admit_in_order(make_df(spark, KEY_DEPENDENCIES_SCHEMA, dependencies))
        )
    ) == admit_sequentially(dependencies)
    assert len(scratch_writes) < 15


def test_random_dependency_graphs_match_sequential_admission(spark, ranges):
    rng = random.Random(5)
    dependencies = {}
    for unit in range(3000):
        group, position = divmod(unit, 20)
        for _ in range(rng.choice((0, 1, 1, 2)) if position > 1 else 0):
            dependencies[unit, f"{group}/{position // 2 - rng.randint(1, 2)}"] = False
        for _ in range(rng.choice((1, 1, 2))):
            dependencies[unit, f"{group}/{position // 2 + rng.randint(0, 1)}"] = True
    dependencies = [
        (unit, key, is_insert) for (unit, key), is_insert in dependencies.items()
    ]
    assert to_multiset(
        admit_in_order(make_df(spark, KEY_DEPENDENCIES_SCHEMA, dependencies))
    ) == to_multiset(admit_sequentially(dependencies).items())
