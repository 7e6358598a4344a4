from collections import Counter

import pytest

from fleetledger import Inventory, open_inventory
from fleetledger.plans.changes.datasets import create_dataset, rebuild_inventory
from fleetledger.plans.reporting.exports import REPORTS
from fleetledger.schema import SPLIT_TABLE_NAMES, SPLIT_TABLES
from fleetledger.sources.csv import read_csv
from fleetledger.sources.outputs import resolve_current_version
from tests.support import model
from tests.support.tables import to_multiset, read_tables


def split_table_name(table, row):
    return (
        SPLIT_TABLE_NAMES[table].get(row["kind"])
        if table in SPLIT_TABLE_NAMES
        else table
    )


@pytest.mark.parametrize("dataset", ["typical", "messy"])
def test_rebuild_quarantines_invalid_rows_and_their_dependents(
    spark, request, dataset, tmp_path
):
    folder = request.getfixturevalue(dataset)
    rows = model.index_rows_by_id(read_tables(folder))
    reasons = dict.fromkeys(model.find_orphans(rows), "missing_parent")
    reasons.update(
        (key, rule)
        for key, row in rows.items()
        if (rule := model.broken_rule(key[0], row))
    )
    rejected = model.spread(rows, reasons, {"restrict", "cascade", "null"})
    counts = Counter(
        (split_table_name(key[0], row), key in rejected) for key, row in rows.items()
    )
    expected = [
        (t, counts[t, False] + counts[t, True], counts[t, False], counts[t, True])
        for t in SPLIT_TABLES
    ]
    assert to_multiset(rebuild_inventory(spark, folder, str(tmp_path))) == to_multiset(
        expected
    )

    written = read_tables(tmp_path, [*SPLIT_TABLES, "quarantine"])
    for name, table in SPLIT_TABLES.items():
        valid_rows = [
            row
            for key, row in rows.items()
            if key not in rejected and split_table_name(key[0], row) == name
        ]
        assert to_multiset(written[name]) == to_multiset(
            [row[column] for column in table.columns] for row in valid_rows
        )
    quarantined = {
        (row["table_name"], tuple(row["key"])): row["reason"]
        for row in written["quarantine"]
    }
    assert quarantined == {key: reasons.get(key, "rejected_parent") for key in rejected}

    assert spark.table("mounts").count() == sum(
        len(written[name]) for name in SPLIT_TABLE_NAMES["volume_mounts"].values()
    )
    exports = {
        name: read_csv(
            spark, f"{resolve_current_version(spark, str(tmp_path))}/reports/{name}"
        )
        for name in REPORTS
    }
    assert (
        exports["container_storage_footprint"].count()
        == spark.table("mount_counts").count()
    )


def test_create_dataset_round_trips_through_split_layout_and_can_be_reset(
    spark, tiny, tmp_path
):
    create_dataset(spark, tiny, str(tmp_path))
    for table in SPLIT_TABLE_NAMES:
        assert to_multiset(open_inventory(spark, tmp_path)[table]) == to_multiset(
            open_inventory(spark, tiny)[table]
        )

    assert to_multiset(
        create_dataset(spark, Inventory(spark), str(tmp_path))
    ) == to_multiset((t, 0) for t in SPLIT_TABLES)
    assert open_inventory(spark, tmp_path)["volume_mounts"].isEmpty()


@pytest.mark.parametrize(
    "spelling", ["{0}", "{0}/", "file://{0}", "{0}/inside", "{0}/..", "{0}/x/../."]
)
def test_rebuild_rejects_target_overlapping_input(spark, messy, spelling):
    with pytest.raises(ValueError, match="overlaps the input"):
        rebuild_inventory(spark, messy, spelling.format(messy))
