"""Exports may contain duplicate rows in the two link tables. Jobs that treat links as sets are unaffected."""

import pytest

from fleetledger import open_inventory
from fleetledger.catalog import read_reference_sql, jobs
from tests.support.tables import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "check_foreign_keys",
        "check_primary_keys",
        "co_deployed_services",
        "deployment_service_diff",
        "distributed_mount_violations",
        "eligible_mounts",
        "relocation_options",
        "similar_deployments",
        "stream_checked_mounts",
    ],
)
def test_duplicate_links_do_not_affect_results(spark, messy, name):
    inventory = open_inventory(spark, messy)
    link_tables = {
        table: inventory[table]
        for table in ("deployed_services", "distributed_allocations")
    }
    with_duplicates = inventory.replace(
        **{table: df.union(df.sample(0.5, seed=1)) for table, df in link_tables.items()}
    )
    assert_matches_sql(
        jobs()[name](spark, with_duplicates), read_reference_sql(jobs()[name]), messy
    )
