from collections import defaultdict

from fleetledger.catalog import read_reference_sql, jobs
from fleetledger.plans.integrity.offered import check_ranges, check_type_bounds
from fleetledger.plans.integrity.scorecard import audit_scorecard
from fleetledger.plans.integrity.stored import domain_violations
from fleetledger.schema import TABLES
from fleetledger.sources.outputs import resolve_current_version
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    make_inventory,
    read_tables,
    collect_tuples,
)

DEPLOYMENT_KEY_SQL = "'deployments', deployment_name || '|' || environment"
FINDINGS = {
    "check_foreign_keys": ("table_name, row_key", "true"),
    "domain_violations": ("table_name, row_key", "true"),
    "participation_violations": ("table_name, row_key", "true"),
    "deployment_cycles": (DEPLOYMENT_KEY_SQL, "true"),
    "deployment_forks": (DEPLOYMENT_KEY_SQL, "is_stored"),
    "reconcile_service_counts": (DEPLOYMENT_KEY_SQL, "drift != 0"),
    "reconcile_replica_counts": ("'services', service_name", "drift != 0"),
    **{
        f"{kind}_mount_violations": (
            f"'volume_mounts', concat_ws('|', container_name, service_name, '{kind}', volume_name)",
            "true",
        )
        for kind in ("local", "distributed")
    },
}


def test_scorecard_writes_and_counts_findings_from_all_audits(spark, messy, tmp_path):
    scores = audit_scorecard(spark, messy, str(tmp_path))
    findings = spark.read.parquet(
        f"{resolve_current_version(spark, str(tmp_path))}/findings.parquet"
    )
    expected_sql = " UNION ALL ".join(
        f"SELECT '{audit}' AS audit, {select_list} FROM ({read_reference_sql(jobs()[audit])}) WHERE {condition}"
        for audit, (select_list, condition) in FINDINGS.items()
    )
    assert_matches_sql(
        findings.select("audit", "table_name", "row_key"), expected_sql, messy
    )

    keys = defaultdict(list)
    for table, key in collect_tuples(findings.select("table_name", "key")):
        keys[table].append(tuple(key))
    row_counts = {
        table: len(rows) for table, rows in read_tables(messy, TABLES).items()
    }
    invalid_counts = {table: len(set(keys[table])) for table in TABLES}
    assert to_multiset(scores) == to_multiset(
        (
            t,
            row_counts[t],
            len(keys[t]),
            invalid_counts[t],
            invalid_counts[t] / row_counts[t],
        )
        for t in TABLES
    )


def test_allowed_values_can_be_overridden(spark):
    states = ["running", "Stopped", "killed", "Killed", "stopped\n"]
    inventory = make_inventory(
        spark,
        containers=[(str(n), state, "n", "web") for n, state in enumerate(states)],
    )
    violations = domain_violations(
        spark, inventory, allowed={("containers", "state"): ["STOPPED", "killed"]}
    )
    assert to_multiset(violations.select("bad_value")) == to_multiset(
        [("running",), ("Killed",), ("stopped\n",)]
    )


def test_numeric_strings_are_validated_for_type_and_range(spark):
    # Synthetic examples of corrupted numeric strings.
    malformed = [
        "",
        "2.5",
        "1e3",
        "１２",
        "1\n",
        "\t1",
        "+",
        "1 1",
        "32768",
        "-32769",
        "9" * 20_000,
    ]
    too_small = ["0", "-0", " -32768 "]
    valid = [" +007 ", "32767", "0" * 100 + "1", None]
    requests = [
        {
            "request_id": request_id,
            "op": "insert",
            "table_name": "services",
            "payload": {"num_replicas": text},
        }
        for request_id, text in enumerate(malformed + too_small + valid)
    ]
    inventory = make_inventory(spark, write_requests=requests * 2)
    violations = check_type_bounds(spark, inventory).select("request_id", "num_chars")
    assert to_multiset(violations) == to_multiset(
        (request_id, len(text)) for request_id, text in enumerate(malformed)
    )
    assert to_multiset(
        check_ranges(spark, inventory).select("bad_value")
    ) == to_multiset((text,) for text in too_small)
