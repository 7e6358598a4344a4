"""The schema's rules applied one row at a time in plain Python, to hold the bulk jobs against."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

from fleetledger.schema import TABLES
from tests.support.tables import Rows, Tables

RowId = tuple[str, tuple]

LENGTH_LIMITS = {
    "physical_path": 255,
    "mount_path": 255,
    "password_hash": 60,
    "ip_address": 15,
    "server_ip": 15,
}
BIT_WIDTHS = {"num_replicas": 16, "num_services": 16, "size_kb": 32}


def row_id(table: str, row: dict) -> RowId:
    return table, tuple(row.get(column) for column in TABLES[table].key)


def index_rows_by_id(tables: Tables) -> dict[RowId, dict]:
    return {
        row_id(table, row): row for table in TABLES for row in tables.get(table, ())
    }


def parents(table: str, row: dict) -> list[tuple[RowId, str]]:
    """The rows that `row` refers to, each with what happens to it when that one is deleted."""
    row = defaultdict(lambda: None, row)
    service = ("services", (row["service_name"],), "cascade")
    developer = ("developers", (row["developer"],), "restrict")
    named = {
        "services": [developer],
        "deployments": [
            developer,
            (
                "deployments",
                (row["prev_deployment_name"], row["prev_environment"]),
                "null",
            ),
        ],
        "deployed_services": [
            service,
            ("deployments", (row["deployment_name"], row["environment"]), "cascade"),
        ],
        "nodes": [("admins", (row["admin_username"],), "restrict")],
        "containers": [service, ("nodes", (row["hostname"],), "restrict")],
        "storage_volumes": (
            [("nodes", (row["hostname"],), "cascade")] if row["kind"] == "local" else []
        ),
        "volume_mounts": [
            ("containers", (row["container_name"], row["service_name"]), "cascade"),
            ("storage_volumes", (row["volume_name"], row["kind"]), "cascade"),
        ],
        "distributed_allocations": [
            ("nodes", (row["hostname"],), "cascade"),
            ("storage_volumes", (row["volume_name"], "distributed"), "cascade"),
        ],
    }.get(table, [])
    return [((parent, key), action) for parent, key, action in named if None not in key]


def broken_rule(table: str, row: dict) -> str | None:
    only_for = (
        {"hostname": "local", "server_ip": "global"}
        if table == "storage_volumes"
        else {}
    )
    columns = [
        c
        for c in TABLES[table].columns
        if c not in only_for or only_for[c] == row.get("kind")
    ]
    if any(row.get(c) is None for c in columns if not c.startswith("prev_")):
        return "not_null"
    texts = {
        c: row[c] for c in columns if c not in BIT_WIDTHS and row.get(c) is not None
    }
    if any(
        len(text.rstrip(" ")) > (3 if c == "permissions" else LENGTH_LIMITS.get(c, 64))
        for c, text in texts.items()
    ):
        return "length"
    for column in BIT_WIDTHS.keys() & set(columns):
        text, bound = str(row[column]), 2 ** (BIT_WIDTHS[column] - 1)
        if (
            not re.fullmatch(r" *[+-]?[0-9]+ *", text)
            or not -bound <= int(text) < bound
        ):
            return "integer"
        if int(text) < 1:
            return "range"
    return (
        None
        if texts.get("kind", "local") in ("local", "global", "distributed")
        else "range"
    )


def requests(tables: Tables, op: str) -> Rows:
    once = {
        r["request_id"]: {**r, "payload": r["payload"] or {}}
        for r in tables["write_requests"]
    }
    return [
        r
        for _, r in sorted(once.items())
        if r["op"] == op and r["table_name"] in TABLES
    ]


def simulate_inserts(tables: Tables, unit: str) -> tuple[dict[int, str | None], Rows]:
    """Each insert request's reason for being bad, and the requests that end up applied."""
    existing = set(index_rows_by_id(tables))
    reasons = {}
    applied = []
    units = defaultdict(list)
    for request in requests(tables, "insert"):
        units[request[unit]].append(request)
    for _, members in sorted(units.items()):
        offered = Counter(
            row_id(request["table_name"], request["payload"]) for request in members
        )
        for request in members:
            table, row = request["table_name"], request["payload"]
            reason = broken_rule(table, row)
            if not reason and (
                row_id(table, row) in existing or offered[row_id(table, row)] > 1
            ):
                reason = "duplicate_key"
            if not reason and any(
                p not in existing and p not in offered for p, _ in parents(table, row)
            ):
                reason = "missing_parent"
            reasons[request["request_id"]] = reason
        if not any(reasons[request["request_id"]] for request in members):
            existing.update(offered)
            applied.extend(members)
    return reasons, applied


def spread(
    rows: dict[RowId, dict], seeds: Iterable[RowId], actions: set[str]
) -> set[RowId]:
    """The seeds and all rows that depend on them through foreign keys with these delete actions."""
    children = defaultdict(list)
    for child, row in rows.items():
        for parent, action in parents(child[0], row):
            if action in actions:
                children[parent].append(child)
    return set(shortest_path_lengths(children, seeds))


def simulate_deletes(tables: Tables) -> tuple[set[RowId], set[RowId], set[RowId]]:
    """The rows that the delete requests name, those refused, and all that are removed."""
    rows = index_rows_by_id(tables)
    named = {
        row_id(r["table_name"], r["payload"]) for r in requests(tables, "delete")
    } & rows.keys()
    in_use = {
        p
        for (table, _), row in rows.items()
        for p, action in parents(table, row)
        if action == "restrict"
    }
    return named, named & in_use, spread(rows, named - in_use, {"cascade"})


def find_orphans(rows: dict[RowId, dict]) -> set[RowId]:
    return {
        child
        for child, row in rows.items()
        if any(p not in rows for p, _ in parents(child[0], row))
    }


def find_misplaced_mounts(tables: Tables) -> set[RowId]:
    """Local and distributed mounts of stored containers whose volume is not on the container's node."""
    hosts = {
        (c["container_name"], c["service_name"]): c["hostname"]
        for c in tables["containers"]
    }
    places = {
        ("local", v["volume_name"], v["hostname"])
        for v in tables["storage_volumes"]
        if v["kind"] == "local"
    }
    places |= {
        ("distributed", a["volume_name"], a["hostname"])
        for a in tables["distributed_allocations"]
    }
    return {
        row_id("volume_mounts", mount)
        for mount in tables["volume_mounts"]
        if mount["kind"] in ("local", "distributed")
        and (host := hosts.get((mount["container_name"], mount["service_name"])))
        is not None
        and (mount["kind"], mount["volume_name"], host) not in places
    }


def shortest_path_lengths(
    successors: dict, sources: Iterable[Hashable]
) -> dict[Hashable, int]:
    found = dict.fromkeys(sources, 0)
    queue = list(found)
    for vertex in queue:
        for successor in successors.get(vertex, ()):
            if successor not in found:
                found[successor] = found[vertex] + 1
                queue.append(successor)
    return found


def groups(
    members: Iterable[Hashable], ties: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Each member's connected group, given (member, hub) pairs."""
    neighbours = defaultdict(list)
    for member, hub in ties:
        neighbours["member", member].append(("hub", hub))
        neighbours["hub", hub].append(("member", member))
    found: dict[Hashable, frozenset] = {}
    for member in members:
        if member not in found:
            group = frozenset(
                name
                for role, name in shortest_path_lengths(
                    neighbours, [("member", member)]
                )
                if role == "member"
            )
            found.update(dict.fromkeys(group, group))
    return found
