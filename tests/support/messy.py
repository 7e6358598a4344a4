"""Generate a small random inventory with frequent edge cases and data quality issues.

All names, password hashes and corrupted values are synthetic. Only the inventory's input guarantees hold:
primary keys are unique, required columns are non-null, and rows sharing an ID are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from fleetledger.schema import VOLUME_KINDS, NUMBER_TYPES, TABLES
from tests.support.tables import Rows, Tables

START = datetime(2025, 3, 3, tzinfo=UTC)
EDGE_CASE_SUFFIXES = (" ", "\n", ', "x"', "\\", "|y", "é", "é", "😀", "～", "%", "'")
ENVIRONMENTS = (
    "sviluppo",
    "test",
    "test",
    "produzione",
    "produzione",
    "Test",
    "produzione ",
)
OUTCOMES = ("failed",) * 5 + ("success",) * 4 + ("running", "FAILED", "failed ")
CONTAINER_STATES = ("running",) * 5 + (
    "dead",
    "dead",
    "created",
    "paused",
    "Running",
    "stopped",
    "",
)
PERMISSIONS = ("r--",) * 6 + (
    "rw-",
    "rw-",
    "rwx",
    "-w-",
    "r-x",
    "R--",
    "ro",
    "",
    "wr-",
    "r-- ",
)
PATHS = (
    "/",
    "/data",
    "/data/",
    "/data2",
    "/data/db",
    "/data//db",
    "/d_ta/db",
    "data",
    "",
    "/x/y/z",
    "/x/%",
)
ADDRESSES = (
    "10.0.0.1",
    "255.255.255.255",
    "10.0.0.256",
    "10.00.0.1",
    "10.0.0.1\n",
    " 10.0.0.1",
    "١.2.3.4",
    "",
)
IMAGES = (
    "web",
    "web:1",
    "web:latest",
    "hub:5000/web",
    "hub:5000/web:2@sha:ab",
    "a/b:c:d",
    "web:",
    "@x",
    "w\n:1",
)
EDGE_CASE_NUMBERS = (
    "0",
    "-3",
    "-0",
    " +007 ",
    "32768",
    "2147483648",
    "-40000",
    "2.5",
    "1e3",
    "",
    "１２",
    "4\n",
    "\t4",
)


def make_messy_tables(seed: int) -> Tables:
    generator = _MessyDataGenerator(random.Random(seed))
    sizes = dict(zip(TABLES, (4, 8, 25, 120, 450, 24, 130, 70, 330, 90), strict=True))
    for table, size in sizes.items():
        for _ in range(size):
            generator.remember(table, generator.row(table))
    generator.tie_loops()
    snapshot = {table: list(rows.values()) for table, rows in generator.known.items()}
    return {
        **snapshot,
        "container_changes": generator.changes(900),
        "write_requests": generator.requests(350),
    }


class _MessyDataGenerator:
    def __init__(self, rng: random.Random):
        self.dice = rng
        self.known: dict[str, dict[tuple, dict]] = {table: {} for table in TABLES}

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def name(self, prefix: str, cardinality: int) -> str:
        suffix = self.dice.choice(EDGE_CASE_SUFFIXES) if self.chance(0.2) else ""
        return f"{prefix}{self.dice.randrange(cardinality)}{suffix}"

    def remember(self, table: str, row: dict) -> None:
        self.known[table].setdefault(
            tuple(row[column] for column in TABLES[table].key), row
        )

    def parent(self, table: str, last_n: int = 0) -> tuple:
        """Sample an existing key, skewed towards earlier rows, or occasionally return a dangling foreign key."""
        keys = list(self.known[table])[-last_n:]
        if not keys or self.chance(0.04):
            return (
                self.name("ghost", 3),
                *(keys[0][1:] if keys else ("test",) * (len(TABLES[table].key) - 1)),
            )
        return keys[int(len(keys) * self.dice.random() ** 1.5)]

    def row(self, table: str) -> dict:
        choice = self.dice.choice
        values = {
            "admins": lambda: (self.name("user", 9), "made-up-hash"),
            "developers": lambda: (
                self.name("user", 20),
                "made-up-hash",
                choice(("senior", "senior", "Senior", "")),
            ),
            "services": lambda: (
                self.name("svc", 60),
                choice(IMAGES),
                self.count(),
                *self.parent("developers"),
            ),
            "deployments": self.deployment,
            "deployed_services": lambda: (
                *self.parent("services", choice((0, 6, 6))),
                *self.parent("deployments"),
            ),
            "nodes": self.node,
            "containers": self.container,
            "storage_volumes": self.volume,
            "volume_mounts": self.mount,
            "distributed_allocations": lambda: (
                *self.parent("nodes"),
                self.parent("storage_volumes")[0],
            ),
        }[table]()
        return dict(zip(TABLES[table].columns, values, strict=True))

    def count(self) -> int:
        return (
            self.dice.choice((0, -1, 32767))
            if self.chance(0.03)
            else self.dice.randint(1, 6)
        )

    def deployment(self) -> tuple:
        prev_name, prev_environment = self.parent(
            "deployments", self.dice.choice((1, 1, 1, 1, 4, 0))
        )
        prev_key = self.dice.choices(
            ((prev_name, prev_environment), (None, None), (prev_name, None)), (30, 2, 1)
        )[0]
        outcome = self.dice.choice(OUTCOMES)
        environment = self.dice.choice(ENVIRONMENTS)
        return (
            self.name("rel", 90),
            outcome,
            environment,
            self.count(),
            *self.parent("developers"),
            *prev_key,
        )

    def node(self) -> tuple:
        state = self.dice.choice(
            ("Ready",) * 5 + ("Drain", "Drain", "Drain", "Down", "ready", "Up")
        )
        return (
            self.name("node", 60),
            self.dice.choice(ADDRESSES),
            state,
            self.name("os", 2),
            *self.parent("admins"),
        )

    def container(self) -> tuple:
        node_key = self.parent("nodes", 16)
        return (
            self.name("box", 25),
            self.dice.choice(CONTAINER_STATES),
            *node_key,
            *self.parent("services"),
        )

    def volume(self) -> tuple:
        kind = "Local" if self.chance(0.03) else self.dice.choice(VOLUME_KINDS)
        size = self.dice.choice(
            (0, 1, 10, 10, 512, 4096, 2**31 - 1, 2**31 - 1, self.dice.randrange(10**6))
        )
        host = (
            self.parent("nodes")[0]
            if self.chance(0.9 if kind == "local" else 0.2)
            else None
        )
        server_ip = (
            self.dice.choice(ADDRESSES)
            if self.chance(0.9 if kind == "global" else 0.2)
            else None
        )
        return (
            self.name("vol", 45),
            kind,
            size,
            self.dice.choice(PATHS),
            host,
            server_ip,
        )

    def mount(self) -> tuple:
        container, (volume, kind) = self.parent("containers"), self.parent(
            "storage_volumes"
        )
        host = self.known["storage_volumes"].get((volume, kind), {}).get("hostname")
        colocated_containers = [
            key
            for key, row in self.known["containers"].items()
            if row["hostname"] == host
        ]
        if colocated_containers and self.chance(0.7):
            container = self.dice.choice(colocated_containers)
        return (
            *container,
            kind,
            volume,
            self.dice.choice(PATHS),
            self.dice.choice(PERMISSIONS),
        )

    def tie_loops(self) -> None:
        """Create deployment cycles of several lengths, some with only failed outcomes. Other chains lead into them."""
        deployments = list(self.known["deployments"].values())
        for start, length, outcome in (
            (5, 1, "failed"),
            (20, 2, None),
            (40, 5, "failed"),
            (60, 9, None),
        ):
            cycle = deployments[start : start + length]
            for row, previous in zip(cycle, cycle[-1:] + cycle[:-1], strict=True):
                row.update(
                    prev_deployment_name=previous["deployment_name"],
                    prev_environment=previous["environment"],
                )
                row["outcome"] = outcome or row["outcome"]

    def changes(self, count: int) -> Rows:
        rows = []
        for change_id in self.dice.sample(range(10 * count), count):
            name, service = self.parent("containers", self.dice.choice((3, 12, 0)))
            op = self.dice.choice(
                ("create", "create", "delete", "DELETE") + ("update",) * 8
            )
            changed_at = START + timedelta(
                seconds=150 * self.dice.randrange(70) + self.dice.choice((0, 0, 0, 20))
            )
            changed_at += timedelta(microseconds=self.chance(0.1))
            row = {
                "changed_at": changed_at,
                "op": op,
                "container_name": name,
                "service_name": service,
                "hostname": self.parent("nodes")[0],
                "state": self.dice.choice(CONTAINER_STATES + ("dead",) * 4),
            }
            row = {
                column: None if self.chance(0.05) else value
                for column, value in row.items()
            }
            delay = timedelta(seconds=self.dice.choice((1, 1, 600, 601, 250_000)))
            rows.append(
                {**row, "change_id": change_id, "logged_at": changed_at + delay}
            )
        return self.as_delivered(rows)

    def requests(self, num_batches: int) -> Rows:
        rows: Rows = []
        for batch_id in range(num_batches):
            for _ in range(self.dice.choice((1, 1, 2, 3, 5))):
                table = self.dice.choice(
                    [
                        *TABLES,
                        "deployments",
                        "deployments",
                        "volume_mounts",
                        "volume_mounts",
                    ]
                )
                op = self.dice.choices(
                    ("insert", "delete", "INSERT", None), (40, 5, 1, 1)
                )[0]
                reuse_existing = op == "delete" or self.chance(0.2)
                last_n = 0 if op == "delete" else self.dice.choice((0, 3, 3))
                row = (
                    self.known[table].get(self.parent(table, last_n))
                    if reuse_existing
                    else None
                )
                row = row or self.row(table)
                self.remember(table, row)
                rows.append(self.request(batch_id, op, table, row))
                for _ in range(self.dice.randrange(4) if table == "deployments" else 0):
                    link = {**row, "service_name": self.parent("services")[0]}
                    rows.append(
                        self.request(batch_id, "insert", "deployed_services", link)
                    )
        # Jitter the order before assigning IDs so that some child rows precede their parents.
        rows = [
            row
            for _, row in sorted(
                enumerate(rows), key=lambda entry: entry[0] + self.dice.gauss(0, 0.7)
            )
        ]
        return self.as_delivered(
            [{**row, "request_id": 3 * index} for index, row in enumerate(rows)]
        )

    def request(self, batch_id: int, op: str | None, table: str, row: dict) -> dict:
        payload = {
            column: None if value is None else str(value)
            for column, value in row.items()
        }
        if self.chance(0.12):
            column = self.dice.choice([*payload, "os"])
            payload[column] = self.dice.choice(
                (None, None, "😀" * 64, "x" * 65, "x" * 300, "r--" + " " * 300)
            )
        for column in payload.keys() & NUMBER_TYPES.keys():
            payload[column] = (
                self.dice.choice(EDGE_CASE_NUMBERS)
                if self.chance(0.12)
                else payload[column]
            )
        return {
            "batch_id": batch_id,
            "sent_at": START,
            "op": op,
            "table_name": (
                self.dice.choice((None, "networks")) if self.chance(0.02) else table
            ),
            "payload": None if self.chance(0.01) else payload,
        }

    def as_delivered(self, rows: Rows) -> Rows:
        """Duplicate some rows and shuffle to simulate out-of-order, at-least-once delivery."""
        rows = rows + self.dice.sample(rows, len(rows) // 10)
        self.dice.shuffle(rows)
        return rows
