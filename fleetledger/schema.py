"""Declarative definitions of the inventory's table schemas, primary keys and foreign keys.

Reading, validation, ingestion and delete propagation are all driven by these declarations.

An inventory has two possible layouts. The *merged* layout (`TABLES`) has ten tables and uses a `kind`
discriminator column for volumes and mounts. The *split* layout (`SPLIT_TABLES`) has fourteen, with one
table per kind.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

VOLUME_KINDS = ("local", "global", "distributed")

# Composite keys. The individual columns are not unique, so always join and group on the full key.
CONTAINER_KEY = ("container_name", "service_name")
DEPLOYMENT_KEY = ("deployment_name", "environment")
PREVIOUS_DEPLOYMENT_KEY = ("prev_deployment_name", "prev_environment")
VOLUME_KEY = ("kind", "volume_name")
MOUNT_KEY = (*CONTAINER_KEY, *VOLUME_KEY)
ALLOCATION_KEY = ("hostname", "volume_name")

# A column name has the same type and limit in every table. All non-numeric columns are strings.
NUMBER_TYPES = {
    "num_replicas": "smallint",
    "num_services": "smallint",
    "size_kb": "int",
}
MAX_COUNTER = 32767
DEFAULT_MAX_LENGTH = 64
MAX_LENGTHS = {
    "physical_path": 255,
    "mount_path": 255,
    "password_hash": 60,
    "ip_address": 15,
    "server_ip": 15,
    "permissions": 3,
}
OPTIONAL_COLUMNS = frozenset(PREVIOUS_DEPLOYMENT_KEY)


@dataclass(frozen=True)
class Table:
    """A table's columns, in storage order, and primary key. `kind_columns` apply only to rows of one kind."""

    columns: tuple[str, ...]
    key: tuple[str, ...]
    kind_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {NUMBER_TYPES.get(column, 'string')}" for column in self.columns
        )

    def of_kind(self, kind: str) -> Table:
        """Return the split-layout table definition for the given kind."""
        columns = tuple(
            c
            for c in self.columns
            if c != "kind" and self.kind_columns.get(c, kind) == kind
        )
        return Table(columns, tuple(c for c in self.key if c != "kind"))


TABLES = {
    "admins": Table(("username", "password_hash"), key=("username",)),
    "developers": Table(("username", "password_hash", "seniority"), key=("username",)),
    "services": Table(
        ("service_name", "image", "num_replicas", "developer"), key=("service_name",)
    ),
    "deployments": Table(
        (
            "deployment_name",
            "outcome",
            "environment",
            "num_services",
            "developer",
            *PREVIOUS_DEPLOYMENT_KEY,
        ),
        key=DEPLOYMENT_KEY,
    ),
    "deployed_services": Table(
        ("service_name", *DEPLOYMENT_KEY), key=("service_name", *DEPLOYMENT_KEY)
    ),
    "nodes": Table(
        ("hostname", "ip_address", "state", "os", "admin_username"), key=("hostname",)
    ),
    "containers": Table(
        ("container_name", "state", "hostname", "service_name"), key=CONTAINER_KEY
    ),
    "storage_volumes": Table(
        ("volume_name", "kind", "size_kb", "physical_path", "hostname", "server_ip"),
        key=("volume_name", "kind"),
        kind_columns={"hostname": "local", "server_ip": "global"},
    ),
    "volume_mounts": Table((*MOUNT_KEY, "mount_path", "permissions"), key=MOUNT_KEY),
    "distributed_allocations": Table(ALLOCATION_KEY, key=ALLOCATION_KEY),
}

# Merged table name -> kind -> split-layout table name.
SPLIT_TABLE_NAMES = {
    "storage_volumes": {kind: f"{kind}_volumes" for kind in VOLUME_KINDS},
    "volume_mounts": {kind: f"{kind}_mounts" for kind in VOLUME_KINDS},
}
SPLIT_TABLES = {
    **{name: table for name, table in TABLES.items() if name not in SPLIT_TABLE_NAMES},
    **{
        split_name: TABLES[name].of_kind(kind)
        for name, split_names in SPLIT_TABLE_NAMES.items()
        for kind, split_name in split_names.items()
    },
}
ALL_TABLES = {**TABLES, **SPLIT_TABLES}


class OnDelete(Enum):
    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint. `values` are SQL expressions over a child row, in the parent's key order.

    The constraint is not checked on rows where any of these expressions is null.
    """

    child: str
    values: tuple[str, ...]
    parent: str
    on_delete: OnDelete


FOREIGN_KEYS = (
    ForeignKey("services", ("developer",), "developers", OnDelete.RESTRICT),
    ForeignKey("deployments", ("developer",), "developers", OnDelete.RESTRICT),
    ForeignKey(
        "deployments", PREVIOUS_DEPLOYMENT_KEY, "deployments", OnDelete.SET_NULL
    ),
    ForeignKey("deployed_services", ("service_name",), "services", OnDelete.CASCADE),
    ForeignKey("deployed_services", DEPLOYMENT_KEY, "deployments", OnDelete.CASCADE),
    ForeignKey("nodes", ("admin_username",), "admins", OnDelete.RESTRICT),
    ForeignKey("containers", ("service_name",), "services", OnDelete.CASCADE),
    ForeignKey("containers", ("hostname",), "nodes", OnDelete.RESTRICT),
    ForeignKey(
        "storage_volumes",
        ("if(kind = 'local', hostname, NULL)",),
        "nodes",
        OnDelete.CASCADE,
    ),
    ForeignKey("volume_mounts", CONTAINER_KEY, "containers", OnDelete.CASCADE),
    ForeignKey(
        "volume_mounts", ("volume_name", "kind"), "storage_volumes", OnDelete.CASCADE
    ),
    ForeignKey("distributed_allocations", ("hostname",), "nodes", OnDelete.CASCADE),
    ForeignKey(
        "distributed_allocations",
        ("volume_name", "'distributed'"),
        "storage_volumes",
        OnDelete.CASCADE,
    ),
)

# A write request's payload has one nullable string field for every column name in the inventory.
PAYLOAD_COLUMNS = tuple(
    dict.fromkeys(column for table in TABLES.values() for column in table.columns)
)

FEEDS = {
    "container_changes": (
        "change_id bigint, changed_at timestamp, logged_at timestamp, op string, "
        "container_name string, service_name string, hostname string, state string"
    ),
    "write_requests": (
        "request_id bigint, batch_id bigint, sent_at timestamp, op string, table_name string, "
        f"payload struct<{', '.join(f'{column}: string' for column in PAYLOAD_COLUMNS)}>"
    ),
}
