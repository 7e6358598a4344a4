"""SQL expressions for the schema's row constraints and keys, over inventory rows or flattened write requests.

Validating a request takes about eighty conditions, which are much cheaper to pass to Spark as one SQL
string than as separate Column objects. Only names from the schema are interpolated into the SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from fleetledger.schema import (
    DEFAULT_MAX_LENGTH,
    VOLUME_KINDS,
    MAX_LENGTHS,
    NUMBER_TYPES,
    OPTIONAL_COLUMNS,
    PAYLOAD_COLUMNS,
    TABLES,
    ForeignKey,
)

# Listed in order of precedence, for rows that violate multiple rules.
ROW_RULES = ("not_null", "length", "integer", "range")


class Check(NamedTuple):
    """A validation check. `fails` is a SQL predicate that is true when `column` violates `rule`."""

    rule: str
    column: str
    fails: str


def safe_cast_sql(column: str) -> str:
    """Return SQL that casts a string column to its schema type.

    Numeric casts yield null unless the value is ASCII digits with an optional sign and fits the type.
    """
    if column not in NUMBER_TYPES:
        return column
    return rf"if({column} RLIKE r'\A *[+-]?[0-9]+ *\z', try_cast({column} AS {NUMBER_TYPES[column]}), NULL)"


def build_table_checks(table: str) -> list[Check]:
    """Build the validation checks for a typed row of `table`."""
    return [
        Check(rule, column, f"{_column_applies_sql(table, column)} AND {violation}")
        for rule in ROW_RULES
        for column in TABLES[table].columns
        if (violation := _violation_sql(rule, column, value=column))
    ]


def build_request_checks(rules: Iterable[str] = ROW_RULES) -> list[Check]:
    """Build the checks for a write request's string fields. Each applies only if the target table has the column."""
    return [
        Check(rule, column, f"({_request_has_column_sql(column)}) AND {violation}")
        for rule in rules
        for column in PAYLOAD_COLUMNS
        if (violation := _violation_sql(rule, column, value=safe_cast_sql(column)))
    ]


def first_failed_rule_sql(checks: Iterable[Check]) -> str:
    """Return SQL for the rule name of the first failing check, or null if none fails."""
    return (
        "CASE "
        + " ".join(f"WHEN {check.fails} THEN '{check.rule}'" for check in checks)
        + " END"
    )


def key_sql(table: str) -> str:
    """Return SQL for a row's primary key as an array, so that keys have the same type across tables."""
    return f"array({', '.join(TABLES[table].key)})"


def request_key_sql(tables: Iterable[str] = TABLES) -> str:
    """Return SQL for a request's primary key (see `key_sql`), or null if its target table is not in `tables`."""
    return (
        "CASE table_name "
        + " ".join(f"WHEN '{table}' THEN {key_sql(table)}" for table in tables)
        + " END"
    )


def parent_key_sql(foreign_key: ForeignKey) -> str:
    """Return SQL for the referenced parent key, or null if the foreign key is not enforced for the row."""
    all_not_null = " AND ".join(f"{value} IS NOT NULL" for value in foreign_key.values)
    return f"if({all_not_null}, array({', '.join(foreign_key.values)}), NULL)"


def _violation_sql(rule: str, column: str, value: str) -> str | None:
    if rule == "not_null" and column not in OPTIONAL_COLUMNS:
        return f"{column} IS NULL"
    if rule == "length" and column not in NUMBER_TYPES:
        return (
            f"length(rtrim({column})) > {MAX_LENGTHS.get(column, DEFAULT_MAX_LENGTH)}"
        )
    if rule == "integer" and column in NUMBER_TYPES:
        return f"{column} IS NOT NULL AND {value} IS NULL"
    if rule == "range" and column in NUMBER_TYPES:
        return f"{value} < 1"
    if rule == "range" and column == "kind":
        return f"kind NOT IN {VOLUME_KINDS}"
    return None


def _column_applies_sql(table: str, column: str) -> str:
    kind = TABLES[table].kind_columns.get(column)
    return "true" if kind is None else f"kind = '{kind}'"


def _request_has_column_sql(column: str) -> str:
    table_names = [name for name, table in TABLES.items() if column in table.columns]
    return " OR ".join(
        f"(table_name = '{name}' AND {_column_applies_sql(name, column)})"
        for name in table_names
    )
