"""Traverse the inventory as a graph of rows linked by foreign keys.

A row key consists of `table_name` and `key` (the primary key as an array), so one DataFrame can identify rows
from any table. Row key DataFrames are small relative to the tables. They are unpacked before joining, so a
table is always joined on its native columns and only its key columns are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from fleetledger.functions.rules import key_sql, parent_key_sql
from fleetledger.operators.chains import fold_to_end
from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import (
    find_missing_keys,
    among,
    with_match_flag,
    without,
)
from fleetledger.schema import FOREIGN_KEYS, TABLES, ForeignKey
from fleetledger.sources.inventory import Inventory
from fleetledger.sources.scratch import ScratchTable, materialize

ROW_ID_COLUMNS = ("table_name", "key")


def to_row_keys(df: DataFrame, table: str, *extra_exprs: str) -> DataFrame:
    """Convert the key columns of `table` to row keys (`table_name`, `key`), also selecting any SQL `extra_exprs`."""
    return df.selectExpr(
        f"'{table}' AS table_name", f"{key_sql(table)} AS key", *extra_exprs
    )


def from_row_keys(row_keys: DataFrame, table: str, *extra_exprs: str) -> DataFrame:
    """Unpack the row keys that belong to `table` into its key columns, also selecting any SQL `extra_exprs`."""
    key_exprs = (
        f"key[{index}] AS {column}" for index, column in enumerate(TABLES[table].key)
    )
    return row_keys.filter(f"table_name = '{table}'").selectExpr(
        *key_exprs, *extra_exprs
    )


def filter_existing_keys(
    inventory: Inventory, row_keys: DataFrame, tables: Iterable[str] = TABLES
) -> DataFrame:
    """Return the row keys that exist in the inventory. `row_keys` must be distinct and is read once per table."""
    return union_all(
        to_row_keys(
            among(
                inventory[table],
                from_row_keys(row_keys, table),
                TABLES[table].key,
                unique=True,
            ),
            table,
        )
        for table in tables
    ).distinct()


def exclude_rows_by_key(
    inventory: Inventory, table: str, row_keys: DataFrame
) -> DataFrame:
    """Return the rows of `table` whose key is not in `row_keys`."""
    return without(
        inventory[table], from_row_keys(row_keys, table), TABLES[table].key
    ).selectExpr(*TABLES[table].columns)


def find_referencing_rows(
    inventory: Inventory, row_keys: DataFrame, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return the keys of rows that reference `row_keys`, with the referenced `parent_table` and `parent_key`."""
    return union_all(
        _links(inventory, fk, from_row_keys(row_keys, fk.parent)) for fk in foreign_keys
    )


def find_referenced_keys(
    inventory: Inventory, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return the distinct row keys referenced through `foreign_keys`, whether or not those rows exist."""
    referenced_keys = union_all(
        inventory[fk.child].selectExpr(
            f"'{fk.parent}' AS table_name", f"{parent_key_sql(fk)} AS key"
        )
        for fk in foreign_keys
    )
    return referenced_keys.filter("key IS NOT NULL").distinct()


def find_orphan_rows(inventory: Inventory) -> DataFrame:
    """Return the keys of rows that reference a missing parent, with its `parent_table` and `parent_key`."""
    parent_tables = dict.fromkeys(fk.parent for fk in FOREIGN_KEYS)
    missing_parents = materialize(
        union_all(_find_missing_parents(inventory, table) for table in parent_tables)
    )
    return find_referencing_rows(inventory, missing_parents, FOREIGN_KEYS).distinct()


def expand_to_dependents(
    inventory: Inventory, row_keys: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return `row_keys` plus the keys of all rows that transitively depend on them through `foreign_keys`.

    Tables are visited in topological order, so each foreign key is followed once. The result is deduplicated.
    """
    visited = ScratchTable(row_keys.select(*ROW_ID_COLUMNS))
    for tables in _iter_topological_levels(foreign_keys):
        level_fks = [fk for fk in foreign_keys if fk.child in tables]
        if cross_table_fks := [fk for fk in level_fks if fk.parent != fk.child]:
            visited.append(
                find_referencing_rows(
                    inventory, visited.read(), cross_table_fks
                ).select(*ROW_ID_COLUMNS)
            )
        for fk in level_fks:
            if fk.parent == fk.child:
                visited.append(_find_descendants(inventory, fk, visited.read()))
    return visited.read().distinct()


def _find_missing_parents(inventory: Inventory, table: str) -> DataFrame:
    """Return the row keys that are referenced by a foreign key but missing from `table`."""
    columns = TABLES[table].key
    references = (
        inventory[fk.child].selectExpr(*fk.values).toDF(*columns)
        for fk in FOREIGN_KEYS
        if fk.parent == table
    )
    return to_row_keys(
        find_missing_keys(union_all(references), inventory[table], columns), table
    )


def _links(
    inventory: Inventory, foreign_key: ForeignKey, parents: DataFrame
) -> DataFrame:
    join_keys = [f"parent_{index}" for index in range(len(foreign_key.values))]
    children = (
        inventory[foreign_key.child]
        .filter(" AND ".join(f"{value} IS NOT NULL" for value in foreign_key.values))
        .selectExpr("*", *map("{} AS {}".format, foreign_key.values, join_keys))
    )
    parents = parents.selectExpr(
        *map("{} AS {}".format, TABLES[foreign_key.parent].key, join_keys)
    )
    parent_exprs = (
        f"'{foreign_key.parent}' AS parent_table",
        f"array({', '.join(join_keys)}) AS parent_key",
    )
    return to_row_keys(
        among(children, parents, join_keys), foreign_key.child, *parent_exprs
    )


def _iter_topological_levels(
    foreign_keys: Sequence[ForeignKey],
) -> Iterator[tuple[str, ...]]:
    sorter: TopologicalSorter[str] = TopologicalSorter()
    for fk in foreign_keys:
        sorter.add(fk.child, *({fk.parent} - {fk.child}))
    sorter.prepare()
    while tables := sorter.get_ready():
        yield tables
        sorter.done(*tables)


def _find_descendants(
    inventory: Inventory, foreign_key: ForeignKey, row_keys: DataFrame
) -> DataFrame:
    """Return the keys of rows in a self-referencing table that are in `row_keys` or have an ancestor in it."""
    table = foreign_key.child
    seeds = row_keys.filter(col("table_name") == table).selectExpr("key AS node")
    nodes = inventory[table].selectExpr(
        f"{key_sql(table)} AS node", f"{parent_key_sql(foreign_key)} AS parent"
    )
    edges = with_match_flag(nodes, seeds, "node", "value").selectExpr(
        "node", "if(value, NULL, parent) AS parent", "value"
    )
    descendants = fold_to_end(edges, greatest).filter("value")
    return descendants.selectExpr(f"'{table}' AS table_name", "node AS key")
