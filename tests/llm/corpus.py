"""Small synthetic test corpora, generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_df

Doc = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split(),
    "fr": "eau oi ré ch que ment è ier eux ç ai ou le vi pa tre elle é aux en".split(),
    "ru": "ст но то на ен ов ни ра во ко ро ер ал ли пр ос по ка ре ол".split(),
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "_result",
    "_key",
    "_chains",
    "_found",
    "_host",
    "count",
    "rank",
    "key",
    "digest",
    "other",
    "odd.name",
]


def words(seed: int, count: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def prose(seed: int, count: int, language: str = "en") -> str:
    return " ".join(words(seed, count, language))


def make_edge_case_docs() -> list[Doc]:
    """Return rows with nulls, empty and very long texts, duplicate rows and duplicate IDs. IDs start at 9000."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "ÀÉ 😀 漢字 x y \x00 İ\x1cz"),
        (9005, prose(9005, 40_000)),
        (9006, "z" * 70_000),
        (9007, prose(9007, 80)),
        (9007, prose(9007, 80)),
        (9008, prose(9008, 80)),
        (9008, prose(9009, 80)),
        (None, prose(9010, 80)),
        (None, None),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to test for column name collisions."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def keeps_extra_columns(df: DataFrame) -> bool:
    return all(dict(df.dtypes).get(name) == "string" for name in CONFLICTING_COLUMNS)
