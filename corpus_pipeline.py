"""Pipeline from raw documents to packed training data. Each stage reads the previous stage's full Parquet output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.llm import stages
from fleetledger.llm.jobs import read_table
from fleetledger.llm.tasks import store
from fleetledger.sources.scratch import release, released_on_exit

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.remove_benchmark_overlap),
    ("packing", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed training data.

    Each stage's output is written under the shared checkpoint directory. Once the write completes, the stage's
    scratch tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with released_on_exit() as retain:
            result = retain(store(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs
