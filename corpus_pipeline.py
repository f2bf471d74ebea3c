"""Preparation of the documents table for training: filters, one copy of each text, no benchmark leaks, token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.llm.byte_bpe import with_tokens
from tillwright.llm.decontamination import drop_leaking
from tillwright.llm.language import keep_known_languages
from tillwright.llm.near_duplicates import keep_one_of_each_group
from tillwright.llm.texts import staged
from tillwright.llm.toxicity import drop_toxic

# Each takes the session, the documents that the stage before it kept, and the folder of the tables.
STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaking),
    ("byte-level BPE", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
