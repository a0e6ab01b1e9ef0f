"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame.  All but
the last return the columns of the documents table, with the rows that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.context import written
from riskweave.llm import byte_bpe, decontamination, exact_dedup, simhash, toxicity

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("exact_dedup", exact_dedup.keep_one_per_text),
    ("near_dedup", simhash.keep_one_per_component),
    ("decontamination", decontamination.drop_contaminated),
    ("byte_bpe", byte_bpe.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage starts from the files of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
