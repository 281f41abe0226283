"""The corpus pipeline: raw documents become filtered, deduplicated and tokenised training text.

Each stage takes (spark, docs, folder), works on what the stages before it kept and returns the
documents for the next one. Between stages the documents are written as a table and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailkit.llm.decontamination import drop_contaminated
from retailkit.llm.jaccard import keep_one_per_class
from retailkit.llm.passages import cut_earlier_passages
from retailkit.llm.sentencepiece import encode_documents
from retailkit.llm.staging import staged
from retailkit.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_per_class),
    ("repeated passages", cut_earlier_passages),
    ("benchmark copies", drop_contaminated),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder: the kept documents with ids and decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
