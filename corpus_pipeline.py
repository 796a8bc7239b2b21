"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns a table, which is stored before the next stage
reads it. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import packing, quality, simhash, substrings
from starfold.llm.jobs import BYTE_BPE, GOOD, documents, held_out
from starfold.llm.tokens import tokenizer_path
from starfold.sources.store import warehouse_base


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It learns from the labels in ``source_dir`` of four fifths of the documents; the others can test it.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    poor = quality.score_quality(docs, labels, ~held_out()).where(F.col("score") < GOOD).select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=4, max_distance=4).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; other texts stay as they are."""
    return substrings.cut_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents' token ids in sequences of at most 1,024."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(BYTE_BPE)))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in a new folder of the warehouse."""
    folder = f"{warehouse_base(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = documents(spark, source_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
