"""Jobs over a folder of Parquet tables: each applies one operator to a whole table.

Each job is called with the session and the folder. ``documents`` has doc_id, text, lang, source and
n_chars; ``labels`` has doc_id and quality; ``embeddings`` has vec_id and embedding. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import minhash, packing, quality, secret_scan, segmentation, sharding, simhash, substrings
from starfold.llm import token_counts, token_files, vector_codes, vectors
from starfold.llm.tokens import tokenizer_path
from starfold.sources.store import warehouse_base

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
#: From this score on, a document counts as good.
GOOD = 0.3


def held_out() -> Column:
    """Whether a document's label is kept from the classifier, to test it: one in five, by doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def simhash_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each document and name its group of near copies."""
    return simhash.simhash_groups(documents(spark, source_dir), shingle_words=4, max_distance=4)


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into 16 shards in random order; their row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, source_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, learning from the labels of four fifths of the documents."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = quality.score_quality(documents(spark, source_dir), labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def fingerprints_beside_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each document, and compare it with an edited copy and with the next document."""
    return minhash.compare_with_next(documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has, and tell what is kept."""
    return substrings.remove_repeats(documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write all documents' token ids to ORC files, by default in a new folder of the warehouse, and read them back."""
    path = path or f"{warehouse_base(spark)}/token_files/{uuid.uuid4().hex}"
    token_files.write_token_files(documents(spark, source_dir), path, tokenizer_path(BYTE_BPE))
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def document_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the three best segmentations of each document, with their piece ids."""
    return segmentation.best_segmentations(documents(spark, source_dir), tokenizer_path(PIECE_BPE), with_ids=True)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 1,024, and give a checksum of each piece."""
    return token_files.with_checksums(packing.pack(packing.token_pieces(documents(spark, source_dir), tokenizer_path(BYTE_BPE))))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's tokens and tell those with over 4,096."""
    return token_counts.count_tokens(documents(spark, source_dir), tokenizer_path(PIECE_BPE), 4096)


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all embeddings by cosines of 0.95 or more."""
    return vectors.vector_groups(spark.read.parquet(f"{source_dir}/embeddings.parquet"), 0.95)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the secrets in all documents: how many there are of each known form, and where all of them are."""
    found = secret_scan.find_secrets(documents(spark, source_dir))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind, *_ in secret_scan.FORMS],
        F.sha2(secret_scan.as_text(known).cast("binary"), 256).alias("base_sha256"), secret_scan.as_text(F.col("secrets")).alias("spans"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code all embeddings in four bytes each, and tell how far they are from their codes."""
    coded, books = vector_codes.compress(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
