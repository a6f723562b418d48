"""Queries that run each operator over a full Parquet table with production settings.

The data directory contains `documents` (doc_id, text, ...), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding). Large outputs are reduced to digests so runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import bpe, packing, quality, sharding
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.exact_dedup import DigestIndex
from tallyhouse.llm.jaccard_join import SimilarityConfig, find_similar_groups
from tallyhouse.llm.secret_scan import DETECTORS, scan_secrets
from tallyhouse.llm.segments import TOKEN_ID, TokenizerFile
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
NUM_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third evaluation holdout. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on non-holdout labels."""
    doc_features = materialize(
        quality.extract_features(read_table(spark, data_dir, "documents"))
    )
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    model = quality.fit_quality_model(doc_features, labels)
    scored = doc_features.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("statistics")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.ACCEPTANCE_THRESHOLD).cast("int")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token limit."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, TokenizerFile.read(BYTE_TOKENIZER)).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest of the strong matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity of at least 0.95.

    Returns each embedding's links, its group, and whether it is the group's representative.
    """
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings")).groups


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 90% on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_similar_groups(docs, SimilarityConfig(words=3, percent=90)).drop(
        "identity"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode_ids(encoded, tokenizer).select(
        "doc_id",
        (length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a CRC of its ids."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.read(WORD_TOKENIZER)
    checksum = crc32("ids").alias("ids_crc32")
    columns = (
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return packing.pack_documents(
        docs, tokenizer, EOS_TOKEN_ID, SEQUENCE_TOKENS, columns=columns
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents with a new digest index and return which copy is kept for each."""
    index = DigestIndex(spark, new_scratch_path(spark))
    return index.add(read_table(spark, data_dir, "documents"), batch="documents").drop(
        "identity"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by size in bytes."""
    weighted = sharding.add_document_weights(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "group",
        "size",
        "n_tokens",
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(weighted, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")
