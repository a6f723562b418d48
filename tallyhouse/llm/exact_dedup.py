"""Exact deduplication against a persistent digest index, using only built-in Spark operators."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from tallyhouse.files import Folder
from tallyhouse.llm.corpus import (
    WHITESPACE_CHARS,
    digest,
    filter_kept_documents,
    row_fingerprint,
    text_or_empty,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.session import apply_defaults, get_shuffle_partitions

_LAYOUT_FILE = "_layout.json"


class DigestIndex:
    """Persistent index mapping each text digest to its retained document and that document's batch.

    Texts are compared with ASCII whitespace removed, and null is treated as empty. The index is a
    Parquet table bucketed and sorted by digest, so joining a batch against it does not shuffle the
    index. `buckets` only applies when the index is created, and defaults to the session's number
    of shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = apply_defaults(spark)
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            folder.publish_text(_LAYOUT_FILE, json.dumps(layout))
        self._buckets = int(json.loads(folder.read_text(_LAYOUT_FILE))["buckets"])
        self._table = (
            f"digest_index_{hashlib.sha256(folder.path.encode()).hexdigest()[:24]}"
        )
        location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} "
            "(digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current contents."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti join."""
        indexed_digests = self.entries().select("digest").hint("merge")
        return df.repartition(self._buckets, "digest").join(
            indexed_digests, "digest", "left_anti"
        )

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Append a named batch's new digests to the index and flag which of its rows are kept.

        A text indexed by an earlier batch keeps its existing document. Otherwise the row with the
        most characters is kept, with ties broken by smallest id (nulls last). Among identical rows,
        exactly one is kept. The operation is idempotent: retrying a batch under the same name, for
        example after a failure, returns the same result and adds no entries.

        The result has `doc_id`, `keep_id`, `group_size` within the batch, `kept`, `text_sha256`
        and the row's fingerprint as `identity`. Texts are read once and never shuffled.
        """
        hashed_docs = materialize(
            docs.select(
                col("doc_id").cast("long"),
                digest(
                    regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", "")
                ).alias("digest"),
                length(text_or_empty()).alias("characters"),
                row_fingerprint().alias("identity"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        sort_key = struct(
            -col("characters"), isnull("doc_id"), "doc_id", "identity", "serial"
        )
        groups = materialize(
            hashed_docs.groupBy("digest")
            .agg(F.min(sort_key).alias("best"), count("*").alias("group_size"))
            .select(
                "digest", "group_size", "best.doc_id", col("best.serial").alias("best")
            )
        )
        new_entries = self.unseen(groups).select("digest", "doc_id", lit(batch))
        new_entries.write.insertInto(self._table)

        indexed_groups = groups.drop("doc_id").join(
            self.entries().hint("merge"), "digest"
        )
        return lookup_join(hashed_docs, indexed_groups, ["digest"], "inner").select(
            "doc_id",
            "keep_id",
            "group_size",
            ((col("batch") == batch) & (col("serial") == col("best"))).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "identity",
        )

    def new_documents(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add the batch to the index and return the kept documents with all their columns."""
        return filter_kept_documents(docs, self.add(docs, batch))
