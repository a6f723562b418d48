"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema. See `tallyhouse.llm` for how edge-case rows are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import packing, quality, queries
from tallyhouse.llm.exact_dedup import DigestIndex
from tallyhouse.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.segments import TokenizerFile
from tallyhouse.scratch import Workspace, materialize, new_scratch_path
from tallyhouse.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in `sf_dir`; keep all if unlabeled."""
    labels = queries.read_table(spark, sf_dir, "labels").where(~queries.is_held_out())
    model = quality.fit_quality_model(quality.extract_features(docs), labels)
    return quality.filter_by_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences and treating null as empty."""
    return DigestIndex(spark, new_scratch_path(spark)).new_documents(
        docs, batch="documents"
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all documents without words.

    Clusters are linked by a Jaccard similarity of at least 80% over five-word shingles.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` where the text changes. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence."""
    tokenizer = TokenizerFile.read(queries.WORD_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer, queries.EOS_TOKEN_ID, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_similar_documents),
    ("secret_scans", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with Workspace() as workspace:
        docs = workspace.keep(
            first_stage(spark, queries.read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = workspace.advance(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up a sequence"
    )
    args = parser.parse_args(argv)
    chunks_df = run(build_session(), args.corpus)
    sequences_df = packing.assemble_sequences(
        chunks_df, queries.SEQUENCE_TOKENS, args.pad_id
    )
    sequences_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
