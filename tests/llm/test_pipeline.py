"""Tests for each corpus pipeline stage, and for every query on empty or all-null tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, length, lit

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.scratch import materialize
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    replace_random_words,
    get_reference_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_dataset_folder, make_df

QUERIES = (
    queries.quality_scores,
    queries.token_counts,
    queries.secret_spans,
    queries.embedding_groups,
    queries.jaccard_groups,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.exact_copies,
    queries.shard_assignment,
    queries.repeated_substrings,
    corpus_pipeline.run,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {100 + n: generate_text(100 + n, 200 + n) for n in range(60)}
    # The low-quality texts and the credential are synthetic test data.
    low_quality = {
        200 + n: generate_text(200 + n, 200).upper().replace(" ", "!!## ")
        for n in range(30)
    }
    duplicates = {
        300: clean[100] + " ",
        301: clean[101],
        302: replace_random_words(clean[102], 0, 1),
    }
    with_secret = {303: generate_text(303, 200) + " password=madeUpForTheTest"}
    rows = [
        *(clean | low_quality | duplicates | with_secret).items(),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    make_df(spark, "doc_id long, quality int", label_rows).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(
            dict(
                to_sorted_tuples(
                    docs_df.where("doc_id BETWEEN 100 AND 999"), "doc_id", "text"
                )
            )
        )
    quality_filtered, exact_deduped, near_deduped, redacted = stage_outputs
    assert quality_filtered == clean | duplicates | with_secret
    assert quality_filtered.keys() - exact_deduped.keys() == {100, 301}
    assert exact_deduped.keys() - near_deduped.keys() == {302}
    assert redacted == near_deduped | {303: generate_text(303, 200) + " [REDACTED]"}
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = [
        (doc_id, len(get_reference_token_ids(queries.WORD_TOKENIZER, text)) + 1)
        for doc_id, text in to_sorted_tuples(docs_df, "doc_id", "text")
    ]
    assert to_sorted_tuples(
        pieces_df.where("start = 0"), "doc_id", "doc_tokens"
    ) == to_sorted_tuples(token_counts)
    assert pieces_df.agg(F.sum(length("ids"))).head()[0] == 4 * sum(
        n for _, n in token_counts
    )


def test_cli_writes_full_length_sequences(spark, tmp_path):
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main([get_dataset_folder("sf0.001"), output_path])
    sequences_df = spark.read.parquet(output_path)
    assert to_sorted_tuples(sequences_df.select(length("ids")).distinct()) == [
        (4 * 2048,)
    ]
    min_sequences = sequences_df.agg(ceil(F.sum("n_tokens") / 2048)).head()[0]
    assert sequences_df.count() <= min_sequences + 1


@pytest.fixture(scope="module", params=[0, 1], ids=["empty", "null"])
def bare_folder(request, spark, tmp_path_factory):
    """Write empty or single all-null-row sample tables and return their path and row count."""
    data_dir = tmp_path_factory.mktemp("bare")
    for name in ("documents", "labels", "embeddings"):
        dtypes = queries.read_table(spark, get_dataset_folder("sf0.001"), name).dtypes
        null_columns = (lit(None).cast(dtype).alias(column) for column, dtype in dtypes)
        spark.range(request.param).select(*null_columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir), request.param


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_preserves_row_count_on_empty_and_all_null_tables(spark, bare_folder, query):
    data_dir, row_count = bare_folder
    assert len(query(spark, data_dir).collect()) == row_count
