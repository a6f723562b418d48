"""Tests that a batch's intermediate files use the same compression as its target table."""

from unittest.mock import patch

from tallyhouse.jobs import models
from tests.support import day, landed, rows, make_sale


def get_batch_codecs(spark, warehouse, layers):
    """Return the compression codecs of the batch that a second run merges into the last layer."""
    records = [make_sale("A1", "S1"), make_sale("B1", "S1", "2020-02-05")]
    models.run_models(
        warehouse, day(1), select=layers, landing=landed(spark, records[0])
    )
    with patch.object(models, "merge_into", wraps=models.merge_into) as merge_spy:
        models.run_models(
            warehouse, day(2), select=layers, landing=landed(spark, *records)
        )
    table, batch_df = merge_spy.call_args.args[:2]
    assert rows(table.read(), "invoice_no") == [("A1",), ("B1",)]
    return {file.split(".")[-2] for file in batch_df.inputFiles()}


def test_staging_batch_uses_zstd_compression(spark, warehouse):
    assert get_batch_codecs(spark, warehouse, ["stg_sales"]) == {"zstd"}


def test_processed_batch_uses_zstd_compression(spark, warehouse):
    assert get_batch_codecs(spark, warehouse, ["stg_sales", "processed_sales"]) == {
        "zstd"
    }
