"""Test that invoice-level columns, which repeat on every line, are stored compactly."""

from pathlib import Path
from urllib.parse import urlparse

from tallyhouse.sources.tables import Table
from tests.support import rows


def get_table_size_bytes(table):
    return sum(
        Path(urlparse(file_uri).path).stat().st_size
        for file_uri in table.read().inputFiles()
    )


def test_invoice_columns_use_less_storage_than_with_dictionary_encoding(
    spark, warehouse, tmp_path
):
    lines_df = spark.range(0, 12_000, 1, 1).selectExpr(
        "lpad(id DIV 3, 10, '0') AS invoice_no",
        "timestampadd(SECOND, id DIV 3, TIMESTAMP_NTZ'2020-01-05 09:00:00') AS invoice_date",
    )
    staging_table = warehouse.stg_sales
    dictionary_encoded_table = Table(
        spark, str(tmp_path / "other"), staging_table.dated_by
    )
    for table in (staging_table, dictionary_encoded_table):
        table.replace(lines_df, clustered=True)
    assert get_table_size_bytes(staging_table) < 0.7 * get_table_size_bytes(
        dictionary_encoded_table
    )
    assert rows(staging_table.read()) == rows(lines_df)
