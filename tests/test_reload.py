"""Test reloading months whose loaded data differs from the source export."""

import pytest

from tallyhouse.jobs.loader import land_records
from tallyhouse.jobs.models import run_models
from tallyhouse.jobs.reload import reload_months
from tests.support import (
    day,
    landed,
    rows,
    make_sale,
    stopped_at_next_write,
    write_export,
)

FEBRUARY_DATE = "2020-02-05"
JANUARY_RECORDS = [
    make_sale(name, "S1", quantity=5) for name in ("fallback", "beaten", "untouched")
]
LOADED = [
    *JANUARY_RECORDS,
    make_sale("fallback", "S1", FEBRUARY_DATE),
    make_sale("dropped", None, FEBRUARY_DATE),
]
EXPORTED_RECORDS = [
    *JANUARY_RECORDS,
    make_sale("beaten", "S1", FEBRUARY_DATE, unitprice=None),
    make_sale("added", "S1", "2020-02-06"),
    make_sale("not loaded", "S1", "2020-03-01"),
]


@pytest.mark.parametrize(
    "stopped", ["raw_sales", "stg_sales", "processed_sales", "dim_date"]
)
def test_reload_updates_every_layer_after_interruption(
    spark, warehouse, tmp_path, stopped
):
    land_records(landed(spark, *LOADED, make_sale("undated", "S1", None)), warehouse)
    run_models(warehouse, day(1))
    export = write_export(tmp_path / "sales.csv", *EXPORTED_RECORDS)
    with stopped_at_next_write(warehouse.table(stopped)):
        reload_months(export, warehouse, day(2))
    reload_months(export, warehouse, day(3))

    fact_rows = rows(warehouse.fact_sales.read(), "invoice_no", "quantity")
    assert fact_rows == [("added", 1), ("fallback", 5), ("untouched", 5)]
    assert rows(warehouse.dim_date.read(), "month", "day") == [(1, 5), (2, 6)]
    assert rows(warehouse.replaced_records.read(), "invoiceno") == [
        ("dropped",),
        ("fallback",),
    ]
    assert warehouse.raw_sales.read().count() == warehouse.stg_sales.read().count() == 6

    versions = warehouse.versions(warehouse.table_names())
    assert reload_months(export, warehouse, day(4)) == []
    assert warehouse.versions(warehouse.table_names()) == versions
