"""Test that monthly loads produce the same tables after crashes and retries as in a clean run."""

import pytest

from tests.compare import assert_same_rows
from tests.crashes import run_with_simulated_crashes
from tests.samples import START, time_at, make_export_df, make_line
from tillstream.jobs import loads
from tillstream.operators.cleaning import clean_lines

END = time_at(seconds=20)
MARCH = [make_line(description="NEW", invoice_date=time_at(seconds=5))]
APRIL = [make_line(description="LATE", unit_price="1.0", received_at=time_at(days=40))]

EXPECTED = {
    loads.CountrySalesLog: [
        ("2024-03", START, END, "Norland", 15.3),
        ("2024-04", START, END, "Norland", 6.0),
    ],
    loads.CustomerWindowSales: [(START, END, "412", 21.3, 2, "2024-03", "2024-04")],
    loads.CustomerStats: [
        ("412", "2024-03", 15.3, 1, 15.3),
        ("412", "2024-04", 21.3, 2, 10.65),
    ],
    loads.ProductCatalog: [("LAMP", "NEW", 2.55, START, time_at(seconds=5))],
}


def make_clean_lines(spark, lines):
    return clean_lines(make_export_df(spark, lines))


@pytest.mark.parametrize("kind", EXPECTED)
def test_incremental_loads_are_idempotent(spark, tmp_path, kind):
    for lines in (MARCH, APRIL, MARCH + APRIL):
        table = kind(spark, tmp_path / "table")
        table.apply(make_clean_lines(spark, lines))
    assert_same_rows(table.read(), EXPECTED[kind])


@pytest.mark.parametrize(
    "kind", [loads.CountrySalesLog, loads.CustomerWindowSales, loads.CustomerStats]
)
def test_loads_recover_from_crash_after_every_commit(spark, tmp_path, kind):
    lines_df = make_clean_lines(spark, MARCH + APRIL)
    assert (
        run_with_simulated_crashes(
            lambda: kind(spark, tmp_path / "table").apply(lines_df)
        )
        >= 2
    )
    assert_same_rows(kind(spark, tmp_path / "table").read(), EXPECTED[kind])


def test_product_catalog_accepts_out_of_order_loads(spark, tmp_path):
    catalog = loads.ProductCatalog(spark, tmp_path)
    for lines in (APRIL, MARCH):
        catalog.apply(make_clean_lines(spark, lines))
    assert_same_rows(catalog.read(), EXPECTED[loads.ProductCatalog])


def test_customer_stats_rejects_out_of_order_load(spark, tmp_path):
    stats = loads.CustomerStats(spark, tmp_path / "table")
    stats.apply(make_clean_lines(spark, APRIL))
    with pytest.raises(ValueError, match="2024-03 can't follow 2024-04"):
        stats.apply(make_clean_lines(spark, MARCH))


@pytest.mark.parametrize(
    "kind", [loads.CountrySalesLog, loads.CustomerWindowSales, loads.CustomerStats]
)
def test_replayed_load_with_changed_lines_is_rejected(spark, tmp_path, kind):
    kind(spark, tmp_path / "table").apply(make_clean_lines(spark, MARCH))
    for changed_lines in (MARCH * 2, [MARCH[0] | {"description": "OTHER"}]):
        table = kind(spark, tmp_path / "table")
        with pytest.raises(loads.ChangedLoadError, match="2024-03 had 1 lines"):
            table.apply(make_clean_lines(spark, changed_lines + APRIL))
    assert table.read().count() == 1
