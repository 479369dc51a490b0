"""Tests for invoice line validation, type casting and rejection reasons."""

import math

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.samples import START, time_at, make_export_df, make_line
from tillstream.operators import cleaning
from tillstream.operators.repair import repair_lines
from tillstream.operators.windows import window_sales
from tillstream.schemas import INVOICE_COLUMNS, SchemaError


def test_casts_valid_line_and_computes_sales(spark):
    raw_line = make_line(
        invoice_no=None, description="LAMP, RED,BIG", customer_id="00412.9", country=""
    )
    cleaned_df = cleaning.clean_lines(make_export_df(spark, [raw_line])).select(
        *INVOICE_COLUMNS, "sales"
    )
    assert collect_rows(cleaned_df) == [
        ("None", "LAMP", "LAMP  RED BIG", 6, START, 2.55, "412", "", 15.3)
    ]


def test_keeps_valid_edge_case_lines(spark):
    cases = [
        (make_line(quantity="0"), 0.0),
        (make_line(quantity="99999999999"), 254999999997.45),
        (make_line(quantity="1", unit_price="2.675"), 2.67),
        (make_line(unit_price="0.001"), 0.01),
        (make_line(unit_price="nan"), math.nan),
        (make_line(unit_price="inf"), math.inf),
        (make_line(unit_price="inf", quantity="0"), math.nan),
        (make_line(description=""), 15.3),
    ]
    cleaned_df = cleaning.clean_lines(
        make_export_df(spark, [raw_line for raw_line, _ in cases])
    )
    expected = [(line_id, sales) for line_id, (_, sales) in enumerate(cases, 1)]
    assert_same_rows(cleaned_df.select("line_id", "sales"), expected)
    assert cleaning.filter_finite_sales(cleaned_df).count() == 5


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (make_line(description=None, quantity="x"), "no_description", None),
        (make_line(quantity="6.0", unit_price="0"), "bad_quantity", "6.0"),
        (make_line(quantity="-1", unit_price="x"), "negative_quantity", "-1"),
        (make_line(unit_price="", customer_id=""), "bad_price", ""),
        (make_line(unit_price="-0.0"), "nonpositive_price", "-0.0"),
        (make_line(unit_price="-inf"), "nonpositive_price", "-inf"),
        (make_line(customer_id=None, invoice_date="x"), "no_customer", None),
        (
            make_line(customer_id="K1", invoice_date="3/1/2024 10:00"),
            "bad_date",
            "3/1/2024 10:00",
        ),
        (make_line(customer_id=" "), "bad_customer", " "),
        (make_line(customer_id="1e20"), "bad_customer", "1e20"),
    ]
    export_df = make_export_df(
        spark, [raw_line for raw_line, *_ in cases] + [make_line()]
    )
    rejected_df = cleaning.rejected_lines(export_df)
    expected = [
        (line_id, *rejection) for line_id, (_, *rejection) in enumerate(cases, 1)
    ]
    assert_same_rows(rejected_df.select("line_id", "reason", "raw_value"), expected)
    assert_same_rows(
        rejected_df.select(export_df.columns),
        export_df.filter(f"line_id <= {len(cases)}"),
    )
    assert cleaning.clean_lines(export_df).count() == 1


def test_repairs_only_formatting_errors(spark):
    repairable_lines = [
        make_line(quantity="6.00", unit_price="€2,55"),
        make_line(quantity="6 pcs", description=None),
        make_line(invoice_date="3/1/2024 10:00"),
    ]
    ambiguous_lines = [
        make_line(quantity="6.5"),
        make_line(unit_price="1,200"),
        make_line(invoice_date="27/3/2024"),
    ]
    rejected_df = cleaning.rejected_lines(
        make_export_df(spark, [*repairable_lines, *ambiguous_lines, make_line()])
    )
    repaired_df = repair_lines(rejected_df).select("line_id", "invoice_date", "sales")
    assert_same_rows(repaired_df, [(line_id, START, 15.3) for line_id in (1, 2, 3)])


def test_schema_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match="unit_price"):
        cleaning.clean_lines(make_export_df(spark, [make_line()]).drop("unit_price"))


@pytest.mark.parametrize(
    ("width", "expected"),
    [(20, [(0, 20, 30.6), (20, 40, 15.3)]), (3600, [(0, 3600, 45.9)])],
)
def test_windows_are_start_inclusive_and_end_exclusive(spark, width, expected):
    export_df = make_export_df(
        spark,
        [make_line(invoice_date=time_at(seconds=second)) for second in (0, 19, 20)],
    )
    assert_same_rows(
        window_sales(cleaning.clean_lines(export_df), "country", width),
        [
            (time_at(seconds=start), time_at(seconds=end), "Norland", total)
            for start, end, total in expected
        ],
    )
