"""Validate and cast raw invoice lines and compute their sales, in batch or streaming queries.

All functions expect the eight invoice columns as strings and pass other columns through.
Expressions are cached per process, since streaming queries apply them to every micro-batch.
"""

from functools import cache, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, replace, when

from tillstream.functions.money import round_to_cents
from tillstream.functions.numbers import (
    is_finite,
    parse_decimal,
    parse_float,
    parse_integer,
    whole_part,
)
from tillstream.functions.times import parse_strict_time
from tillstream.operators.columns import computed_once
from tillstream.schemas import INVOICE_COLUMNS, require_columns

# Placeholder for a missing invoice number, stock code or country in cleaned lines.
MISSING_TEXT = "None"
NEGATIVE_QUANTITY = "negative_quantity"


class _ValidationRule(NamedTuple):
    reason: str
    column: str
    holds: Column


@cache
def _parsed_values() -> Column:
    return computed_once(
        _quantity=parse_integer(col("quantity")),
        _price=parse_float(col("unit_price")),
        _time=parse_strict_time(col("invoice_date")),
        _customer=parse_decimal(col("customer_id")),
    )


@cache
def _validation_rules() -> tuple[_ValidationRule, ...]:
    """Return the rules for a parsed line. The first failing rule gives the rejection reason."""
    quantity = col("_quantity")
    price = col("_price")
    customer = col("customer_id")
    return (
        _ValidationRule("no_description", "description", isnotnull("description")),
        _ValidationRule("bad_quantity", "quantity", quantity.isNotNull()),
        _ValidationRule(NEGATIVE_QUANTITY, "quantity", quantity >= 0),
        _ValidationRule("bad_price", "unit_price", price.isNotNull()),
        _ValidationRule("nonpositive_price", "unit_price", price > 0),
        _ValidationRule(
            "no_customer", "customer_id", customer.isNotNull() & (customer != "")
        ),
        _ValidationRule("bad_date", "invoice_date", isnotnull("_time")),
        _ValidationRule(
            "bad_customer", "customer_id", whole_part(col("_customer")).isNotNull()
        ),
    )


@cache
def _passes_rules(waived: str | None = None) -> Column:
    return reduce(
        and_, (rule.holds for rule in _validation_rules() if rule.reason != waived)
    )


@cache
def _typed_columns() -> dict[str, Column]:
    placeholder = lit(MISSING_TEXT)
    return {
        "invoice_no": coalesce("invoice_no", placeholder),
        "stock_code": coalesce("stock_code", placeholder),
        "description": replace("description", lit(","), lit(" ")),
        "quantity": col("_quantity"),
        "invoice_date": col("_time"),
        "unit_price": col("_price"),
        "customer_id": whole_part(col("_customer")).cast("string"),
        "country": coalesce("country", placeholder),
        "sales": round_to_cents(col("_quantity") * col("_price")),
    }


def _with_parsed_values(raw_df: DataFrame) -> DataFrame:
    require_columns(raw_df, INVOICE_COLUMNS)
    return raw_df.select("*", _parsed_values())


def _filter_and_cast(raw_df: DataFrame, condition: Column) -> DataFrame:
    valid_df = (
        _with_parsed_values(raw_df).filter(condition).withColumns(_typed_columns())
    )
    return valid_df.select(*raw_df.columns, "sales")


def clean_lines(raw_df: DataFrame) -> DataFrame:
    """Return valid lines with typed columns and `sales` (quantity times price, rounded to cents).

    Zero quantities are valid, as are NaN and infinite prices. Use `filter_finite_sales` to drop
    non-finite sales.
    """
    return _filter_and_cast(raw_df, _passes_rules())


def clean_lines_with_returns(raw_df: DataFrame) -> DataFrame:
    """Like `clean_lines`, but also keep lines that fail only the negative quantity rule."""
    return _filter_and_cast(raw_df, _passes_rules(waived=NEGATIVE_QUANTITY))


def with_reject_reason(raw_df: DataFrame) -> DataFrame:
    """Add a rejection `reason` column to the raw lines, which is null for valid lines."""
    reason = coalesce(*(when(~rule.holds, rule.reason) for rule in _validation_rules()))
    return _with_parsed_values(raw_df).select(*raw_df.columns, reason.alias("reason"))


def rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the lines that `clean_lines` drops, with the `reason` and the invalid `raw_value`."""
    invalid_values = (
        when(col("reason") == rule.reason, col(rule.column))
        for rule in _validation_rules()
    )
    rejected_df = with_reject_reason(raw_df).filter(isnotnull("reason"))
    return rejected_df.withColumn("raw_value", coalesce(*invalid_values))


def cast_lines(raw_df: DataFrame) -> DataFrame:
    """Like `clean_lines`, but keep invalid lines with null `sales` so they can be counted."""
    sales = when(_passes_rules(), _typed_columns()["sales"])
    typed_df = _with_parsed_values(raw_df).withColumns(
        _typed_columns() | {"sales": sales}
    )
    return typed_df.select(*raw_df.columns, "sales")


def filter_finite_sales(lines: DataFrame) -> DataFrame:
    """Drop cleaned lines with NaN or infinite sales, which would propagate into any total."""
    return lines.filter(is_finite(col("sales")))


def is_known(col_name: str) -> Column:
    """Check that a cleaned invoice number or stock code is neither empty nor `MISSING_TEXT`."""
    return ~col(col_name).isin("", MISSING_TEXT)
