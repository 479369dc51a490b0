"""Repair rejected lines whose values are unambiguous but incorrectly formatted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace

from tillstream.functions.times import parse_mixed_time, utc_text
from tillstream.operators.cleaning import clean_lines

_WHOLE_QUANTITY_PATTERN = r"\A(\d+)(?:\.0+| pcs)\z"
_CURRENCY_SIGN_PATTERN = r"\A\p{Sc}"
# A comma before three digits could be a thousands separator, so `1,200` stays rejected.
_DECIMAL_COMMA_PATTERN = r"\A(\d+),(\d\d?)\z"


def repair_lines(rejected: DataFrame) -> DataFrame:
    """Normalize raw lines and return those that then pass validation, typed and with `sales`.

    Handles quantities like `6.0` and `6 pcs`, prices with a currency sign or a decimal comma, dates
    in any format that the split by day supports, and missing descriptions. Other columns, such as
    the `reason` of a quarantined line, pass through.
    """
    price = regexp_replace("unit_price", _CURRENCY_SIGN_PATTERN, "")
    invoice_date = utc_text(parse_mixed_time(col("invoice_date")))
    repairs = {
        "description": coalesce("description", lit("")),
        "quantity": regexp_replace("quantity", _WHOLE_QUANTITY_PATTERN, "$1"),
        "unit_price": regexp_replace(price, _DECIMAL_COMMA_PATTERN, "$1.$2"),
        "invoice_date": invoice_date,
    }
    return clean_lines(rejected.withColumns(repairs))
