"""File notifications: JSON messages containing the `bucket` and `name` of a new object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    md5,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from tillstream.functions.text import decode_utf8, is_csv_name, object_path
from tillstream.operators.columns import with_computed

ACCEPTED = "accepted"
NOT_CSV = "not_csv"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_notification_payload(bucket: Column, name: Column) -> Column:
    """Build the JSON notification payload for an object."""
    return to_json(struct(bucket.alias("bucket"), name.alias("name")))


def _extract_json_string(field: Column) -> Column:
    """Return a JSON field if it is a string, else null. Variants distinguish 123 from "123"."""
    return when(schema_of_variant(field) == "STRING", field.cast("string"))


def classify_notifications(messages: DataFrame) -> DataFrame:
    """Parse each message's `payload` and add `path` and `outcome` columns.

    The outcome is `accepted` for a CSV file, `not_csv` for any other object, and `malformed`
    unless the payload is exactly one JSON object with string `bucket` and `name` fields. Malformed
    messages have a null path.
    """
    # `from_json` ignores trailing content. To detect it, wrap the payload in an array followed by
    # a sentinel it can't contain (its own hash), and require the sentinel to be the second element.
    sentinel = md5("payload")
    wrapped = concat(
        lit("["), decode_utf8(col("payload")), lit(',{"seal":"'), sentinel, lit('"}]')
    )
    schema = "array<struct<bucket: variant, name: variant, seal: string>>"
    parsed = with_computed(
        messages, _json=from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )

    notification = when(get("_json", 1)["seal"] == sentinel, get("_json", 0))
    path = object_path(
        _extract_json_string(notification["bucket"]),
        _extract_json_string(notification["name"]),
    )
    outcome = (
        when(isnull("path"), MALFORMED)
        .when(is_csv_name(col("path")), ACCEPTED)
        .otherwise(NOT_CSV)
    )
    return with_computed(parsed, path=path).withColumn("outcome", outcome).drop("_json")


def extract_csv_notifications(messages: DataFrame) -> DataFrame:
    """Return the messages that reference a CSV file, replacing `payload` with the file's `path`."""
    classified = classify_notifications(messages)
    return classified.filter(col("outcome") == ACCEPTED).drop("outcome", "payload")
