"""Column expressions for parsing CSV text.

Spark's CSV source applies one header to all files in a read. Headers vary between shops, so their
files are read as text and parsed here. The patterns use possessive quantifiers, which keep
matching linear and non-recursive regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

from tillstream.functions.text import decode_utf8

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# A quote is special only at the start of a field. An unclosed quote consumes the remaining input.
_QUOTED = r'"(?:[^"]+|"")*+"?+'
_FIELD = rf"(?:{_QUOTED})?+[^,]*"
RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\r\n]){_QUOTED}|")++'

# Matches up to an escaped (doubled) quote, or up to the closing quote plus any trailing text.
_QUOTED_PIECE = r'(?s)(?!\z)(?:\A")?+([^"]*)(?:"(")|"?(.*))'


def decode_file_text(content: Column) -> Column:
    """Decode file bytes and strip any byte-order mark. Return null for invalid UTF-8."""
    has_bom = substring(content, 1, len(BYTE_ORDER_MARK)) == lit(BYTE_ORDER_MARK)
    without_bom = substr(content, lit(len(BYTE_ORDER_MARK) + 1))
    return decode_utf8(when(has_bom, without_bom).otherwise(content))


def first_line(text: Column) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return regexp_extract(text, r"[^\r\n]+", 0)


def first_record(text: Column) -> Column:
    """Return the first record as parsed by `split_records`, or an empty string if there is none."""
    return regexp_extract(text, RECORD_PATTERN, 0)


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def unquote_field(field: Column, dropping: str = "") -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes.

    Characters in `dropping` are removed from quoted fields only.
    """
    value = regexp_replace(field, _QUOTED_PIECE, "$1$2$3")
    for character in dropping:
        value = replace(value, lit(character))
    return when(field.startswith('"'), value).otherwise(field)


def unquote(field: Column) -> Column:
    """Unquote a field and remove any quoted line breaks."""
    return unquote_field(field, dropping="\r\n")


def parse_header(record: Column) -> Column:
    """Parse a header record into column names."""
    return transform(split_fields(record), unquote)
