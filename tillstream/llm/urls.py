"""Column expressions for URL parsing. Null URLs and URLs without `://` yield empty strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

from tillstream.llm.frames import sanitize_text

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to a `/`, `?` or `#`, lowercasing ASCII letters."""
    host = regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)
