"""URL parsing expressions. Unlike ``parse_url``, these accept any string, with or without a scheme."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lower, regexp_extract, split

HOST_AND_PATH_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"


def extract_host_labels(url: Column) -> Column:
    """Return the dot-separated labels of the lowercased host."""
    return array_remove(
        split(lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)), r"\."), ""
    )


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments."""
    return array_remove(split(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), "/"), "")
