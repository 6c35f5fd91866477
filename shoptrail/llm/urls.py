"""Column expressions for parsing URLs. Malformed URLs never raise an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    when,
)

# Skips the optional scheme and userinfo, then captures the host, port, path and query.
URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*\]|[^:/?#\s]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"
)
HOST, PORT, PATH, QUERY = 1, 2, 3, 4
DEFAULT_PORTS = "", "80", "443"


def host_labels(url: Column) -> Column:
    """Return the lowercased host labels, top-level domain first."""
    return reverse(_split(lower(_extract_url_part(url, HOST)), r"\."))


def path_segments(url: Column) -> Column:
    """Return the non-empty path segments."""
    return _split(rtrim(_extract_url_part(url, PATH)), "/")


def reversed_host_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together, e.g. ``com,example,blog)/post?a=1&b=2``.

    Lowercases the URL, sorts the query parameters, and drops the scheme, userinfo, default port,
    fragment and leading ``www``. Spaces and control characters become ``%20``. Null is treated as empty.
    """
    url = lower(coalesce(url, lit("")))
    host = regexp_replace(array_join(host_labels(url), ","), ",www$", "")
    port = when(
        ~_extract_url_part(url, PORT).isin(*DEFAULT_PORTS), _extract_url_part(url, PORT)
    )
    query = nullif(
        array_join(sort_array(_split(_extract_url_part(url, QUERY), "&")), "&"), lit("")
    )
    path_and_query = concat_ws("?", array_join(path_segments(url), "/"), query)
    return regexp_replace(
        concat(concat_ws(":", host, port), lit(")/"), path_and_query),
        r"[\x00-\x20]",
        "%20",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(url, URL_PATTERN, group)


def _split(text: Column, separator: str) -> Column:
    return array_remove(split(text, separator), "")
