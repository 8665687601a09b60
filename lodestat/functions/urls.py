"""URL pieces as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_fragment(url: Column | str) -> Column:
    """The URL without its '#fragment'."""
    return F.regexp_replace(_c(url), r"(?s)#.*$", "")


def url_path(url: Column | str) -> Column:
    """Path component of an absolute URL ('' when it has none)."""
    return F.regexp_extract(_c(url), r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)


def last_segment(url: Column | str) -> Column:
    """Last non-empty segment of the URL's path, still percent-encoded."""
    return F.regexp_extract(url_path(url), r"([^/]*)/*$", 1)


def percent_decode(text: Column | str) -> Column:
    """Percent-decode as UTF-8.  '+' stays a plus sign and a '%' that is not
    followed by two hex digits stays literal."""
    escaped = F.regexp_replace(F.replace(_c(text), F.lit("+"), F.lit("%2B")),
                               r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def host_label(url: Column | str) -> Column:
    """First label of the URL's host name ('files-07' for files-07.example)."""
    return F.regexp_extract(_c(url), r"^[^:/?#]+://(?:[^@/?#]*@)?([^:/?#.]*)", 1)
