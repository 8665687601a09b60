"""Links of HTML directory listings.

Finding the <a href> values of a page needs an HTML tokenizer (comments,
script and style content, unquoted attributes, character references), which
Spark does not have.  The standard library's html.parser does it inside an
Arrow-batched pandas UDF; everything after the extraction is Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

LINK_TYPE = ArrayType(StructType([
    StructField("href", StringType()),
    StructField("resolved_url", StringType()),
]))


class _AnchorCollector(HTMLParser):
    """Collects the href of every <a> element in document order.  Tags
    inside comments, <script> and <style> are not seen by the tokenizer."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href":
                # A valueless href attribute is an empty one.
                self.hrefs.append(value if value is not None else "")
                return


def extract_hrefs(html: str | None) -> list[str]:
    """href values of the <a> elements of a page, character references
    decoded; an <a> without href gives nothing."""
    if not html:
        return []
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def resolve(page_url: str, href: str) -> str:
    """``href`` resolved against the page (RFC 3986); one that is no valid
    reference stays as written, which lies outside every page."""
    try:
        return urljoin(page_url, href)
    except ValueError:
        return href


def page_link_list(html: str | None, page_url: str | None) -> list[dict]:
    """(href, resolved_url) pairs of a page, resolved with RFC 3986
    reference resolution against the page URL; fragments are kept."""
    return [{"href": h, "resolved_url": resolve(page_url or "", h)} for h in extract_hrefs(html)]


@F.pandas_udf(LINK_TYPE)
def _links(html: pd.Series, page_url: pd.Series) -> pd.Series:
    return pd.Series([page_link_list(h, u) for h, u in zip(html, page_url)], dtype=object)


def links(html: Column | str, page_url: Column | str) -> Column:
    """Array of (href, resolved_url) structs of a listing page."""
    return _links(F.col(html) if isinstance(html, str) else html,
                  F.col(page_url) if isinstance(page_url, str) else page_url)
