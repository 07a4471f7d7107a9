"""Web pages: link targets taken from the ``href="..."`` attributes of raw HTML."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An href attribute (name in any case) with a double-quoted value; group 1 is the value.
HREF_PATTERN = r'(?i)href="([^"]*)"'


def page_links(pages: DataFrame, url: str = "url", html: str = "html", src: str = "src", dst: str = "dst") -> DataFrame:
    """One edge per href occurrence: from the page url to the attribute value, taken verbatim."""
    targets = F.regexp_extract_all(F.col(html), F.lit(HREF_PATTERN), 1)
    return pages.where(F.col(html).isNotNull()).select(F.col(url).alias(src), F.explode(targets).alias(dst))
