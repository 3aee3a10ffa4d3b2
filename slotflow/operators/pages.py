"""Stored web pages: title, body text, body HTML and navigation links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.functions import html_fields
from slotflow.functions.html_fields import page_fields
from slotflow.session import ship_by_value

PAGE_FIELDS_SCHEMA = ("page_id long, url string, title string, body_text string, body_html string, "
                      "nav_links array<string>")


def extract_page_fields(pages: DataFrame, url_regex: str = r"^https?://", nav_class: str = "nav-list") -> DataFrame:
    """Fields of pages whose URL matches ``url_regex`` (matched anywhere; anchor it to match whole).

    The URL filter runs in the JVM before the pages reach Python, so only
    matching pages are shipped to the parser, batch by batch through Arrow.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [page_fields(h, nav_class) for h in pdf["html"]]
            yield pd.DataFrame({
                "page_id": pdf["page_id"], "url": pdf["url"],
                "title": [r[0] for r in rows], "body_text": [r[1] for r in rows],
                "body_html": [r[2] for r in rows], "nav_links": [list(r[3]) for r in rows],
            })

    ship_by_value(html_fields)
    chosen = pages.where(F.col("url").rlike(url_regex)).select("page_id", "url", "html")
    return chosen.mapInPandas(run, PAGE_FIELDS_SCHEMA)
