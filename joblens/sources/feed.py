"""Parser for the feed source: RSS with item titles in the format ``Company: Role``."""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, size, split, struct, transform, when

from joblens.functions.text import NOT_SPECIFIED, strip
from joblens.sources.markup import parse_bodies, text_fields

_FIELDS = ("title", "link")


def listings_in(body: Column) -> Column:
    """Extract one listing per channel item, or return null if the body is not well-formed XML."""
    return transform(
        parse_bodies(body, _parse_items, pa.list_(pa.struct(text_fields(*_FIELDS)))),
        _build_listing,
    )


def _parse_items(body: str) -> list[dict[str, str]]:
    def extract_text(child: ElementTree.Element | None) -> str:
        return "" if child is None else "".join(child.itertext())

    items = ElementTree.fromstring(body).iterfind("channel/item")
    return [{name: extract_text(item.find(name)) for name in _FIELDS} for item in items]


def _build_listing(item: Column) -> Column:
    parts = split(item["title"], ":", 2)
    return struct(
        when(size(parts) == 2, strip(parts[0]))
        .otherwise(NOT_SPECIFIED)
        .alias("company"),
        strip(element_at(parts, -1)).alias("title"),
        lit("Remote").alias("location"),
        lit(NOT_SPECIFIED).alias("salary"),
        strip(item["link"]).alias("link"),
    )
