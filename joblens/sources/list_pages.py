"""Parse the five sources whose list pages contain complete listings, in a single scan of the raw payloads.

Supports both batch and streaming. JSON and XML are parsed without a shuffle; HTML is repartitioned first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from joblens.functions.evaluation import evaluate_once
from joblens.functions.text import match_text, null_to_empty
from joblens.operators.dedup import keep_first
from joblens.operators.keywords import OTHER, KeywordRules
from joblens.schemas import LISTING_COLUMNS
from joblens.session import DUPLICATE_JSON_KEY_SETTINGS, apply_defaults
from joblens.sources import anchors, cards, feed, registry, remote
from joblens.sources.markup import repartition_pages

READERS = {
    "feed": feed.listings_in,
    "remote": remote.listings_in,
    "registry": registry.listings_in,
    "card": cards.listings_in,
    "anchor": anchors.listings_in,
}
HTML_SOURCES = frozenset(("card", "anchor"))
# This source covers all occupations, so only jobs that match a keyword rule are ingested from it.
ALL_OCCUPATIONS_SOURCE = "registry"


def parse_pages(payloads: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return one row per payload from ``sources``, with either its parsed ``listings`` or a ``problem``."""
    apply_defaults(payloads.sparkSession, DUPLICATE_JSON_KEY_SETTINGS)
    column_types = {
        name: data_type
        for source in sources
        for name, data_type in LISTING_COLUMNS[source].items()
    }
    fetch_ok = col("status").eqNullSafe(200)

    def parse_listings(source: str) -> Column:
        def align_schema(listing: Column) -> Column:
            source_columns = LISTING_COLUMNS[source]
            fields = [
                (
                    listing[name]
                    if name in source_columns
                    else lit(None).cast(data_type)
                ).alias(name)
                for name, data_type in column_types.items()
            ]
            return when(listing.isNotNull(), struct(*fields))

        return transform(
            READERS[source](when(fetch_ok & (col("source") == source), col("body"))),
            align_schema,
        )

    problem = (
        when(~fetch_ok, "failed")
        .when(null_to_empty("body") == "", "empty")
        .when(isnull("listings"), "unreadable")
    )
    source_payloads = payloads.filter(col("source").isin(*sources))
    return (
        (
            source_payloads
            if HTML_SOURCES.isdisjoint(sources)
            else repartition_pages(source_payloads)
        )
        .withColumn("listings", evaluate_once(coalesce(*map(parse_listings, sources))))
        .select(
            "source",
            "batch_id",
            "payload_id",
            "url",
            problem.alias("problem"),
            "listings",
        )
    )


def explode_listings(pages: DataFrame) -> DataFrame:
    """Return one row per listing, with its 1-based position on the page as ``item_no``."""
    return (
        pages.select(
            "source", "payload_id", posexplode("listings").alias("index", "listing")
        )
        .filter(isnotnull("listing"))
        .select(
            "source", "listing.*", "payload_id", (col("index") + 1).alias("item_no")
        )
    )


def drop_non_it_listings(listings: DataFrame, rules: KeywordRules) -> DataFrame:
    needs_filtering = col("source") == ALL_OCCUPATIONS_SOURCE
    labelled = rules.with_label(
        listings, when(needs_filtering, match_text("title", "skills_req"))
    )
    return labelled.filter(~needs_filtering | (col("specialty") != OTHER)).drop(
        "specialty"
    )


def deduplicate_by_link(listings: DataFrame) -> DataFrame:
    """Keep the first ingested listing for each source and link. This also handles duplicate payloads."""
    return keep_first(listings, ["source", "link"], ["payload_id", "item_no"])


def source_listings(
    pages: DataFrame, source: str, get_rules: Callable[[], KeywordRules]
) -> DataFrame:
    """Return the deduplicated listings for one source's table. ``get_rules`` is only called if the source needs it."""
    listings = explode_listings(pages.filter(col("source") == source))
    if source == ALL_OCCUPATIONS_SOURCE:
        listings = drop_non_it_listings(listings, get_rules())
    columns = dict.fromkeys(["link", *LISTING_COLUMNS[source], "payload_id", "item_no"])
    return deduplicate_by_link(listings.select("source", *columns)).drop("source")
