"""Parser for the remote source: a flat JSON array whose first element is a notice rather than a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, struct, transform, try_variant_get, when

from joblens.functions.json_values import (
    extract_salary_bound,
    is_object,
    parse_json_array,
    extract_string,
)
from joblens.functions.text import NOT_SPECIFIED, null_to_empty


def listings_in(body: Column) -> Column:
    """Parse ``body`` into an array of listings, skipping the first element.

    Non-object elements and jobs with a null title become null. Returns null if ``body`` is not a JSON array.
    """
    return transform(
        F.filter(parse_json_array(body), lambda _, index: index > 0), _build_listing
    )


def _build_listing(job: Column) -> Column:
    title = extract_string(job, "$.position", NOT_SPECIFIED)
    listing = struct(
        extract_string(job, "$.company", NOT_SPECIFIED).alias("company"),
        title.alias("title"),
        extract_string(job, "$.location", "Remote").alias("location"),
        extract_salary_bound(job, "$.salary_min").alias("salary_min"),
        extract_salary_bound(job, "$.salary_max").alias("salary_max"),
        null_to_empty(
            array_join(try_variant_get(job, "$.tags", "array<string>"), ", ")
        ).alias("skills"),
        extract_string(job, "$.url", "").alias("link"),
    )
    return when(is_object(job) & title.isNotNull(), listing)
