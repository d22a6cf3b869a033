"""Parser for the registry source: nested, paginated JSON with job listings from all industries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import struct, transform, when

from joblens.functions.json_values import (
    extract_salary_bound,
    is_object,
    parse_json_array,
    extract_string,
)
from joblens.functions.text import NO_LINK, NOT_SPECIFIED


def listings_in(body: Column) -> Column:
    """Parse ``results.vacancies`` into an array of listings.

    Elements without a vacancy object become null. Returns null if the array is missing.
    """
    return transform(parse_json_array(body, "$.results.vacancies"), _build_listing)


def _build_listing(entry: Column) -> Column:
    listing = struct(
        extract_string(entry, "$.vacancy['job-name']", NOT_SPECIFIED).alias("title"),
        extract_string(entry, "$.vacancy.company.name", NOT_SPECIFIED).alias("company"),
        extract_salary_bound(entry, "$.vacancy.salary_min").alias("salary_min"),
        extract_salary_bound(entry, "$.vacancy.salary_max").alias("salary_max"),
        extract_string(entry, "$.vacancy.region.name", NOT_SPECIFIED).alias("region"),
        extract_string(
            entry, "$.vacancy.requirement.qualification", NOT_SPECIFIED
        ).alias("skills_req"),
        extract_string(entry, "$.vacancy.vac_url", NO_LINK).alias("link"),
    )
    return when(is_object(entry, "$.vacancy"), listing)
