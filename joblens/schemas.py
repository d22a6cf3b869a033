"""Schemas and upsert keys for the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampType()

# In order of priority: when two sources list the same vacancy, the earlier one is kept.
SOURCES = ("feed", "remote", "registry", "board", "card", "anchor")


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def listings_table_name(source: str) -> str:
    return f"{source}_listings"


_SALARY_BOUND_COLUMNS = {"salary_min": LONG, "salary_max": LONG}

LISTING_COLUMNS = {
    "feed": dict(company=TEXT, title=TEXT, location=TEXT, salary=TEXT, link=TEXT),
    "remote": dict(
        company=TEXT,
        title=TEXT,
        location=TEXT,
        **_SALARY_BOUND_COLUMNS,
        skills=TEXT,
        link=TEXT,
    ),
    "registry": dict(
        title=TEXT,
        company=TEXT,
        **_SALARY_BOUND_COLUMNS,
        region=TEXT,
        skills_req=TEXT,
        link=TEXT,
    ),
    "board": dict(
        title=TEXT,
        company=TEXT,
        **_SALARY_BOUND_COLUMNS,
        region=TEXT,
        skills_req=TEXT,
        link=TEXT,
        salary_text=TEXT,
    ),
    "card": dict(
        pub_date=TEXT,
        company=TEXT,
        title=TEXT,
        salary=TEXT,
        skills=TEXT,
        meta_info=TEXT,
        link=TEXT,
    ),
    "anchor": dict(title=TEXT, company=TEXT, salary=TEXT, region=TEXT, link=TEXT),
}

# Ingestion metadata. Each source table stores only the columns that apply to it; the rest are read as null.
# Sorting by these columns, nulls first, yields loaded rows, then rows parsed from pages, then rows from later batches.
ARRIVAL_COLUMNS = dict(batch_id=LONG, payload_id=LONG, item_no=INT, row_id=LONG)

_POSTING_DETAILS = dict(
    source=TEXT,
    title=TEXT,
    company=TEXT,
    location=TEXT,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    salary_mid=DOUBLE,
    salary_text=TEXT,
    skills=TEXT,
    specialty=TEXT,
    published_at=DATE,
)
POSTING_COLUMNS = dict(url=TEXT, **_POSTING_DETAILS)

TABLES = {
    "payloads": struct(
        payload_id=LONG,
        batch_id=LONG,
        source=TEXT,
        kind=TEXT,
        search_term=TEXT,
        url=TEXT,
        status=INT,
        fetched_at=TIME,
        body=TEXT,
    ),
    **{
        listings_table_name(source): struct(
            **ARRIVAL_COLUMNS, **LISTING_COLUMNS[source]
        )
        for source in SOURCES
    },
    "board_batches": struct(
        row_id=LONG, batch_id=LONG, scraped_at=TIME, **LISTING_COLUMNS["board"]
    ),
    "source_files": struct(file_id=LONG, source=TEXT, content=TEXT),
    "postings": struct(**POSTING_COLUMNS),
    "posting_archive": struct(
        posting_id=LONG, **_POSTING_DETAILS, url=TEXT, collected_at=TIME
    ),
    "stack_postings": struct(stack_id=LONG, title=TEXT, skills=TEXT),
    "specialty_rules": struct(priority=INT, label=TEXT, pattern=TEXT),
    "location_names": struct(location=TEXT, loc_en=TEXT),
}
TABLES["board_listings"].add("action", TEXT)

UPSERT_KEYS = {
    **{listings_table_name(source): ("link",) for source in SOURCES},
    "board_latest": ("link_key",),
    "board_pending": ("vacancy_id",),
    "board_retired": ("link",),
    "dashboard_tops": ("section", "item"),
    "detail_fetch_lag": ("vacancy_id",),
    "fetch_queue": ("vacancy_id",),
    "fetched_vacancies": ("vacancy_id",),
    "live_candidates": ("source", "link"),
    "live_postings": ("url",),
    "pay_alerts": ("url",),
    "skipped_payloads": ("payload_id",),
    "weekly_demand": ("week_start", "specialty"),
}
