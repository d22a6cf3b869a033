"""Incremental upserts and change tracking for the board table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from joblens import scratch
from joblens.functions.links import link_key, build_vacancy_link
from joblens.functions.text import strip
from joblens.operators.dedup import keep_last
from joblens.operators.ordered import slice_evenly, with_previous, with_running_total
from joblens.operators.reshape import explode_variants, union_all, conform_to_schema
from joblens.schemas import ARRIVAL_COLUMNS, LISTING_COLUMNS, TABLES
from joblens.sources.board import stored_vacancies
from joblens.sources.tables import (
    read_table,
    read_table_or_empty,
    upsert_table,
    write_table,
)
from joblens.sources.upsert_table import UpsertTable

BOARD_COLUMNS = tuple(dict.fromkeys(["link", *LISTING_COLUMNS["board"]]))
TRACKED_COLUMNS = ("title", "salary_min", "salary_max", "salary_text")


def apply_batches(existing: DataFrame, batches: DataFrame) -> DataFrame:
    """Merge ``batches`` into ``existing``, keeping the entire last row to arrive for each exact link.

    ``action`` is relative to the initial load, not to the last upsert, so batches give the same rows
    whether they are applied one by one, together or twice.
    """
    combined = union_all(
        [
            existing.withColumn("loaded", ~col("action").eqNullSafe("inserted")),
            conform_to_schema(batches, TABLES["board_listings"]).withColumn(
                "loaded", lit(False)
            ),
        ]
    )
    latest_per_link = keep_last(
        combined, ["link"], list(ARRIVAL_COLUMNS), any_loaded=F.max("loaded")
    )
    action = (
        when(isnull("batch_id"), "kept")
        .when(col("any_loaded"), "replaced")
        .otherwise("inserted")
    )
    return latest_per_link.withColumn("action", action).drop("loaded", "any_loaded")


def open_board(spark: SparkSession, data_dir: str, out_dir: str) -> UpsertTable:
    """Open the board table in ``out_dir``. If missing, seed it with the latest row per link in ``data_dir``, if any."""
    board = upsert_table(spark, out_dir, "board_listings")
    if not board.exists():
        initial_listings = read_table_or_empty(spark, data_dir, "board_listings")
        board.replace(keep_last(initial_listings, ["link"], list(ARRIVAL_COLUMNS)))
    return board


def read_vacancy_rows(board: UpsertTable, vacancy_ids: DataFrame) -> DataFrame:
    """Read the stored rows for ``vacancy_ids``, matching any variant of their links, and add ``vacancy_id``."""
    return stored_vacancies(
        board.read_matching(
            vacancy_ids.select(build_vacancy_link("vacancy_id").alias("link"))
        )
    )


def upsert_batches(board: UpsertTable, batches: DataFrame) -> None:
    """Upsert ``batches`` into the stored table, reading and writing only the partitions that hold their links."""
    board.upsert(
        apply_batches(board.read_matching(batches), batches).filter(
            isnotnull("batch_id")
        )
    )


def upsert_board(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert ``board_batches`` into the board table in ``out_dir``, initializing it from ``data_dir`` if missing."""
    board = upsert_table(spark, out_dir, "board_listings")
    batches = read_table_or_empty(spark, data_dir, "board_batches")
    if board.exists():
        upsert_batches(board, batches)
    else:
        board.replace(
            apply_batches(
                read_table_or_empty(spark, data_dir, "board_listings"), batches
            )
        )
    return board.read()


def with_actions(board: DataFrame) -> DataFrame:
    """Select the board columns, plus the ``batch_id`` and ``action`` of each row's last write."""
    return board.select(
        *BOARD_COLUMNS, "batch_id", coalesce("action", lit("kept")).alias("action")
    )


def upsert_by_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incremental batches into the board table by link, replacing matched rows in full."""
    return with_actions(
        upsert_board(spark, data_dir, out_dir or scratch.new_folder(spark))
    )


def describe_changes(changes: DataFrame) -> DataFrame:
    """Return the inserts and updates in `UpsertTable.changes_since` with their changed columns, skipping no-ops."""
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",",
        *[when(~old[name].eqNullSafe(new[name]), name) for name in BOARD_COLUMNS[1:]],
    )
    return changes.filter(old.isNull() | (changed_columns != "")).select(
        "link",
        when(old.isNull(), "insert").otherwise("update").alias("change"),
        "new.batch_id",
        changed_columns.alias("changed_columns"),
        "new.title",
        *[
            expr(f"{side}.salary_{bound} AS {side}_salary_{bound}")
            for side in ("old", "new")
            for bound in ("min", "max")
        ],
    )


def board_upsert_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incremental batches into the board table and write the resulting change feed to ``board_changes``.

    Re-scraped links with no changes are omitted. A run with no changes leaves the previous output in place.
    """
    out_dir = out_dir or scratch.new_folder(spark)
    board = open_board(spark, data_dir, out_dir)
    snapshot = board.manifest()
    upsert_batches(board, read_table_or_empty(spark, data_dir, "board_batches"))
    return write_table(
        describe_changes(board.changes_since(snapshot)),
        out_dir,
        "board_changes",
        keep_old_if_empty=True,
    )


def with_link_key(batches: DataFrame) -> DataFrame:
    """Drop rows without a link and add ``link_key``, the normalized key shared by all variants of a link."""
    return batches.filter(strip("link") != "").withColumn("link_key", link_key("link"))


def version_history(batches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a link's consecutive scrapes with equal `TRACKED_COLUMNS`."""
    keys, order_by = ["link_key"], ["scraped_at"]
    valid = (
        with_link_key(batches)
        .filter(isnotnull("scraped_at"))
        .select(*keys, *order_by, "row_id", *TRACKED_COLUMNS)
    )
    scrapes = slice_evenly(
        keep_last(valid, keys + order_by, ["row_id"]), keys, order_by
    )

    is_new_version = ~col("previous").eqNullSafe(struct(*TRACKED_COLUMNS))
    flagged = with_previous(scrapes, keys, order_by, TRACKED_COLUMNS).withColumn(
        "opens", is_new_version.cast("int")
    )
    versioned = with_running_total(
        scratch.checkpoint(flagged.drop("previous")), keys, order_by, "opens"
    )

    # Emit each scrape twice: as a member of its own version, and as a valid_to candidate for the previous one.
    version_no = col("running_total").cast("int")
    variants = explode_variants(
        {"version_no": version_no, "member": True},
        {"version_no": version_no - 1, "member": False},
    )
    is_member = col("member")
    return (
        versioned.select(*keys, *order_by, *TRACKED_COLUMNS, variants)
        .filter(col("version_no") > 0)
        .groupBy(*keys, "version_no")
        .agg(
            *[
                F.min(when(is_member, col(name))).alias(name)
                for name in TRACKED_COLUMNS
            ],
            F.min(when(is_member, col("scraped_at"))).alias("valid_from"),
            F.min(when(~is_member, col("scraped_at"))).alias("valid_to"),
            count_if(is_member).alias("scrapes"),
        )
    )


def board_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``board_history``: the versions of each vacancy's title and salary, which the upsert overwrites."""
    return write_table(
        version_history(read_table(spark, data_dir, "board_batches")),
        out_dir,
        "board_history",
    )
