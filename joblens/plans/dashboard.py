"""The job-market dashboard: filter options, a combined report of all its tables, and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    isnotnull,
    lit,
    when,
)

from joblens import scratch
from joblens.functions.dates import to_utc_date
from joblens.functions.skills import skill_tokens
from joblens.operators.ordered import slice_evenly, with_running_total
from joblens.operators.quantiles import weighted_quantiles
from joblens.operators.ranking import top_per_group
from joblens.operators.reshape import constant_rows, explode_variants, union_all
from joblens.plans.archive import ARCHIVE, read_translated_postings, read_postings
from joblens.sources.csv_files import write_csv
from joblens.sources.tables import write_table

TOP_GROUPS, TOP_SKILLS = 12, 15
BOX_PLOT_QUANTILES = {"min": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1}
EXPORT_COLUMNS = (
    "posting_id",
    "source",
    "title",
    "company",
    "loc_en",
    "specialty",
    "salary_mid",
    "salary_text",
    "skills",
    "published_at",
    "url",
)


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. Empty ``specialties`` matches all specialties, and salary bounds are inclusive."""

    specialties: Sequence[str] = ()
    salary_from: float | None = None
    salary_to: float | None = None

    def keeps(self) -> Column:
        predicate = (
            col("specialty").isin(*self.specialties) if self.specialties else lit(True)
        )
        if self.salary_from is not None:
            predicate &= col("salary_mid") >= self.salary_from
        if self.salary_to is not None:
            predicate &= col("salary_mid") <= self.salary_to
        return predicate


DEFAULT_SELECTION = Selection()
SAVED_SELECTIONS = {
    "data_roles": Selection(
        ("Data Science / ML", "Data Engineer", "Data Analyst / BI"), 100_000, 400_000
    ),
    "low_pay": Selection((), 0, 80_000),
    "other_only": Selection(("Other",), 0, 1_000_000),
}
WEB_DEVELOPERS = Selection(("Backend", "Frontend", "Full Stack"), 100_000, 300_000)


class Chart(NamedTuple):
    """A report section: the top items of a dimension ranked by one metric, and the metrics to show for them."""

    dimension: str
    ranked_by: str
    metrics: Sequence[str]
    length: int = TOP_GROUPS


CHARTS = {
    "top_locations": Chart("location", "count", ["count"]),
    "location_medians": Chart("location", "count", ["median"]),
    "location_box": Chart("location", "count", list(BOX_PLOT_QUANTILES)),
    "top_specialties": Chart("specialty", "count", ["count"]),
    "specialty_medians": Chart("specialty", "median", ["median"]),
    "specialty_box": Chart("specialty", "count", list(BOX_PLOT_QUANTILES)),
    "top_skills": Chart("skill", "count", ["count"], TOP_SKILLS),
}


def report(postings: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Compute the summary and all charts for each selection, as ``(selection, section, item, metric, place, value)``.

    Salaries and skills are each aggregated once, regardless of the number of charts and selections.
    """
    if not selections:
        raise ValueError("Give at least one selection")
    matches = array_compact(
        array(
            *[when(selection.keeps(), name) for name, selection in selections.items()]
        )
    )
    selected_postings = postings.withColumn("selection", explode(matches))
    salary_stats = scratch.checkpoint(_salary_groups(selected_postings))
    charts = _chart_rows(union_all([salary_stats, _skill_groups(selected_postings)]))
    return charts.unionByName(_summary_rows(salary_stats, list(selections)))


def _salary_groups(postings: DataFrame) -> DataFrame:
    dimensions = explode_variants(
        {"dimension": "market", "item": "all"},
        {"dimension": "location", "item": col("loc_en")},
        {"dimension": "specialty", "item": col("specialty")},
    )
    counts = postings.groupBy("selection", "loc_en", "specialty", "salary_mid").agg(
        count("*").alias("copies")
    )
    salaries = counts.select("selection", "salary_mid", "copies", dimensions)
    salary_stats = weighted_quantiles(
        salaries, ["selection", "dimension", "item"], "salary_mid", **BOX_PLOT_QUANTILES
    )
    return salary_stats.withColumnRenamed("n", "count")


def _skill_groups(postings: DataFrame) -> DataFrame:
    raw_skills = postings.select("selection", "skills")
    mentions = raw_skills.select(
        "selection", explode(skill_tokens("skills")).alias("item")
    )
    return (
        mentions.groupBy("selection", "item")
        .count()
        .withColumn("dimension", lit("skill"))
    )


def _chart_rows(group_stats: DataFrame) -> DataFrame:
    rank_metrics = sorted({chart.ranked_by for chart in CHARTS.values()})
    rankings = explode_variants(
        *[
            {"ranked_by": name, "figure": col(name).cast("double")}
            for name in rank_metrics
        ]
    )
    top_items = top_per_group(
        group_stats.select("*", rankings).filter(isnotnull("figure")),
        ["selection", "dimension", "ranked_by"],
        [desc("figure"), "item"],
        max(chart.length for chart in CHARTS.values()),
    )

    def is_in_chart(chart: Chart) -> Column:
        is_same_ranking = (col("dimension") == chart.dimension) & (
            col("ranked_by") == chart.ranked_by
        )
        return is_same_ranking & (col("place") <= chart.length)

    cells = [
        {
            "section": section,
            "metric": metric,
            "value": col(metric).cast("double"),
            "shown": is_in_chart(chart),
        }
        for section, chart in CHARTS.items()
        for metric in chart.metrics
    ]
    visible_cells = top_items.select(
        "selection", "item", "place", explode_variants(*cells)
    ).filter("shown")
    return visible_cells.select(
        "selection", "section", "item", "metric", "place", "value"
    )


def _summary_rows(salary_stats: DataFrame, selections: Sequence[str]) -> DataFrame:
    dimension = col("dimension")
    metrics = {
        "rows": coalesce(F.max(when(dimension == "market", col("count"))), lit(0)),
        "median": F.max(when(dimension == "market", col("median"))),
        "specialties": count_if(dimension == "specialty"),
        "locations": count_if(dimension == "location"),
    }
    # A selection that matches no postings has no groups, so add a placeholder row to ensure it gets a summary.
    placeholder_rows = constant_rows(
        salary_stats.sparkSession, *[{"selection": name} for name in selections]
    )
    return (
        union_all([salary_stats, placeholder_rows])
        .groupBy("selection")
        .agg(*[value.cast("double").alias(name) for name, value in metrics.items()])
        .unpivot("selection", list(metrics), "metric", "value")
        .withColumns({"section": lit("summary"), "item": lit("all"), "place": lit(1)})
    )


def market_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """Compute every table of the dashboard for one selection and write them to ``market_report``."""
    report_rows = report(
        read_translated_postings(spark, data_dir, table), {"chosen": selection}
    )
    return write_table(report_rows.drop("selection"), out_dir, "market_report")


def market_report_filtered(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
    table: str = ARCHIVE,
) -> DataFrame:
    """Compute the dashboard for several named selections in one run."""
    return report(read_translated_postings(spark, data_dir, table), selections)


def choices(postings: DataFrame) -> DataFrame:
    """Return the specialties numbered in sort order, each with the global minimum and maximum salary."""
    ranges = postings.groupBy("specialty").agg(
        F.min("salary_mid").alias("low"), F.max("salary_mid").alias("high")
    )
    sliced = slice_evenly(ranges.withColumn("one", lit(1)), [], ["specialty"])
    return with_running_total(sliced, [], ["specialty"], "one").select(
        "specialty",
        col("running_total").cast("int").alias("choice_no"),
        sliced.agg(F.min("low")).scalar().alias("salary_lo"),
        sliced.agg(F.max("high")).scalar().alias("salary_hi"),
    )


def filter_choices(
    spark: SparkSession, data_dir: str, table: str = ARCHIVE
) -> DataFrame:
    """Return the dashboard's filter options: the sorted specialties and the salary bounds."""
    return choices(read_postings(spark, data_dir, table))


def export_selection_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = WEB_DEVELOPERS,
    table: str = ARCHIVE,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Export the postings behind a selection to ``selection.csv``, unless there are none.

    The default selection is web developers paid 100,000 to 300,000.
    """
    postings = read_translated_postings(spark, data_dir, table).filter(
        selection.keeps()
    )
    return write_csv(
        postings.select(*EXPORT_COLUMNS), out_dir, "selection", byte_order_mark
    )


def export_monthly_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
    table: str = ARCHIVE,
) -> DataFrame:
    """Export the postings to ``monthly.csv`` for spreadsheets, partitioned by collection month.

    All partitions are published atomically, so readers never see a mix of two exports. Returns control totals
    for each month, read back from the files.
    """
    postings = read_translated_postings(spark, data_dir, table).filter(
        selection.keeps()
    )
    month = coalesce(
        date_format(to_utc_date("collected_at"), "yyyy-MM"), lit("undated")
    ).alias("month")
    exported = write_csv(
        postings.select(*EXPORT_COLUMNS, month),
        out_dir,
        "monthly",
        True,
        folder_per="month",
    )
    return exported.groupBy("month").agg(
        count("*").alias("postings"),
        F.sum("salary_mid").alias("salary_sum"),
        F.min("posting_id").alias("first_id"),
        F.max("posting_id").alias("last_id"),
    )
