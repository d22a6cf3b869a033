"""Tests for the shuffle size of cross-source listing matching."""

from joblens.learning.matching import match_reworded_listings
from tests.samples import listing
from tests.shuffles import measure_shuffle


def test_matching_shuffles_about_a_kilobyte_per_listing(spark, data, tmp_path):
    # Synthetic vacancies, 500 of which appear in both sources.
    def make_row(row_id: int) -> dict:
        title = f"Senior backend developer for payments, team {row_id % 701}"
        skills = f"sql, tool {row_id}"
        overrides = dict(
            row_id=row_id,
            title=title,
            company=f"Firm {row_id % 997}",
            skills=skills,
            skills_req=skills,
        )
        return listing(str(row_id), **overrides)

    data.add("remote_listings", map(make_row, range(10_000))).add(
        "board_listings", map(make_row, range(9500, 19_500))
    )
    shuffle = measure_shuffle(
        spark,
        tmp_path / "log",
        lambda: match_reworded_listings(spark, data.complete().path),
    )
    matches = sorted(
        (row.source, row.row_id, row.match_source, row.match_row_id)
        for row in shuffle.result
    )
    assert matches == [
        (source, i, "remote", i)
        for source in ("board", "remote")
        for i in range(9500, 10_000)
    ]
    assert 0 < shuffle.bytes / 20_000 < 1200
