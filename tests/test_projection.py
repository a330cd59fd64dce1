"""Final shares projected from early counts, with the election in question left out of the training."""

from __future__ import annotations

import datetime

import pytest

from ballotmap.operators.counting import project_counts
from ballotmap.sources import tables


@pytest.mark.parametrize("minutes", [20, 60])
def test_projection_beats_the_partial_share(spark, data_root, minutes):
    counts = tables.count_feed(spark, f"{data_root}/sf0.01")
    cutoff = datetime.datetime(2024, 10, 6, 20, tzinfo=datetime.timezone.utc) + datetime.timedelta(minutes=minutes)
    rows = project_counts(counts, 2024, cutoff, (2016, 2020)).collect()
    raw = sum(abs(r.reported_share - r.final_share) for r in rows)
    projected = sum(abs(r.projected_share - r.final_share) for r in rows)
    assert projected < 0.5 * raw
    later = counts.where(f"election_year < 2024 or received_at <= timestamp '{cutoff:%Y-%m-%d %H:%M:%S}+00:00'")
    assert {(r[0], r[1], round(r[3], 9)) for r in rows if r.reported_share} == {
        (r[0], r[1], round(r[3], 9)) for r in project_counts(later, 2024, cutoff, (2016, 2020)).collect()
    }


def test_worked_example(spark):
    """Made-up counts of two sections: the slow one leaned to 22 by 40 points more in both earlier elections."""
    at = lambda year, hour: datetime.datetime(year, 10, 6, hour)
    votes = {(2016, 1): (70, 30), (2016, 2): (30, 70), (2020, 1): (60, 40), (2020, 2): (20, 80), (2024, 1): (100, 100), (2024, 2): (60, 140)}
    rows = [(at(year, 20 + section), year, "c", section, n, v) for (year, section), pair in votes.items() for n, v in zip(("11", "22"), pair)]
    rows += rows[:3] + [(at(2024, 21), 2024, "c", 1, "95", 50), (at(2024, 23), 2024, "late", 9, "11", 5)]
    feed = spark.createDataFrame(rows, "received_at timestamp, election_year int, cd_municipio string, section_id long, nr_votavel string, qt_votos long")
    got = {r.nr_votavel: r for r in project_counts(feed, 2024, at(2024, 21), (2016, 2020)).collect()}
    # The slow section is expected to give 11 a share 40 points lower again: 10 per cent of 200 votes.
    assert {n: (r.reported_share, r.projected_share, r.final_share) for n, r in got.items()} == {
        "11": (50.0, pytest.approx(30.0), 40.0), "22": (50.0, pytest.approx(70.0), 60.0),
    }
    assert (got["11"].reported_sections, got["11"].expected_sections) == (1, 2)
    done = project_counts(feed, 2024, at(2024, 23), (2016, 2020)).where("cd_municipio = 'c'").collect()
    assert all(r.projected_share == pytest.approx(r.final_share) for r in done)
