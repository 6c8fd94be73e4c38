"""Offense reports against reference SQL, plus a hand-made messy sheet."""

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tally.plans import incidents
from tally.plans import incidents_sql as S
from tally.reports import incidents as R
from tests.conftest import data_root
from tests.support import assert_same_rows, duck

CASES = [
    (R.offense_clean, S.OFFENSE_CLEAN, ["file_name", "row_index"]),
    (R.offense_unparsed_cells, S.OFFENSE_UNPARSED_CELLS, ["file_name", "row_index", "metric"]),
    (R.workbook_header_audit, S.WORKBOOK_HEADER_AUDIT, ["file_name", "expected"]),
    (R.offense_shares, S.OFFENSE_SHARES, ["file_name", "row_index"]),
    (R.offense_long, S.OFFENSE_LONG, ["file_name", "row_index", "metric"]),
    (R.offense_leaderboard, S.OFFENSE_LEADERBOARD, ["file_name", "position"]),
    (R.offense_total_check, S.OFFENSE_TOTAL_CHECK, ["file_name", "metric"]),
    (R.population_latest_estimate, S.POPULATION_LATEST_ESTIMATE, None),
    (R.offense_rates_national, S.OFFENSE_RATES_NATIONAL, ["file_name", "row_index"]),
    (R.offense_rates_by_area, S.OFFENSE_RATES_BY_AREA, ["area", "year"]),
    (R.area_rate_leaderboard, S.AREA_RATE_LEADERBOARD, ["year", "area"]),
    (R.offense_rate_leaderboard, S.OFFENSE_RATE_LEADERBOARD, ["year", "offense_category", "position"]),
    (R.offense_share_leaderboard, S.OFFENSE_SHARE_LEADERBOARD, ["year", "offense_category", "position"]),
    (R.offense_category_trend, S.OFFENSE_CATEGORY_TREND, ["year", "offense_category"]),
    (R.offense_year_over_year, S.OFFENSE_YEAR_OVER_YEAR, ["area", "year", "offense_category"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, report, sql, keys):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(report(spark, folder), duck(folder, sql), keys, rel=1e-9, abs_=1e-9)


def _sheet(spark):
    # A made-up workbook: three title rows, a header with a blank-header
    # column, a padded total row, a withheld count, a blank row and a footnote.
    grid = [
        ["Offenses by category, Testland, 2024", None, None, None, None, None],
        ["Reporting unit X", None, None, None, None, None],
        [None, None, None, None, None, None],
        ["Offense Category", None, "Incidents1", "Offenses", "Victims2", "Known\nOffenders3"],
        [" TOTAL\n", "9", "100", "120", "130", "90"],
        ["Alpha", None, "75", "90", "104", "60"],
        ["Beta", None, "25", "30", "26", "withheld"],
        [None, "7", None, None, None, None],
        [None, None, None, None, None, "30"],
        ["1 A footnote", None, None, None, None, None],
    ]
    rows = [("book.xlsx", 0, i, cells) for i, cells in enumerate(grid)]
    rows.append(("book.xlsx", 1, 0, ["Notes"]))
    return spark.createDataFrame(rows, "file_name string, sheet_index int, row_index int, cells array<string>")


def test_messy_sheet(spark):
    sheet = _sheet(spark)
    clean = incidents.offense_clean(sheet)
    got = {r.row_index: r for r in clean.collect()}
    assert sorted(got) == [4, 5, 6, 8, 9]
    assert got[4].is_total and not any(got[i].is_total for i in (5, 6, 8, 9))
    assert got[6].known_offenders is None and got[8].known_offenders == 30.0
    assert incidents.offense_long(clean).count() == 16
    alpha = [r for r in incidents.offense_shares(clean).collect() if r.offense_category == "Alpha"][0]
    assert (alpha.incident_share, alpha.offense_share, alpha.victim_share) == (0.75, 0.75, 0.8)
    bad = incidents.unparsed_cells(sheet).collect()
    assert [(r.row_index, r.metric, r.raw_value) for r in bad] == [(6, "known_offenders", "withheld")]
    pop = spark.createDataFrame([("United States ", 1, 2_000_000)], "NAME string, POPESTIMATE2023 long, POPESTIMATE2024 long")
    rates = {r.offense_category: r for r in incidents.rates_national(clean, pop).collect()}
    assert rates["Alpha"].incidents_per_100k == pytest.approx(3.75)
    assert rates["Alpha"].offenses_per_100k == pytest.approx(4.5)
    assert rates["Alpha"].victims_per_100k == pytest.approx(5.2)


@pytest.mark.parametrize("names", [[], ["United States", "United States"]])
def test_national_population_must_be_unique(spark, names):
    pop = spark.createDataFrame([(n, 5) for n in names] + [("Elsewhere", 7)], "NAME string, POPESTIMATE2024 long")
    with pytest.raises((PySparkException, Py4JJavaError)):
        incidents.latest_estimate(pop).collect()
