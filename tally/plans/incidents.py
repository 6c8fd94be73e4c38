"""Offense statistics from raw spreadsheet rows.

Input ``sheet_rows`` holds one row per spreadsheet row: ``file_name``,
``sheet_index``, ``row_index`` and the row's ``cells`` as text. On sheet 0
row 0 is a title ending in ``..., <area>, <year>``, row 3 is the header
and later rows hold one offense category each, a total row, subtotals,
blank and footnote rows. Header cells carry footnote digits; each file
may place its columns differently, so columns are found per file by name.

All parsing is done with Spark array and string expressions; files are
small groups, so per-file windows are bounded, and the per-file header is
joined to the rows it describes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.columns import (
    collapse_space,
    is_blank,
    normalize_label,
    parse_number,
    trim_space,
)
from tally.operators.measures import rate_per_capita
from tally.operators.ordering import top_rows_within
from tally.sources.files import csv_text_scan, first_available_scan

HEADER_ROW = 3
TITLE_ROW = 0
# Header texts of the count columns, footnote digits included, and the
# column each one maps to. The last header may be split over two lines.
HEADER_NAMES = {
    "offense_category": ("Offense Category",),
    "incidents": ("Incidents1",),
    "offenses": ("Offenses",),
    "victims": ("Victims2",),
    "known_offenders": ("Known Offenders3", "Known\nOffenders3"),
}
COUNTS = ("incidents", "offenses", "victims", "known_offenders")
SHARED = ("incidents", "offenses", "victims")
TOTAL_LABEL = "total"
NATION = "United States"
POPULATION_PREFIX = "POPESTIMATE"


def first_sheet(sheet_rows: DataFrame, sheet: int = 0) -> DataFrame:
    return sheet_rows.where(F.col("sheet_index") == sheet).select("file_name", "row_index", "cells")


def _position(header: Column, names: tuple[str, ...]) -> Column:
    """1-based position of the first header cell equal to one of ``names``; 0 if none."""
    found = [F.array_position(header, n).cast("int") for n in names]
    out = found[0]
    for f in found[1:]:
        out = F.when((out == 0) | ((f > 0) & (f < out)), f).otherwise(out)
    return out


def header_layout(grid: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Per file: the header cells, which columns are kept, and where each count sits."""
    header = grid.where(F.col("row_index") == header_row).select(
        "file_name", F.col("cells").alias("__header")
    )
    h = F.col("__header")
    return header.select(
        "file_name",
        F.transform(h, lambda x: ~is_blank(x)).alias("__kept"),
        *[_position(h, names).alias(f"__pos_{col}") for col, names in HEADER_NAMES.items()],
    )


def _cell(pos: str) -> Column:
    p = F.col(pos)
    return F.when(p > 0, F.try_element_at(F.col("cells"), p))


def offense_cells(sheet_rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Rows after the header with their raw label and count texts.

    A row is kept when at least one cell under a non-blank header is
    present; blank separator rows drop out, footnotes and stray rows stay.
    """
    grid = first_sheet(sheet_rows)
    layout = header_layout(grid, header_row)
    rows = grid.where(F.col("row_index") > header_row).join(layout, "file_name", "inner")
    present = F.exists(
        F.zip_with(F.col("__kept"), F.col("cells"), lambda k, c: k & c.isNotNull()),
        lambda x: x,
    )
    return rows.where(present).select(
        "file_name",
        "row_index",
        _cell("__pos_offense_category").alias("offense_category"),
        *[_cell(f"__pos_{c}").alias(f"raw_{c}") for c in COUNTS],
    )


def offense_clean(sheet_rows: DataFrame) -> DataFrame:
    """Typed category rows of every workbook's first sheet, total rows flagged."""
    cells = offense_cells(sheet_rows)
    return cells.select(
        "file_name",
        "row_index",
        "offense_category",
        *[parse_number(f"raw_{c}").alias(c) for c in COUNTS],
        F.coalesce(normalize_label("offense_category") == TOTAL_LABEL, F.lit(False)).alias("is_total"),
    )


def detail_rows(clean: DataFrame) -> DataFrame:
    return clean.where(~F.col("is_total")).drop("is_total")


def unparsed_cells(sheet_rows: DataFrame) -> DataFrame:
    """Count cells that hold text but not a number, with the text as written."""
    cells = offense_cells(sheet_rows)
    long = cells.select(
        "file_name",
        "row_index",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"raw_{c}").alias("raw_value")) for c in COUNTS])
        ).alias("m"),
    ).select("file_name", "row_index", "m.metric", "m.raw_value")
    return long.where(~is_blank("raw_value") & parse_number("raw_value").isNull())


def header_audit(sheet_rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Files whose header row lacks a mapped name for an expected column."""
    grid = first_sheet(sheet_rows)
    files = grid.select("file_name").distinct()
    layout = header_layout(grid, header_row)
    joined = files.join(layout, "file_name", "left")
    missing = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("expected"), F.coalesce(F.col(f"__pos_{c}") > 0, F.lit(False)).alias("found"))
                for c in HEADER_NAMES
            ]
        )
    ).alias("m")
    return joined.select("file_name", missing).where(~F.col("m.found")).select("file_name", "m.expected")


def offense_shares(clean: DataFrame) -> DataFrame:
    """Each non-total row's share of its file's incidents, offenses and victims.

    The divisor is the file's sum over non-total rows (subtotals included);
    a null value or a zero or null divisor gives a null share.
    """
    detail = detail_rows(clean)
    per_file = Window.partitionBy("file_name")
    names = {"incidents": "incident_share", "offenses": "offense_share", "victims": "victim_share"}
    return detail.select(
        "*", *[F.try_divide(F.col(c), F.sum(c).over(per_file)).alias(n) for c, n in names.items()]
    )


def offense_long(clean: DataFrame) -> DataFrame:
    """The four counts of every non-total row as (metric, value) rows, nulls kept."""
    detail = detail_rows(clean)
    return detail.unpivot(
        ["file_name", "row_index", "offense_category"], list(COUNTS), "metric", "value"
    )


def offense_leaderboard(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` categories with the most incidents in each workbook."""
    detail = detail_rows(clean)
    order = [
        F.col("incidents").desc_nulls_last(),
        F.col("offense_category").asc_nulls_last(),
        F.col("row_index").asc(),
    ]
    top = top_rows_within(detail, ["file_name"], order, k)
    return top.select("file_name", F.col("position").cast("int"), "row_index", "offense_category", "incidents")


def total_check(clean: DataFrame) -> DataFrame:
    """Each file's total row against the sum of its other rows, per count."""
    per_file = clean.groupBy("file_name").agg(
        F.min(F.when(F.col("is_total"), F.struct("row_index", *COUNTS))).alias("__total"),
        *[F.sum(F.when(~F.col("is_total"), F.col(c))).alias(f"__sum_{c}") for c in COUNTS],
    )
    long = per_file.select(
        "file_name",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("metric"),
                        F.col(f"__total.{c}").alias("total_value"),
                        F.col(f"__sum_{c}").alias("detail_sum"),
                    )
                    for c in COUNTS
                ]
            )
        ).alias("m"),
    )
    return long.select(
        "file_name", "m.metric", "m.total_value", "m.detail_sum",
        (F.col("m.total_value") - F.col("m.detail_sum")).alias("difference"),
    )


# Population ---------------------------------------------------------------

def estimate_columns(population: DataFrame, prefix: str = POPULATION_PREFIX) -> list[str]:
    """Names of the yearly estimate columns, in text order."""
    return sorted(c for c in population.columns if c.startswith(prefix))


def load_population(spark: SparkSession, vintages: Sequence[tuple[int, str]]) -> DataFrame:
    """Population estimates from the first of several CSV vintages that can be read.

    ``vintages`` are release years and paths in order of preference. If none
    can be read, the last error is raised. Returns ``vintage``, ``sumlev`` and
    ``name`` as stored, and the release's latest estimate.
    """
    years = {path: year for year, path in vintages}

    def read(spark: SparkSession, path: str) -> DataFrame:
        rows = csv_text_scan(spark, path)
        column = estimate_columns(rows)[-1]
        return rows.select(
            F.lit(years[path]).alias("vintage"), F.col("SUMLEV").alias("sumlev"), F.col("NAME").alias("name"),
            F.lit(column).alias("estimate_column"), F.col(column).cast("long").alias("population"),
        )

    return first_available_scan(spark, [path for _, path in vintages], read)


def latest_estimate(population: DataFrame, area: str = NATION) -> DataFrame:
    """``(estimate_column, population)`` of the one row named ``area``.

    The column is the greatest estimate column in text order. Evaluating the
    result fails unless exactly one row's trimmed name equals ``area``.
    """
    column = estimate_columns(population)[-1]
    match = population.where(trim_space("NAME") == area).agg(
        F.count(F.lit(1)).alias("__n"), F.max(F.col(column)).alias("__v")
    )
    value = F.when(F.col("__n") == 1, F.col("__v").cast("double")).otherwise(
        F.raise_error(F.format_string(f"expected one population row named {area!r}, found %d", F.col("__n")))
    )
    return match.select(F.lit(column).alias("estimate_column"), value.alias("population"))


def rates_national(clean: DataFrame, population: DataFrame, area: str = NATION) -> DataFrame:
    """Non-total rows with incidents, offenses and victims per 100,000 national residents."""
    p = latest_estimate(population, area).select("population").scalar()
    detail = detail_rows(clean)
    return detail.select(
        "*", *[rate_per_capita(c, p).alias(f"{c}_per_100k") for c in SHARED]
    )


def population_by_area_year(population: DataFrame) -> DataFrame:
    """``(area, year, population)`` for names held by exactly one row.

    A name on several rows is ambiguous and gives no population.
    """
    name = trim_space("NAME")
    years = [(c, c[len(POPULATION_PREFIX):]) for c in estimate_columns(population)]
    long = population.select(
        name.alias("area"),
        F.explode(
            F.array(
                *[F.struct(F.lit(y).try_cast("int").alias("year"), F.col(c).cast("long").alias("population"))
                  for c, y in years]
            )
        ).alias("p"),
    ).select("area", "p.year", "p.population")
    unique = population.groupBy(name.alias("area")).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == 1)
    return long.join(unique.select("area"), "area", "left_semi")


def workbook_area_year(sheet_rows: DataFrame) -> DataFrame:
    """``(file_name, area, year)`` from the title cell ``..., <area>, <year>``."""
    title = first_sheet(sheet_rows).where(F.col("row_index") == TITLE_ROW).select(
        "file_name", F.split(F.try_element_at(F.col("cells"), F.lit(1)), ",").alias("__parts")
    )
    return title.select(
        "file_name",
        trim_space(F.try_element_at(F.col("__parts"), F.lit(-2))).alias("area"),
        trim_space(F.try_element_at(F.col("__parts"), F.lit(-1))).try_cast("int").alias("year"),
    )


def area_counts(sheet_rows: DataFrame) -> DataFrame:
    """Counts per area and year, over all workbooks.

    Counts are summed per workbook first, so the join with workbook titles
    and the final grouping see one row per file.
    """
    clean = offense_clean(sheet_rows)
    per_file = detail_rows(clean).groupBy("file_name").agg(*[F.sum(c).alias(c) for c in SHARED])
    titled = workbook_area_year(sheet_rows).join(per_file, "file_name", "left")
    return titled.groupBy("area", "year").agg(*[F.sum(c).alias(c) for c in SHARED])


def rates_by_area(sheet_rows: DataFrame, population: DataFrame) -> DataFrame:
    """Counts and rates per 100,000 residents per area and year."""
    per_area = area_counts(sheet_rows)
    pop = population_by_area_year(population)
    joined = per_area.join(pop, ["area", "year"], "left")
    return joined.select(
        "area", "year", "population", *SHARED,
        *[rate_per_capita(c, F.col("population")).alias(f"{c}_per_100k") for c in SHARED],
    )


def area_rate_leaderboard(rates: DataFrame) -> DataFrame:
    """Areas ranked each year by incidents per 100,000; ties share a rank.

    The input has one row per area and year, so each year's window holds
    at most the number of areas.
    """
    rated = rates.where(F.col("incidents_per_100k").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("incidents_per_100k").desc())
    return rated.select("year", "area", F.rank().over(w).cast("int").alias("rank"), "incidents_per_100k")


def risk_tiers(rates: DataFrame) -> DataFrame:
    """A risk tier per area and year from its incident rate's standing that year.

    ``percentile`` is the share of that year's rated areas with a lower rate.
    Tiers: ``high`` (percentile >= 0.8), ``elevated`` (>= 0.5), ``moderate``
    (>= 0.2), else ``low``; areas without a rate are ``unrated``.
    """
    rated = rates.where(F.col("incidents_per_100k").isNotNull())
    w = Window.partitionBy("year").orderBy("incidents_per_100k")
    ranked = rated.select("area", "year", "incidents_per_100k", F.percent_rank().over(w).alias("percentile"))
    tier = (
        F.when(F.col("percentile") >= 0.8, "high")
        .when(F.col("percentile") >= 0.5, "elevated")
        .when(F.col("percentile") >= 0.2, "moderate")
        .otherwise("low")
    )
    unrated = rates.where(F.col("incidents_per_100k").isNull()).select(
        "area", "year", "incidents_per_100k", F.lit(None).cast("double").alias("percentile"),
        F.lit("unrated").alias("tier"),
    )
    return ranked.select("*", tier.alias("tier")).unionByName(unrated)


def area_offenses(sheet_rows: DataFrame) -> DataFrame:
    """Incidents per area, year and offense category."""
    detail = detail_rows(offense_clean(sheet_rows)).where(F.col("offense_category").isNotNull())
    keyed = detail.select("file_name", collapse_space("offense_category").alias("offense_category"), "incidents")
    titled = keyed.join(workbook_area_year(sheet_rows), "file_name", "inner")
    return titled.groupBy("area", "year", "offense_category").agg(F.sum("incidents").alias("incidents"))


def _top_areas(rated: DataFrame, measure: str, k: int) -> DataFrame:
    """The ``k`` areas with the highest ``measure`` per year and category; a group has one row per area."""
    order = [F.col(measure).desc(), F.col("area").asc_nulls_last()]
    top = top_rows_within(rated.where(F.col(measure).isNotNull()), ["year", "offense_category"], order, k)
    return top.select("year", "offense_category", F.col("position").cast("int"), "area", "incidents", measure)


def rate_leaderboard(sheet_rows: DataFrame, population: DataFrame, k: int = 15) -> DataFrame:
    """The areas with the most incidents per 100,000 residents, per year and offense category."""
    rated = area_offenses(sheet_rows).join(population_by_area_year(population), ["area", "year"]).withColumn(
        "incidents_per_100k", rate_per_capita("incidents", F.col("population"))
    )
    return _top_areas(rated, "incidents_per_100k", k)


def share_leaderboard(sheet_rows: DataFrame, k: int = 10) -> DataFrame:
    """The areas where a category makes up the largest share of all incidents, per year and category."""
    totals = area_counts(sheet_rows).select(
        F.col("area").alias("__a"), F.col("year").alias("__y"), F.col("incidents").alias("__total")
    )
    same = F.col("area").eqNullSafe(F.col("__a")) & F.col("year").eqNullSafe(F.col("__y"))
    shares = area_offenses(sheet_rows).join(totals, same).withColumn(
        "incident_share", F.try_divide("incidents", "__total")
    )
    return _top_areas(shares, "incident_share", k)


def category_trend(sheet_rows: DataFrame) -> DataFrame:
    """Incidents per year and offense category over all areas, against the same figure a year before.

    The window runs over one row per category and year.
    """
    per_year = area_offenses(sheet_rows).groupBy("year", "offense_category").agg(F.sum("incidents").alias("incidents"))
    before = F.sum("incidents").over(Window.partitionBy("offense_category").orderBy("year").rangeBetween(-1, -1))
    change = F.col("incidents") - F.col("prev_incidents")
    return per_year.withColumn("prev_incidents", F.when(F.col("year").isNotNull(), before)).select(
        "year", "offense_category", "incidents", "prev_incidents",
        change.alias("change"), F.try_divide(change, F.col("prev_incidents")).alias("pct_change"),
    )


def year_over_year(sheet_rows: DataFrame) -> DataFrame:
    """Incidents per area, year and category, against the same figure a year before."""
    cur = area_offenses(sheet_rows)
    prev = cur.select(
        F.col("area").alias("__a"), (F.col("year") + 1).alias("__y"),
        F.col("offense_category").alias("__c"), F.col("incidents").alias("prev_incidents"),
    )
    cond = (
        cur["area"].eqNullSafe(prev["__a"]) & cur["year"].eqNullSafe(prev["__y"])
        & (cur["offense_category"] == prev["__c"])
    )
    joined = cur.join(prev, cond, "left")
    change = F.col("incidents") - F.col("prev_incidents")
    return joined.select(
        "area", "year", "offense_category", "incidents", "prev_incidents",
        change.alias("change"), F.try_divide(change, F.col("prev_incidents")).alias("pct_change"),
    )
