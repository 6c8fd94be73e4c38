"""Workforce analyses: tenure, department summaries, sales leaderboards and audits.

Inputs are ``employees`` (one row per employee; a null termination date
means still employed) and ``employee_sales`` (monthly sales rows, with
correction rows for months already present). Tenure is measured up to an
``as_of`` date given by the caller, never the clock, so reports are
repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.columns import bin_right_closed, collapse_space, exact_mean_rounded, month_key, trim_space
from tally.operators import quality
from tally.operators.ordering import rank_desc_within, top_rows

AS_OF = dt.date(2025, 7, 1)
# Base planned sales per department; every other department gets OTHER_BASE.
DEPARTMENT_BASE = {"Sales": 50000.0, "Marketing": 30000.0}
OTHER_BASE = 20000.0
# Seasonal uplift of the planning table by calendar month.
SEASON_UPLIFT = {11: 8000.0, 12: 12000.0}
# A month key: four digits, a hyphen and a month number from 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# Tenure bands in days, left-closed: [0, 1y), [1y, 3y), [3y, 5y), [5y, 10y), [10y, ...).
TENURE_EDGES = (0, 365, 1095, 1825, 3650, 10**9)
TENURE_LABELS = ("0-1y", "1-3y", "3-5y", "5-10y", "10y+")


def _date(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def employee_tenure(employees: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every employee with ``tenure_days`` from hire to termination or ``as_of``.

    Termination dates are used as given, even in the future or before hire.
    """
    end = F.coalesce(F.col("termination_date"), _date(as_of))
    return employees.select(
        "employee_id", "name", "department", "hire_date", "termination_date",
        F.datediff(end, F.col("hire_date")).cast("double").alias("tenure_days"),
    )


def department_tenure(tenure: DataFrame) -> DataFrame:
    """Mean tenure (1 digit), headcount and active headcount per department as written."""
    return tenure.groupBy("department").agg(
        F.round(F.avg("tenure_days"), 1).alias("avg_tenure_days"),
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.col("termination_date").isNull()).alias("active_count"),
    )


def longest_tenured(tenure: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest-tenured employees, ties broken by employee id."""
    return top_rows(tenure, [F.col("tenure_days").desc_nulls_last(), F.col("employee_id").asc()], k)


def sales_leaderboard(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank each sales row within its department and month, with the partition mean.

    Rows of unknown employees are left out. Both the rank and the mean cover
    the whole (department, month) partition; the rank is computed with
    range-partitioned prefix sums, so a department holding most rows is
    still ranked by many tasks.
    """
    staff = employees.select("employee_id", "name", "department")
    rows = sales.select("employee_id", "month", "sales_amount").join(staff, "employee_id", "inner")
    rows = rows.select("department", "month", "employee_id", "name", "sales_amount")
    ranked = rank_desc_within(rows, ["department", "month"], "sales_amount", out="dept_rank")
    means = rows.groupBy("department", "month").agg(
        exact_mean_rounded("sales_amount", 2).alias("dept_avg_sales")
    ).select(
        F.col("department").alias("__d"), F.col("month").alias("__m"), "dept_avg_sales"
    )
    cond = ranked["department"].eqNullSafe(means["__d"]) & ranked["month"].eqNullSafe(means["__m"])
    return ranked.join(means, cond, "inner").select(
        "department", "month", "employee_id", "name", "sales_amount", "dept_rank", "dept_avg_sales"
    )


def top_performers(leaderboard: DataFrame, n: int = 3) -> DataFrame:
    """Leaderboard rows ranked ``n`` or better; ties can give more than ``n`` rows."""
    return leaderboard.where(F.col("dept_rank") <= n)


def monthly_sales_baseline(employees: DataFrame, year: int = 2024) -> DataFrame:
    """Planned sales per employee and month of ``year``.

    Department base + ``abs(employee_id * 137 % 7000)`` + seasonal uplift;
    employment dates play no part.
    """
    base = F.coalesce(
        F.when(F.col("department") == "Sales", F.lit(DEPARTMENT_BASE["Sales"]))
        .when(F.col("department") == "Marketing", F.lit(DEPARTMENT_BASE["Marketing"])),
        F.lit(OTHER_BASE),
    )
    season = F.lit(0.0)
    for m, up in SEASON_UPLIFT.items():
        season = F.when(F.col("__m") == m, F.lit(up)).otherwise(season)
    months = employees.select("employee_id", "department", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("__m"))
    return months.select(
        "employee_id",
        F.format_string("%04d-%02d", F.lit(year), F.col("__m")).alias("month"),
        (base + F.abs(F.col("employee_id") * 137 % 7000).cast("double") + season).alias("sales_amount"),
    )


def department_key(c: Column | str) -> Column:
    """Department with white space trimmed and collapsed, lower-cased."""
    return F.lower(collapse_space(c))


def department_attrition(employees: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Headcount, leavers (terminated on or before ``as_of``) and attrition per department key."""
    leaver = F.col("termination_date") <= _date(as_of)
    return employees.groupBy(department_key("department").alias("department_key")).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(leaver).alias("leavers"),
        (F.count_if(leaver) / F.count(F.lit(1))).alias("attrition_rate"),
        F.avg(F.when(leaver, F.datediff("termination_date", "hire_date").cast("double"))).alias(
            "avg_leaver_tenure_days"
        ),
    )


def tenure_buckets(tenure: DataFrame) -> DataFrame:
    """Employees per department and tenure band, with active counts and mean tenure.

    Bands are whole years, left-closed (``TENURE_LABELS``); a negative tenure
    (termination before hire) gets the band ``invalid``.
    """
    band = F.coalesce(
        bin_right_closed("tenure_days", TENURE_EDGES, TENURE_LABELS, closed="left"),
        F.when(F.col("tenure_days") < 0, F.lit("invalid")),
    )
    return tenure.groupBy("department", band.alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("termination_date").isNull()).alias("active"),
        F.avg("tenure_days").alias("avg_tenure_days"),
    )


def valid_month(c: Column | str) -> Column:
    """The trimmed month text when it is a ``YYYY-MM`` key, else null."""
    t = trim_space(c)
    return F.when(t.rlike(MONTH_PATTERN), t)


def net_monthly_sales(sales: DataFrame) -> DataFrame:
    """Net sales and number of entries per employee and valid month."""
    return (
        sales.select("employee_id", valid_month("month").alias("month"), "sales_amount")
        .where(F.col("month").isNotNull())
        .groupBy("employee_id", "month")
        .agg(F.sum("sales_amount").alias("sales_amount"), F.count(F.lit(1)).alias("entries"))
    )


def employee_sales_monthly(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Net sales per employee and valid month, corrections folded in.

    ``known_employee`` tells whether the employee has an employees row.
    Rows with a malformed month are left out (see :func:`sales_quarantine`).
    """
    per = net_monthly_sales(sales)
    known = employees.select("employee_id", F.lit(True).alias("__known")).dropDuplicates(["employee_id"])
    return per.join(known, "employee_id", "left").select(
        "employee_id", "month", "sales_amount", "entries",
        F.coalesce("__known", F.lit(False)).alias("known_employee"),
    )


def department_sales_monthly(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Net sales, selling employees and their mean sales per department key and month.

    Employees without a department or without an employees row form the null
    key. Sales are summed per employee and month before the join.
    """
    staff = employees.groupBy("employee_id").agg(F.min(department_key("department")).alias("department_key"))
    per = net_monthly_sales(sales).join(staff, "employee_id", "left").groupBy("department_key", "month").agg(
        F.sum("sales_amount").alias("sales_amount"), F.count("employee_id").alias("sellers")
    )
    return per.withColumn("mean_sales", F.try_divide("sales_amount", "sellers"))


def department_headcount_monthly(employees: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Hires, leavers and month-end headcount per department key, from its first hire to the last month before ``as_of``.

    Employees who left before they were hired, or were hired on or after
    ``as_of``, are left out. The windows run over one row per department and
    month with a change; quiet months are filled in afterwards.
    """
    end = _date(as_of)
    last = F.trunc(F.date_sub(end, 1), "month")
    hired, left = F.col("hire_date"), F.col("termination_date")
    staff = employees.where((hired < end) & (left.isNull() | (left >= hired)))
    event = lambda day, hires, leavers: F.struct(
        F.trunc(day, "month").alias("month"), F.lit(hires).alias("hires"), F.lit(leavers).alias("leavers")
    )
    changes = (
        staff.select(department_key("department").alias("department_key"), F.explode(F.array(event(hired, 1, 0), event(left, 0, 1))).alias("e"))
        .where(F.col("e.month") <= last)
        .groupBy("department_key", F.col("e.month").alias("__from"))
        .agg(F.sum("e.hires").alias("hires"), F.sum("e.leavers").alias("leavers"))
    )
    order = Window.partitionBy("department_key").orderBy("__from")
    until = F.coalesce(F.add_months(F.lead("__from").over(order), -1), last)
    runs = changes.select("*", F.sum(F.col("hires") - F.col("leavers")).over(order).alias("headcount"), until.alias("__until"))
    months = runs.withColumn("__month", F.explode(F.sequence("__from", "__until", F.expr("interval 1 month"))))
    only_first = lambda c: F.when(F.col("__month") == F.col("__from"), F.col(c)).otherwise(F.lit(0)).cast("long").alias(c)
    return months.select("department_key", month_key("__month").alias("month"), only_first("hires"), only_first("leavers"), "headcount")


def sales_quarantine(sales: DataFrame) -> DataFrame:
    """Sales rows whose month is not a valid key, with their id and raw month."""
    return sales.where(valid_month("month").isNull()).select(
        "id", "employee_id", F.col("month").alias("raw_month"), "sales_amount"
    )


def data_audit(employees: DataFrame, sales: DataFrame) -> DataFrame:
    """Key, not-null, parent-link and month-format violations (10 rows)."""
    emp_dupes = employees.groupBy("employee_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    sale_dupes = sales.groupBy("id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)

    def dupes(df: DataFrame, table: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"
        )

    orphans = quality.audit_foreign_key(sales, "employee_id", employees, "employee_id", "x").select(
        F.lit("employee_sales").alias("table_name"),
        F.lit("orphan:employee_id").alias("rule"),
        F.col("orphan_rows").alias("violations"),
    )
    emp_rules = quality.audit_row_rules(
        employees, "employees", quality.not_null_rules(["name", "department", "hire_date"])
    )
    sale_rules = quality.audit_row_rules(
        sales,
        "employee_sales",
        {
            **quality.not_null_rules(["employee_id", "month", "sales_amount"]),
            "month_format": ~F.col("month").rlike(MONTH_PATTERN),
        },
    )
    parts = [dupes(emp_dupes, "employees"), emp_rules, dupes(sale_dupes, "employee_sales"), sale_rules, orphans]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
