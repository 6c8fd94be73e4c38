"""Workforce reports against reference SQL, plus small hand-made cases."""

import datetime as dt
import os

import pytest

from tally.plans import workforce
from tally.plans import workforce_sql as S
from tally.reports import workforce as R
from tests.conftest import data_root
from tests.support import assert_same_rows, duck

CASES = [
    (R.employee_tenure, S.EMPLOYEE_TENURE, ["employee_id"]),
    (R.department_tenure, S.DEPARTMENT_TENURE, ["department"]),
    (R.longest_tenured, S.LONGEST_TENURED, ["position"]),
    (R.sales_leaderboard, S.SALES_LEADERBOARD, None),
    (R.top_performers, S.TOP_PERFORMERS, None),
    (R.monthly_sales_baseline, S.MONTHLY_SALES_BASELINE, ["employee_id", "month"]),
    (R.department_attrition, S.DEPARTMENT_ATTRITION, ["department_key"]),
    (R.employee_sales_monthly_report, S.EMPLOYEE_SALES_MONTHLY, ["employee_id", "month"]),
    (R.department_sales_monthly, S.DEPARTMENT_SALES_MONTHLY, ["department_key", "month"]),
    (R.department_headcount_monthly, S.DEPARTMENT_HEADCOUNT_MONTHLY, ["department_key", "month"]),
    (R.workforce_data_audit, S.WORKFORCE_DATA_AUDIT, ["table_name", "rule"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, report, sql, keys):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(report(spark, folder), duck(folder, sql), keys, rel=1e-9, abs_=1e-6)


def _staff(spark):
    d = dt.date.fromisoformat
    employees = spark.createDataFrame(
        [
            (1, "Ann", "Ops", d("2024-01-01"), None),
            (2, "Bo", "Ops", d("2024-01-01"), d("2024-03-01")),
            (3, "Cy", "Ops", d("2024-12-31"), None),
            (4, "Di", "Ops", d("2023-12-31"), None),
            (5, "Ed", "Ops", d("2024-12-01"), None),
        ],
        "employee_id long, name string, department string, hire_date date, termination_date date",
    )
    sales = spark.createDataFrame(
        [(10 + i, i, "2024-06", amt) for i, amt in [(1, 90.0), (2, 80.0), (3, 70.0), (4, 70.0), (5, 10.0)]],
        "id long, employee_id long, month string, sales_amount double",
    )
    return employees, sales


def test_tenure_ties_and_partition_mean(spark):
    employees, sales = _staff(spark)
    tenure = {r.employee_id: r.tenure_days for r in workforce.employee_tenure(employees, "2024-12-31").collect()}
    assert tenure == {1: 365.0, 2: 60.0, 3: 0.0, 4: 366.0, 5: 30.0}
    dept = workforce.department_tenure(workforce.employee_tenure(employees, "2024-12-31")).collect()[0]
    assert (dept.avg_tenure_days, dept.headcount, dept.active_count) == (164.2, 5, 4)
    board = workforce.sales_leaderboard(sales, employees)
    ranks = {r.employee_id: r.dept_rank for r in board.collect()}
    assert ranks == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5}
    top = workforce.top_performers(board).collect()
    assert len(top) == 4 and {r.dept_avg_sales for r in top} == {64.0}


def test_rank_unchanged_by_partitioning(spark):
    folder = os.path.join(data_root(), "sf0.01")
    base = R.sales_leaderboard(spark, folder)
    shuffled = workforce.sales_leaderboard(
        spark.read.parquet(os.path.join(folder, "employee_sales.parquet")).repartition(13),
        spark.read.parquet(os.path.join(folder, "employees.parquet")),
    )
    assert sorted(base.collect()) == sorted(shuffled.collect())
