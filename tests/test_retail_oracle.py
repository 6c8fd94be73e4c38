"""Retail reports against their reference SQL on the sf0.01 tables and the odd tables."""

import os

import pytest

from tally.plans import jobs
from tally.plans import retail_sql as S
from tally.reports import retail as R
from tests.conftest import data_root
from tests.support import assert_same_rows, duck

CASES = [
    (R.retail_item_finance, S.RETAIL_ITEM_FINANCE, ["order_item_id"]),
    (R.retail_order_finance, S.RETAIL_ORDER_FINANCE, ["order_id"]),
    (R.customer_cohorts, S.CUSTOMER_COHORTS, ["customer_id"]),
    (R.cohort_sizes, S.COHORT_SIZES, ["cohort_month"]),
    (R.customer_order_months, S.CUSTOMER_ORDER_MONTHS, None),
    (R.cohort_retention, S.COHORT_RETENTION, ["cohort_month", "month_index"]),
    (R.rfm_scores, S.RFM_SCORES, ["customer_id"]),
    (R.rfm_score_counts, S.RFM_SCORE_COUNTS, ["dimension", "score"]),
    (R.rfm_top_customers, S.RFM_TOP_CUSTOMERS, ["position"]),
    (R.rfm_segments, S.RFM_SEGMENTS, ["customer_id"]),
    (R.category_margin, S.CATEGORY_MARGIN, ["category"]),
    (R.product_revenue_leaderboard, S.PRODUCT_REVENUE_LEADERBOARD, ["revenue_rank"]),
    (R.channel_revenue_summary, S.CHANNEL_REVENUE_SUMMARY, ["channel"]),
    (R.daily_revenue_trend, S.DAILY_REVENUE_TREND, ["order_date"]),
    (R.order_finance_monthly, S.ORDER_FINANCE_MONTHLY, ["order_month"]),
    (R.customer_order_gaps, S.CUSTOMER_ORDER_GAPS, ["customer_id"]),
    (R.item_surrogate_keys, S.ITEM_SURROGATE_KEYS, ["order_item_id"]),
    (R.retail_order_sample, S.RETAIL_ORDER_SAMPLE, ["order_id"]),
    (R.cohort_lifetime_value, S.COHORT_LIFETIME_VALUE, ["cohort_month", "month_index"]),
    (R.product_pair_affinity, S.PRODUCT_PAIR_AFFINITY, ["product_a", "product_b"]),
    (jobs.retail_load_job, S.RETAIL_LOAD_REJECTIONS, ["table_name", "row_key", "rule"]),
    (R.retail_key_audit, S.RETAIL_KEY_AUDIT, ["table_name", "key_value"]),
    (R.retail_row_rule_audit, S.RETAIL_ROW_RULE_AUDIT, ["table_name", "rule"]),
    (R.retail_orphan_audit, S.RETAIL_ORPHAN_AUDIT, ["link"]),
    (R.retail_table_shapes, S.RETAIL_TABLE_SHAPES, ["table_name"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, report, sql, keys):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(report(spark, folder), duck(folder, sql), keys, rel=1e-9, abs_=1e-6)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_active_customers_within_error(spark, tables):
    folder = os.path.join(data_root(), tables)
    got = {r.order_month: r for r in R.active_customers_approx(spark, folder).collect()}
    want = duck(folder, S.ACTIVE_CUSTOMERS_EXACT)
    assert set(got) == set(want.order_month)
    for w in want.itertuples():
        g = got[w.order_month]
        assert g.orders == w.orders
        if w.active_customers <= 100:
            assert abs(g.active_customers - w.active_customers) <= 5
        else:
            assert abs(g.active_customers - w.active_customers) <= 0.05 * w.active_customers
