"""Reports and fact building blocks against their expected-result SQL."""

import pytest

from tests.helpers import assert_same_rows, duck
from verdant.plans import fact_steps, reports

CASES = {
    "composite_key_left_join": (fact_steps.run_composite_key_left_join, fact_steps.COMPOSITE_KEY_LEFT_JOIN_SQL),
    "dimension_lookup_join": (fact_steps.run_dimension_lookup_join, fact_steps.DIMENSION_LOOKUP_JOIN_SQL),
    "soft_delete_bridge_join": (fact_steps.run_soft_delete_bridge_join, fact_steps.SOFT_DELETE_BRIDGE_JOIN_SQL),
    "matched_only_join": (fact_steps.run_matched_only_join, fact_steps.MATCHED_ONLY_JOIN_SQL),
    "one_to_many_left_join": (fact_steps.run_one_to_many_left_join, fact_steps.ONE_TO_MANY_LEFT_JOIN_SQL),
    "line_amount": (fact_steps.run_line_amount, fact_steps.LINE_AMOUNT_SQL),
    "product_sales_ranking": (reports.product_sales_ranking, reports.PRODUCT_SALES_RANKING_SQL),
    "user_purchase_summary": (reports.user_purchase_summary, reports.USER_PURCHASE_SUMMARY_SQL),
    "payment_method_daily": (reports.payment_method_daily, reports.PAYMENT_METHOD_DAILY_SQL),
    "voucher_usage": (reports.voucher_usage, reports.VOUCHER_USAGE_SQL),
    "challenge_participation_daily": (reports.challenge_participation_daily, reports.CHALLENGE_PARTICIPATION_DAILY_SQL),
    "confirmation_latency": (reports.confirmation_latency, reports.CONFIRMATION_LATENCY_SQL),
    "new_users_daily": (reports.new_users_daily, reports.NEW_USERS_DAILY_SQL),
    "daily_active_users": (reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    "top_search_keywords": (reports.top_search_keywords, reports.TOP_SEARCH_KEYWORDS_SQL),
    "category_opens_daily": (reports.category_opens_daily, reports.CATEGORY_OPENS_DAILY_SQL),
    "product_view_conversion": (reports.product_view_conversion, reports.PRODUCT_VIEW_CONVERSION_SQL),
    "weekly_retention_cohorts": (reports.weekly_retention_cohorts, reports.WEEKLY_RETENTION_COHORTS_SQL),
    "daily_revenue_by_status": (reports.daily_revenue_by_status, reports.DAILY_REVENUE_BY_STATUS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, folder, name):
    run, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same_rows(run(spark, root), duck(root), sql)
