"""Each query with a SQL statement of what it returns is compared with DuckDB over the same
tables: the SQL files beside the query code state the results independently of Spark."""

import pytest

from starfold.plans import analytics, customers, ledger_reports, reconciliation, star_reports, totals
from starfold.plans.statements import statement
from tests.oracle import assert_same

QUERIES = {
    "account_balance_as_of": ledger_reports.account_balance_as_of,
    "account_daily_balance": ledger_reports.account_daily_balance,
    "account_first_last_activity": ledger_reports.account_first_last_activity,
    "amount_direction_counts": ledger_reports.amount_direction_counts,
    "late_arrival_report": ledger_reports.late_arrival_report,
    "ledger_month_totals": ledger_reports.ledger_month_totals,
    "ledger_window_filter": ledger_reports.ledger_window_filter,
    "location_type_activity": ledger_reports.location_type_activity,
    "pre_calendar_entries": ledger_reports.pre_calendar_entries,
    "top_outflow_accounts_month": ledger_reports.top_outflow_accounts_month,
    "unknown_account_entries": ledger_reports.unknown_account_entries,
    "weekend_activity_share": ledger_reports.weekend_activity_share,
    "weekly_outflows_us_week": ledger_reports.weekly_outflows_us_week,
    "atm_location_filter": star_reports.atm_location_filter,
    "hire_cohort_portfolio": star_reports.hire_cohort_portfolio,
    "holder_account_summary": star_reports.holder_account_summary,
    "inactive_holder_balances": star_reports.inactive_holder_balances,
    "source_foreign_key_check": star_reports.source_foreign_key_check,
    "fact_control_totals": star_reports.fact_control_totals,
    "currency_month_totals": star_reports.currency_month_totals,
    "dormant_accounts": ledger_reports.dormant_accounts,
    "holder_age_band_balances": star_reports.holder_age_band_balances,
    "primary_key_check": ledger_reports.primary_key_check,
    "account_month_net_store": totals.account_month_net_store,
    "region_deposit_migration": customers.region_deposit_migration,
    "outflow_forecast_backtest": analytics.outflow_forecast_backtest,
    "reported_balance_restatements": reconciliation.reported_balance_restatements,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, scratch, name, folder):
    fn = QUERIES[name]
    source = f"{data_dir}/{folder}"
    kwargs = {"warehouse": scratch} if "warehouse" in fn.__code__.co_varnames else {}
    assert_same(fn(spark, source, **kwargs), source, statement(name))


def test_approx_distinct_is_exact_for_small_months(spark, sf01):
    from tests.oracle import duck

    got = {r["month"]: r["active_accounts"]
           for r in analytics.approx_active_accounts_month(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        "SELECT date_trunc('month', transaction_date)::DATE, count(DISTINCT account_id) "
        "FROM ledger_entries GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 1000:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n
