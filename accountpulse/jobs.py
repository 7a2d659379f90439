"""Runnable jobs: one function per query, each taking a Spark session and the folder
of the raw extracts (``<folder>/<table>.parquet``) and returning a DataFrame.

All jobs use the default ``ReportConfig`` (as_of 2026-12-15, America/Sao_Paulo,
18 months); call the functions in ``accountpulse.plans`` directly to pass
other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import ReportConfig
from .plans import (attribution, contracts, coverage, engagement, fee_movement, finance, health, ledger, measures, portal,
                    product, quality)
from .plans import sessions as session_jobs
from .plans import subscriptions
from .functions.timefns import utc_date
from .sources.tables import load_tables

CFG = ReportConfig()


def _t(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


# ---- the monthly account report and its parts

def monthly_account_report(spark: SparkSession, folder: str) -> DataFrame:
    return measures.monthly_account_report(_t(spark, folder), CFG)


def monthly_account_report_top(spark: SparkSession, folder: str) -> DataFrame:
    return measures.monthly_account_report_top(_t(spark, folder), CFG)


def activity_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.activity_ledger(_t(spark, folder), CFG)


def calendar_path_grid(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.calendar_path_grid(_t(spark, folder), CFG)


def account_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.account_attribution(_t(spark, folder), CFG)


def contract_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.contract_attribution(_t(spark, folder), CFG)


def kept_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.kept_accounts(_t(spark, folder)["company"], CFG)


def journey_starts(spark: SparkSession, folder: str) -> DataFrame:
    return product.journey_starts(_t(spark, folder)["app_actions"], CFG)


def session_user_fallback(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return session_jobs.session_user_fallback(t["sessions"], t["session_taxonomy"])


def client_monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return session_jobs.client_monthly_facts(t["sessions"], t["app_actions"], CFG)


def paid_session_flags(spark: SparkSession, folder: str) -> DataFrame:
    return session_jobs.paid_session_flags(_t(spark, folder)["sessions"], CFG)


def eligibility_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return measures.eligibility_monthly(_t(spark, folder), CFG)


def engagement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return measures.engagement_monthly(_t(spark, folder), CFG)


def engagement_channels_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_channels_monthly(_t(spark, folder), CFG)


def access_code_activation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.access_code_activation_monthly(_t(spark, folder), CFG)


def account_coverage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.account_coverage_monthly(_t(spark, folder), CFG)


def session_volume_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return measures.session_volume_monthly(_t(spark, folder), CFG)


def content_mood_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return measures.content_mood_monthly(_t(spark, folder), CFG)


def portal_usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return measures.portal_usage_monthly(_t(spark, folder), CFG)


def variable_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return measures.variable_revenue_monthly(_t(spark, folder), CFG)


def fixed_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return measures.fixed_revenue_monthly(_t(spark, folder), CFG)


def gross_revenue_and_costs(spark: SparkSession, folder: str) -> DataFrame:
    return measures.gross_revenue_and_costs(_t(spark, folder), CFG)


def session_value_once_per_event(spark: SparkSession, folder: str) -> DataFrame:
    return session_jobs.session_value_once_per_event(_t(spark, folder), CFG)


def active_contracts_at_month_end(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.active_contracts_at_month_end(_t(spark, folder)["contracts"], CFG)


def pack_charges(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return contracts.pack_charges(t["business_charges"], t["contracts"], CFG)


def external_portal_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return portal.external_portal_visitors(_t(spark, folder)["portal_actions"], CFG)


# ---- recurring-fee movement

def company_fee_delta(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.company_fee_delta(_t(spark, folder)["saas_fee_payments"])


def contract_fee_delta(spark: SparkSession, folder: str) -> DataFrame:
    out = fee_movement.contract_fee_delta(_t(spark, folder)["saas_fee_payments"], CFG)
    return out.select(*fee_movement.CONTRACT_FEE_DELTA_COLUMNS)


def billing_anchor_date(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.billing_anchor_dates(_t(spark, folder)["saas_fee_payments"], CFG)


def fee_delta_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.fee_delta_allocation(_t(spark, folder)["saas_fee_payments"], CFG)


def billing_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.billing_day_revenue_job(_t(spark, folder), CFG)


def fee_movement_labels(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.fee_movement_labels(_t(spark, folder)["saas_fee_payments"], CFG)


def fee_movement_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.fee_movement_cohorts(_t(spark, folder), CFG)


def company_day_fee_total(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.company_day_fee_total(_t(spark, folder)["saas_fee_payments"])


def net_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.net_revenue_retention(_t(spark, folder)["saas_fee_payments"])


def gross_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.gross_revenue_retention(_t(spark, folder)["saas_fee_payments"])


def churned_companies(spark: SparkSession, folder: str) -> DataFrame:
    return fee_movement.churned_companies(_t(spark, folder)["saas_fee_payments"])


def company_name_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return contracts.company_name_reconciliation(t["saas_fee_payments"], t["company"])


# ---- finance controls

def account_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return finance.account_margin_monthly(_t(spark, folder), CFG)


def credit_liability_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return finance.credit_liability_monthly(t["subscription_credit_transaction"], t["plans"], CFG)


def expired_credits(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return subscriptions.expired_credits(t["subscription_credit_transaction"], t["plans"], CFG)


def month_close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return finance.month_close_restatements(_t(spark, folder), CFG)


def session_event_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return finance.session_event_reconciliation(t["sessions"], t["platform_events"])


def recurring_fee_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return finance.recurring_fee_audit(t["saas_fee_payments"], t["saas_monthly_fees"], t["contracts"], CFG)


def sessions_without_entitlement(spark: SparkSession, folder: str) -> DataFrame:
    return finance.sessions_without_entitlement(_t(spark, folder), CFG)


# ---- product usage

def wellbeing_change_after_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.wellbeing_change_after_sessions(_t(spark, folder), CFG)


def portal_visitor_identities(spark: SparkSession, folder: str) -> DataFrame:
    return portal.portal_visitor_identities(_t(spark, folder)["portal_actions"], CFG)


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return product.user_retention_cohorts(t["app_actions"], t["sessions"], CFG)


def content_popularity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return product.content_popularity_monthly(_t(spark, folder)["app_actions"], CFG)


def professional_chat_load(spark: SparkSession, folder: str) -> DataFrame:
    return product.professional_chat_load(_t(spark, folder)["app_actions"], CFG)


def app_usage_visits(spark: SparkSession, folder: str) -> DataFrame:
    return product.app_usage_visits(_t(spark, folder)["app_actions"])


def approx_engaged_users_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return product.approx_engaged_users_monthly(_t(spark, folder), CFG)


def approx_top_contents(spark: SparkSession, folder: str) -> DataFrame:
    return product.approx_top_contents(_t(spark, folder)["app_actions"], CFG)


def approx_session_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return session_jobs.approx_session_price_quantiles(_t(spark, folder)["sessions"], CFG)


def revenue_by_contract_type_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return session_jobs.revenue_by_contract_type_monthly(_t(spark, folder), CFG)


def company_engagement_rate(spark: SparkSession, folder: str) -> DataFrame:
    return health.company_engagement_rate(_t(spark, folder), CFG)


def top_companies_gross_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return health.top_companies_gross_revenue(_t(spark, folder), CFG)


# ---- subscriptions and data quality

def latest_subscription_status(spark: SparkSession, folder: str) -> DataFrame:
    return subscriptions.latest_subscription_status(_t(spark, folder)["daily_subscriptions"])


def subscription_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return subscriptions.subscription_status_transitions(_t(spark, folder)["daily_subscriptions"])


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles every raw table, writes the profile as a table in a fresh folder of the
    session's checkpoint folder, and fails the run if an identifying column has NULLs."""
    from .sources.ingest import work_dir
    report = quality.data_quality_report(_t(spark, folder))
    return quality.write_quality_report(report, work_dir(spark, "data-quality"))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_references(_t(spark, folder))


# ---- ingestion, incremental loads and streams
#
# These write their tables into ``out_dir`` and return the written result. Run one again with
# the same folder and it goes on from its last committed progress. Without a folder they
# use a fresh one inside the session's shared checkpoint folder.

def ingest_sessions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from .sources import ingest
    return ingest.ingest_sessions(spark, f"{folder}/sessions.parquet", out_dir or ingest.work_dir(spark, "ingest-sessions"))


def ingest_app_actions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from .sources import ingest
    out = ingest.ingest_app_actions(spark, f"{folder}/app_actions.parquet",
                                    out_dir or ingest.work_dir(spark, "ingest-app-actions"), CFG.zone)
    return out.select("action_id", "source", "local_date", "base_date", "user_id", "contract_id", "_synced_at")


def incremental_sessions_upsert(spark: SparkSession, folder: str, n_batches: int = 4,
                                out_dir: str | None = None) -> DataFrame:
    from .sources import incremental, ingest
    src = _t(spark, folder)["sessions"]
    bounds = incremental.sync_bounds(src, n_batches)
    # Stored by month of the session: a batch of new syncs rewrites only the months it reaches.
    month = F.date_format(utc_date("day"), "yyyy-MM")
    out = incremental.upsert_by_key(spark, src, out_dir or ingest.work_dir(spark, "sessions-upsert"), "event_id", bounds,
                                    part=month)
    return out.select("event_id", "status", "_synced_at")


def account_activity_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from .plans import refresh
    from .sources.ingest import work_dir
    return refresh.account_activity_refresh(_t(spark, folder), out_dir or work_dir(spark, "account-activity"), CFG)


def incremental_app_actions_append(spark: SparkSession, folder: str, n_batches: int = 4,
                                out_dir: str | None = None) -> DataFrame:
    from .sources import incremental, ingest
    src = _t(spark, folder)["app_actions"]
    bounds = incremental.sync_bounds(src, n_batches)
    out = incremental.append_new_keys(spark, src, out_dir or ingest.work_dir(spark, "app-actions-append"), "action_id", bounds)
    return out.select("action_id", "source", "base_date")


def stream_paid_sessions_daily(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from .sources.ingest import work_dir
    from .streaming import jobs as streams
    out = out_dir or work_dir(spark, "stream-paid-sessions")
    streams.run_until_done(streams.start_paid_sessions_daily(spark, folder, out, CFG))
    return streams.paid_sessions_daily_result(spark, out)


def stream_app_actions_dedup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from .sources.ingest import work_dir
    from .streaming import jobs as streams
    out = out_dir or work_dir(spark, "stream-app-actions")
    streams.run_until_done(streams.start_app_actions_dedup(spark, folder, out))
    return streams.app_actions_dedup_result(spark, out)


def stream_portal_visitors_monthly(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from .sources.ingest import work_dir
    from .streaming import jobs as streams
    out = out_dir or work_dir(spark, "stream-portal-visitors")
    streams.run_until_done(streams.start_portal_visitors_monthly(spark, folder, out, CFG))
    return streams.portal_visitors_monthly_result(spark, out)


def stream_late_arrival_monitor(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from .sources.ingest import work_dir
    from .streaming import jobs as streams
    out = out_dir or work_dir(spark, "stream-late-arrivals")
    streams.run_until_done(streams.start_late_arrival_monitor(spark, folder, out, CFG))
    return streams.late_arrival_monitor_result(spark, out)


# ---- models

def company_churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import models
    return models.company_churn_risk_model(_t(spark, folder), CFG)


def company_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import models
    return models.company_segmentation(_t(spark, folder), CFG)


def recurring_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import models
    return models.recurring_revenue_forecast(_t(spark, folder)["saas_fee_payments"])
