"""One ``(spark, root)`` entry point per report or job over the staged tables.

``root`` is the folder holding the staged tables as ``<name>.parquet``. Reports
read only the tables they need and return a lazy DataFrame. Jobs that store
tables (history, warehouse loads, merges, backfills, exports) run their writes
in a new folder below the shared folder when called and return their stored
result, read back.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators import (dimensions, fact, forecast, giving, keys, kpis, lapse, lifecycle, members,
                               quality, reported, settlements)
from recaudo.operators import payments as payments_ops
from recaudo.plans import  history, incremental, master, warehouse
from recaudo.plans.audit import AuditLog
from recaudo.plans.store import TableStore
from recaudo.session import run_folder
from recaudo.sources import incoming
from recaudo.sources.staging import EXTRACT_ORDER, Staging

# Load date used when a member has no join date, and the cut-off of ageing reports.
AS_OF = dt.date(2026, 1, 1)
CUTOFF = dt.date(2025, 12, 31)


def staged_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    stg = Staging(spark, root)
    return {name: stg.table(name) for name in (names or EXTRACT_ORDER)}


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_time(Staging(spark, root).payments)


def dim_organization(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_organization(Staging(spark, root).organizaciones)


def dim_plan(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_plan(Staging(spark, root).planes)


def dim_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_payment_method(Staging(spark, root).metodos_pago)


def dim_provider(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_provider(Staging(spark, root).psp)


def dim_recruiter(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_recruiter(Staging(spark, root).captadores)


def dim_member(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_member(Staging(spark, root).socios, AS_OF)


def payment_detail(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return fact.payment_detail(stg.subscriptions, stg.payments, stg.settlements)


def quarter_measures(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return fact.quarter_measures(stg.subscriptions, stg.payments, stg.settlements)


def settlement_rollup(spark: SparkSession, root: str) -> DataFrame:
    return settlements.settlement_rollup(Staging(spark, root).settlements)


def fact_corrected(spark: SparkSession, root: str) -> DataFrame:
    return fact.fact_collections(staged_tables(spark, root), fact.CORRECTED, AS_OF)


def _corrected(spark: SparkSession, root: str) -> DataFrame:
    return fact.fact_collections(staged_tables(spark, root), fact.CORRECTED, AS_OF)


def lifecycle_flags(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return lifecycle.lifecycle_flags(stg.subscriptions, stg.payments)


def tenure_quarters(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return lifecycle.tenure_quarters(stg.subscriptions, stg.payments)


def kpi_revenue(spark: SparkSession, root: str) -> DataFrame:
    return kpis.quarterly_revenue(_corrected(spark, root), Staging(spark, root).organizaciones)


def kpi_ticket(spark: SparkSession, root: str) -> DataFrame:
    return kpis.average_ticket(_corrected(spark, root))


def kpi_success(spark: SparkSession, root: str) -> DataFrame:
    return kpis.success_rate(_corrected(spark, root))


def kpi_retention_churn(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return kpis.retention_churn(stg.subscriptions, dimensions.dim_time(stg.payments))


def recruiter_performance(spark: SparkSession, root: str) -> DataFrame:
    return kpis.recruiter_performance(_corrected(spark, root),
                                      Staging(spark, root).captadores)


def top_organizations_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_organizations(kpi_revenue(spark, root), 5)


def quarter_over_quarter_growth(spark: SparkSession, root: str) -> DataFrame:
    return kpis.quarter_over_quarter(kpi_revenue(spark, root))


def collections_rollup(spark: SparkSession, root: str) -> DataFrame:
    return kpis.collections_rollup(Staging(spark, root).payments)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return kpis.cohort_retention(stg.subscriptions, stg.payments)


def member_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return kpis.member_lifetime_value(stg.subscriptions, stg.payments)


def revenue_by_comuna(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return kpis.revenue_by_comuna(stg.socios, stg.subscriptions, stg.payments)


def approx_distinct_payers(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return kpis.approx_distinct_payers(stg.subscriptions, stg.payments)


def psp_settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.psp_reconciliation(stg.subscriptions, stg.payments, stg.settlements)


def unsettled_aging(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.unsettled_aging(stg.subscriptions, stg.payments, stg.settlements,
                                       CUTOFF)


def settlement_fee_report(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.settlement_fees(stg.payments, stg.settlements)


def settlement_delay_audit(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.settlement_delays(stg.payments, stg.settlements)


def settlement_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.settlement_delay_quantiles(stg.subscriptions, stg.payments,
                                                  stg.settlements)


def fact_drop_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_drop_audit(staged_tables(spark, root))


def fact_totals_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_totals_check(_corrected(spark, root), Staging(spark, root).payments)


def staging_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.row_counts(staged_tables(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(staged_tables(
        spark, root, ["socios", "subscriptions", "payments", "settlements", "planes"]))


def referential_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_gaps(staged_tables(spark, root))


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return quality.orphan_records(stg.subscriptions, stg.payments, stg.settlements)


def members_without_subscription(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return quality.members_without_subscription(stg.socios, stg.subscriptions)


def exact_duplicate_removal(spark: SparkSession, root: str) -> DataFrame:
    return quality.exact_duplicates(Staging(spark, root).payments)


def payment_status_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_status_profile(Staging(spark, root).payments)


def subscription_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.subscription_status_conflicts(Staging(spark, root).subscriptions)


def payments_outside_validity(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return quality.payments_outside_validity(stg.subscriptions, stg.payments)


def plan_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return quality.plan_amount_mismatch(stg.subscriptions, stg.payments, stg.planes)


def dimension_text_conformance(spark: SparkSession, root: str) -> DataFrame:
    return quality.text_conformance(staged_tables(spark, root))


def surrogate_key_assignment(spark: SparkSession, root: str) -> DataFrame:
    dims = dimensions.entity_dimensions(staged_tables(spark, root), AS_OF)
    order = ["dim_socio", "dim_plan", "dim_organizacion", "dim_metodo_pago", "dim_psp",
             "dim_captador"]
    frames = [keys.key_summary(name, dims[name], dimensions.ENTITY_DIMENSIONS[name][2])
              for name in order]
    return functools.reduce(DataFrame.unionByName, frames)


def rut_validation(spark: SparkSession, root: str) -> DataFrame:
    return members.rut_validation(Staging(spark, root).socios)


def member_duplicates_by_rut(spark: SparkSession, root: str) -> DataFrame:
    return members.duplicates_by_rut(Staging(spark, root).socios)


def pseudonymize_member_ids(spark: SparkSession, root: str) -> DataFrame:
    return members.pseudonymized_ids(Staging(spark, root).socios)


def snapshot_change_log(spark: SparkSession, root: str) -> DataFrame:
    return members.snapshot_changes(Staging(spark, root).socio_snapshots)


def null_normalize(spark: SparkSession, root: str) -> DataFrame:
    return incoming.normalize_nulls(Staging(spark, root).pagos_entrantes)


def staging_validation_report(spark: SparkSession, root: str) -> DataFrame:
    return incoming.validation_failures(Staging(spark, root).pagos_entrantes)


def late_quarter_restatements(spark: SparkSession, root: str) -> DataFrame:
    return incoming.late_quarter_restatements(Staging(spark, root).pagos_entrantes)


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    return incoming.redelivered_files(Staging(spark, root).pagos_entrantes)


def missed_monthly_charges(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return payments_ops.missed_monthly_charges(stg.subscriptions, stg.payments)


def failed_payment_streaks(spark: SparkSession, root: str) -> DataFrame:
    return payments_ops.failed_payment_streaks(Staging(spark, root).payments)


def payment_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return payments_ops.payment_retry_outcomes(Staging(spark, root).payments)


def organization_concentration(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return kpis.organization_concentration(stg.subscriptions, stg.payments)


def provider_fee_trend(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.provider_fee_trend(stg.subscriptions, stg.payments, stg.settlements,
                                          stg.psp)


def settlement_instalment_profile(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.settlement_instalment_profile(stg.subscriptions, stg.payments,
                                                     stg.settlements)


def subscription_survival_by_channel(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return kpis.subscription_survival(stg.subscriptions, stg.captadores, CUTOFF)


def organization_payout_statement(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.payout_statement(stg.subscriptions, stg.payments, stg.settlements, stg.organizaciones)


def double_charges(spark: SparkSession, root: str) -> DataFrame:
    return payments_ops.double_charges(Staging(spark, root).payments)


def unidentified_settlement_matching(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return settlements.match_unidentified(stg.payments, stg.settlements)


def giving_movement_bridge(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    return giving.giving_movements(stg.subscriptions, stg.payments, (2025, 4))


# Jobs that write: each call works in a new folder below the shared folder.

def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, run_folder(spark, label))


def member_history_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "member-history")
    return history.apply_cuts(spark, store, Staging(spark, root).socio_snapshots)


def current_member_lookup(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    members = history.apply_cuts(spark, _store(spark, "member-history"), stg.socio_snapshots)
    return history.attach_current_member(stg.subscriptions, members)


def build_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.build_dimensions(spark, _store(spark, "dimensions"), AS_OF, staged_tables(spark, root))


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "warehouse")
    audit = AuditLog(spark, f"{store.root}/_audit")
    warehouse.load_warehouse(spark, store, audit, AS_OF, fact.CLASSIC, staged_tables(spark, root))
    return warehouse.stored_fact_with_ids(store)


def fact_collections(spark: SparkSession, root: str) -> DataFrame:
    """The fact as the warehouse load stores it with its dimensions, read back with natural ids."""
    store = _store(spark, "fact")
    audit = AuditLog(spark, f"{store.root}/_audit")
    warehouse.load_warehouse(spark, store, audit, AS_OF, fact.CLASSIC, staged_tables(spark, root))
    stored = warehouse.stored_fact_with_ids(store, fact.LIFECYCLE)
    return stored.withColumnsRenamed({f"{ref}_origen": ref for ref in fact.SUBSCRIPTION_REFS}).select(*fact.FACT_COLUMNS)


def warehouse_with_member_history(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "warehouse-history")
    audit = AuditLog(spark, f"{store.root}/_audit")
    tables = staged_tables(spark, root, [name for name in EXTRACT_ORDER if name != "socios"])
    warehouse.load_warehouse(spark, store, audit, AS_OF, fact.CORRECTED, tables, Staging(spark, root).socio_snapshots)
    return warehouse.stored_fact_with_versions(store)


def member_master_merge(spark: SparkSession, root: str) -> DataFrame:
    stg = Staging(spark, root)
    ids = stg.socios.select("socio_id", "rut").union(stg.socio_snapshots.select("socio_id", "rut"))
    people = master.merge_members(_store(spark, "member-master"), ids)
    return master.giving_per_person(people, stg.subscriptions, stg.payments)


def collections_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for 2025 Q1 to 2026 Q1. They are stored with their summed errors over 2025,
    which are also logged."""
    stg = Staging(spark, root)
    store = _store(spark, "forecast")
    store.replace("recaudacion", forecast.quarterly_collections(stg.subscriptions, stg.payments))
    real = store.read("recaudacion")
    store.replace("pronostico", forecast.forecast_collections(real, (2025, 1), (2026, 1)))
    store.replace("pronostico_error", forecast.forecast_errors(store.read("pronostico"), real))
    errors = store.read("pronostico_error").first()
    logging.getLogger(__name__).info("forecasts of 2025 were off by %s in all, the quarter before by %s", *errors)
    return store.read("pronostico")


def lapse_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores for 2025 Q1 to 2026 Q1. They are stored with their errors over 2025, which are also logged."""
    stg = Staging(spark, root)
    store = _store(spark, "lapse-risk")
    store.replace("riesgo", lapse.lapse_risks(stg.subscriptions, stg.payments, (2025, 1), (2026, 1)))
    store.replace("riesgo_error", lapse.risk_errors(store.read("riesgo")))
    errors = store.read("riesgo_error").first()
    logging.getLogger(__name__).info("mean squared error of the scores of 2025: %s; of their overall share: %s", *errors)
    return store.read("riesgo")


def annual_donation_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Certificates of all years. Donations that can't be certified are stored with the reason."""
    stg = Staging(spark, root)
    store = _store(spark, "certificates")
    store.replace("donaciones", giving.donations(stg.payments, stg.subscriptions, stg.socios, stg.organizaciones))
    donated = store.read("donaciones")
    store.replace("donaciones_sin_certificado", donated.where("motivo is not null").select("payment_id", "anio", "donado", "motivo"))
    return giving.donation_certificates(donated, stg.organizaciones)


def collections_as_reported(spark: SparkSession, root: str) -> DataFrame:
    """Collections as known at each month end from January 2025 to January 2026, from stored payment versions."""
    stg = Staging(spark, root)
    store = _store(spark, "as-reported")
    store.replace("pagos_versiones", reported.payment_versions(stg.payments, stg.pagos_entrantes))
    return reported.collections_at_month_ends(store.read("pagos_versiones"), dt.date(2025, 1, 31), dt.date(2026, 1, 31))


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    lines = Staging(spark, root).pagos_entrantes
    audit = AuditLog(spark, f"{run_folder(spark, 'coerce')}/_audit")
    audit.append_frame(incoming.failed_delivery_audit_rows(lines))
    return incoming.coerce_deliveries(lines)


def incremental_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    tables, store = staged_tables(spark, root), _store(spark, "fact-refresh")
    incremental.build_fact(store, AS_OF, tables=tables)
    return incremental.refresh_fact(spark, store, Staging(spark, root).pagos_entrantes,
                                    AS_OF, tables=tables)
