"""Runnable jobs over one data folder.

Each function takes a SparkSession and the folder holding the stored tables
(``sheet_rows.parquet``, ``batches.parquet``, ...) and returns the job's
result DataFrame; the caller writes or collects it. Jobs that load tables or
read several loaded ones run Spark work when called, the others do not.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import (
    cell_functions, dimensions, grid_views, landing, ledgers, registry, reports, statements,
    combined, extracts, histories, ingest, landing_load, rebuild, restore, retention, row_filters, transforms, treasury, validation,
)
from ledgerlake.session import scratch_path
from ledgerlake.sources import workbooks
from ledgerlake.sources.archive import Inputs


def _in(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


# ledgers
def fact_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.fact_cashflow(_in(spark, data_dir))


def fact_inventory_outward(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.fact_inventory_outward(_in(spark, data_dir))


def fact_inventory_inward(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.fact_inventory_inward(_in(spark, data_dir))


def fact_inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.fact_inventory_balance(_in(spark, data_dir))


def fact_accounts_receivable(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.fact_accounts_receivable(_in(spark, data_dir))


def fact_accounts_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.fact_accounts_payable(_in(spark, data_dir))


def account_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_month_totals(_in(spark, data_dir))


def replay_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.replay_batches_in_order(_in(spark, data_dir))


# dimensions
def dim_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_partner(_in(spark, data_dir))


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_account(_in(spark, data_dir))


def dim_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_bank(_in(spark, data_dir))


def missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.missing_codes(_in(spark, data_dir))


def dim_account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_account_number(_in(spark, data_dir))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.unmatched_keys(_in(spark, data_dir))


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank-account lists read through the named hook
    ``bank_code_by_name``, which looks bank codes up in the loaded bank
    lists between mapping and casting."""
    return transforms.read_feed_with_hook(_in(spark, data_dir), "dim_account_number",
                                          "bank_code_by_name",
                                          ("Account_Bank", "Bank_Name", "Bank_Code"))


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_warehouse(_in(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_product(_in(spark, data_dir))


def dim_report_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_report_item(_in(spark, data_dir))


# statements and plans
def fact_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.fact_income_statement(_in(spark, data_dir))


def fact_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.fact_balance_sheet(_in(spark, data_dir))


def fact_business_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.fact_business_plan(_in(spark, data_dir))


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.unpivot_months(_in(spark, data_dir))


def annual_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.annual_fallback(_in(spark, data_dir))


def spread_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.spread_annual(_in(spark, data_dir))


# treasury
def fact_term_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    return treasury.fact_term_deposit(_in(spark, data_dir))


def fact_credit_limit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return treasury.fact_credit_limit_summary(_in(spark, data_dir))


def fact_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return treasury.fact_loan(_in(spark, data_dir))


def fact_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    return treasury.fact_collateral(_in(spark, data_dir))


def extract_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return treasury.extract_section(_in(spark, data_dir))


def cut_at_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    return treasury.cut_rows(_in(spark, data_dir))


# ---------------------------------------------------------------------------
# Run parameters of the scheduled run these jobs describe. The clock, run id
# and dates are arguments of the library functions; these are the values the
# folder-level jobs use so their results are reproducible.
RUN_CLOCK = dt.datetime(2026, 7, 10, 0, 0, 0)
RUN_ID = "scheduled__2026-07-10T00:00:00"
AS_OF_DATE = dt.date(2026, 7, 10)
ROLLBACK_DATE = dt.date(2026, 3, 31)
AGING_DATE = dt.date(2026, 6, 30)


# cell functions
def clean_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.clean_codes(_in(spark, data_dir))


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.normalized_names(_in(spark, data_dir))


def map_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.aliases(_in(spark, data_dir))


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.categories(_in(spark, data_dir))


def heading_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.heading_values(_in(spark, data_dir))


def parse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.rates(_in(spark, data_dir))


def parse_mixed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.mixed_dates(_in(spark, data_dir))


def parse_period_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.period_texts(_in(spark, data_dir))


def indicator_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.indicator_codes(_in(spark, data_dir))


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.typed_values(_in(spark, data_dir))


def embedded_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_functions.account_numbers(_in(spark, data_dir))


# registry
def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.latest_batch(_in(spark, data_dir))


def batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.batch_history(_in(spark, data_dir))


def batch_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.batch_as_of(_in(spark, data_dir), AS_OF_DATE)


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.batch_status(_in(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.run_summary(_in(spark, data_dir))


def expire_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.expire_batches(_in(spark, data_dir))


def extract_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.extract_window(_in(spark, data_dir), RUN_CLOCK.date())


# landing
def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_scan(_in(spark, data_dir).landed_files)


def fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.fingerprint(_in(spark, data_dir).landed_files)


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.route_files(_in(spark, data_dir).landed_files)


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    return landing.changed_files(i.landed_files, i.batches)


def make_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    routed = landing.route_files(i.landed_files).join(
        landing.fingerprint(i.landed_files), "path")
    return landing.make_batch_id(routed, RUN_CLOCK, RUN_ID).select(
        "path", "file_id", "stem", "batch_id")


def register_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    return landing.register_batches(i.landed_files, i.batches, RUN_CLOCK, RUN_ID)


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    reg = landing.register_batches(i.landed_files, i.batches, RUN_CLOCK, RUN_ID)
    return landing.archive_raw(i.landed_files, reg, RUN_CLOCK)


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.read_workbooks(_in(spark, data_dir).landed_files)


# grid views
def select_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.select_sheet(_in(spark, data_dir))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.promote_header(_in(spark, data_dir))


def flatten_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.flatten_header(_in(spark, data_dir))


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.null_tokens(_in(spark, data_dir))


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.drop_blank_rows(_in(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.preview_rows(_in(spark, data_dir))


def fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.fill_down(_in(spark, data_dir))


def map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.map_fields(_in(spark, data_dir))


def report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.report_date(_in(spark, data_dir))


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.last_per_key(_in(spark, data_dir))


def dedup_prefer(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.dedup_prefer(_in(spark, data_dir))


def preferred_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.preferred_lookup(_in(spark, data_dir))


def normalized_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.normalized_lookup(_in(spark, data_dir))


def outline_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.outline_level(_in(spark, data_dir))


def build_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_views.build_hierarchy(_in(spark, data_dir))


# checks before loading
def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_headers(_in(spark, data_dir))


def dry_run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.dry_run_profile(_in(spark, data_dir))


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.union_sheets(_in(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_constraints(_in(spark, data_dir))


# lineage, ids and bounds
def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stamp_loan_lineage(_in(spark, data_dir), RUN_CLOCK)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.surrogate_key(_in(spark, data_dir))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_bounds(_in(spark, data_dir))


# the scheduled run and rollback
def ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    result, _, _ = ingest.ingest_landing(spark, i.landed_files, i.batches, RUN_CLOCK, RUN_ID)
    return result


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _in(spark, data_dir)
    return ingest.load_log(i.landed_files, i.batches, RUN_CLOCK, RUN_ID)


def load_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed files into the stored tables under ``root`` and return what
    those hold per unit and source file. Tables that are not there yet are first
    filled from the archive; without ``root`` they go to a new scratch folder."""
    i = _in(spark, data_dir)
    root = root or scratch_path(spark, f"tables-{uuid.uuid4().hex}")
    landing_load.store_tables(i, root)
    landing_load.load_landing(i, root, RUN_CLOCK, RUN_ID)
    new = _in(spark, root).batches.withColumnRenamed("batch_id", "_batch_id")
    return landing_load.stored_contents(i, root, new)


def rollback_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rollback_to_date(_in(spark, data_dir), ROLLBACK_DATE)


def rollback_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What a rollback loads, sheet by sheet; appended to the load log under ``root``."""
    return ingest.rollback_log(_in(spark, data_dir), root or scratch_path(spark, f"tables-{uuid.uuid4().hex}"), ROLLBACK_DATE, RUN_CLOCK)


def extract_new_rows(spark: SparkSession, data_dir: str, root: str | None = None, today: dt.date = AS_OF_DATE) -> DataFrame:
    """Extract what each unit has new since its bookmark to ``root``; the bookmarks
    moved are kept there too."""
    return extracts.extract_new_rows(_in(spark, data_dir), root or scratch_path(spark, f"extracts-{uuid.uuid4().hex}"), today, RUN_CLOCK)


def prune_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the archive without expired batches to ``root`` and tell what is left."""
    return retention.prune_archive(_in(spark, data_dir), root or scratch_path(spark, f"archive-{uuid.uuid4().hex}"))


def rebuild_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write all target tables from the archive and return what each holds.
    Without ``root`` they go to a new folder of the shared checkpoint folder."""
    return rebuild.rebuild_tables(_in(spark, data_dir), root or scratch_path(spark, f"tables-{uuid.uuid4().hex}"))


def restore_tables(spark: SparkSession, data_dir: str, root: str | None = None,
                   as_of: dt.date = ROLLBACK_DATE) -> DataFrame:
    """Take the stored tables under ``root`` back to a date and return what each
    holds then. Without ``root`` they go to a new scratch folder."""
    return restore.restore_tables(_in(spark, data_dir), root or scratch_path(spark, f"tables-{uuid.uuid4().hex}"), as_of, RUN_CLOCK)


# reports over several loaded tables
def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.plan_vs_actual(combined.loaded_tables(_in(spark, data_dir)))


def stock_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.stock_month(combined.loaded_tables(_in(spark, data_dir)))


def partner_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.partner_position(combined.loaded_tables(_in(spark, data_dir)))


def bank_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.bank_exposure(combined.loaded_tables(_in(spark, data_dir)))


def maturity_calendar(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE) -> DataFrame:
    return combined.maturity_calendar(combined.loaded_tables(_in(spark, data_dir)), today)


def key_coverage(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Counts of codes that the dimensions lack; the codes themselves go to the
    table ``Unknown_Codes`` under ``root``."""
    return combined.key_coverage(combined.loaded_tables(_in(spark, data_dir)), root or scratch_path(spark, f"tables-{uuid.uuid4().hex}"))


def union_feeds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the two tables that several feeds or sheets fill together."""
    return combined.union_feeds(combined.loaded_tables(_in(spark, data_dir)), root or scratch_path(spark, f"tables-{uuid.uuid4().hex}"))


# reports over all batches ever loaded
def lost_vouchers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Vouchers that later loads deleted, by the batch that did; their lines go to
    the table ``Lost_Vouchers`` under ``root``."""
    return histories.lost_vouchers(_in(spark, data_dir), root or scratch_path(spark, f"tables-{uuid.uuid4().hex}"))


def receivables_aging(spark: SparkSession, data_dir: str, as_of: dt.date = AGING_DATE) -> DataFrame:
    return histories.receivables_aging(_in(spark, data_dir), as_of)


def sales_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.sales_margin(_in(spark, data_dir))


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.list_changes(_in(spark, data_dir))


# row filters of the table jobs
def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_filters.require_keys(_in(spark, data_dir))


def drop_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_filters.drop_total_rows(_in(spark, data_dir))


def keep_numbered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_filters.keep_numbered_rows(_in(spark, data_dir))
