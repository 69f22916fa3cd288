"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the tables it needs
from ``root`` (``<root>/<table>.parquet``), builds the query with the
library's DataFrame functions, and returns the lazy result DataFrame. Jobs
whose purpose includes writing (snapshots, new table versions, streams)
write under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrenchline.plans import (
    analytics,
    approx,
    closing,
    identity,
    invoices,
    merging,
    operations,
    payroll,
    reordering,
    reports,
    rescheduling,
    retrieval,
    upkeep,
    validation,
)
from wrenchline.plans.changes import ChangeResult
from wrenchline.session import new_work_dir, ship_library
from wrenchline.sources import snapshot
from wrenchline.sources.tables import read_tables, table_path
from wrenchline.streaming import ingest
from wrenchline.streaming import visits as visit_streams


def feed_path(root: str, table: str) -> str:
    """A file-source path for one table: the table folder, or a one-file glob.

    Structured Streaming's file source lists a folder or a glob; a single
    Parquet file is addressed as a glob that matches only itself.
    """
    path = table_path(root, table)
    return path[:-9] + "[" + path[-9] + "]" + path[-8:]


# -- lines, prices and invoices ------------------------------------------------

def service_lines(spark: SparkSession, root: str) -> DataFrame:
    return invoices.lines_query(read_tables(spark, root))


def price_service_lines(spark: SparkSession, root: str) -> DataFrame:
    return invoices.price_service_lines(read_tables(spark, root))


def warranty_coverage(spark: SparkSession, root: str) -> DataFrame:
    return invoices.warranty_coverage(read_tables(spark, root))


def visit_end_times(spark: SparkSession, root: str) -> DataFrame:
    return invoices.visit_end_times(read_tables(spark, root))


def latest_visits(spark: SparkSession, root: str) -> DataFrame:
    return invoices.latest_visits_query(read_tables(spark, root))


def bill_customers(spark: SparkSession, root: str, as_of=invoices.DEFAULT_AS_OF,
                   out: str | None = None) -> DataFrame:
    """Bill every customer and write the invoices as a table for ``as_of``."""
    df = invoices.bill_customers(read_tables(spark, root), as_of=as_of)
    target = invoices.write_invoices(df, out or new_work_dir(spark, "invoices"), as_of)
    return spark.read.parquet(target)


def bill_customers_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return invoices.bill_customers(read_tables(spark, root), per_vehicle=True)


def itemized_invoices(spark: SparkSession, root: str) -> DataFrame:
    return invoices.itemized_invoices(read_tables(spark, root))


# -- retrieval -----------------------------------------------------------------

def customers_missing_service(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.customers_missing_service(read_tables(spark, root))


def customers_with_unserviced_car(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.customers_with_unserviced_car(read_tables(spark, root))


def most_used_parts(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.most_used_parts(read_tables(spark, root))


def most_repaired_models(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.most_repaired_models(read_tables(spark, root))


def best_stock_source(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.best_stock_source(read_tables(spark, root))


def busiest_mechanics(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.busiest_mechanics(read_tables(spark, root))


def busiest_mechanic_per_center(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.busiest_mechanic_per_center(read_tables(spark, root))


# -- reports -------------------------------------------------------------------

def avg_daily_cars(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_daily_cars(read_tables(spark, root))


def avg_weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_weekly_hours(read_tables(spark, root))


def avg_mileage_by_service(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_mileage_by_service(read_tables(spark, root))


def avg_mileage_by_center(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_mileage_by_center(read_tables(spark, root))


def inventory_levels(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_levels(read_tables(spark, root))


def warrantied_repairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.warrantied_repairs(read_tables(spark, root))


def monthly_warrantied_repairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_warrantied_repairs(read_tables(spark, root))


# -- validation ----------------------------------------------------------------

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_primary_keys(read_tables(spark, root))


def check_unique_emails(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_unique_emails(read_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_foreign_keys(read_tables(spark, root))


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_required_fields(read_tables(spark, root))


def validate_employees(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_employees(read_tables(spark, root))


def validate_customers(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_customers(read_tables(spark, root))


def validate_cars(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_cars(read_tables(spark, root))


def validate_parts(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_parts(read_tables(spark, root))


def validate_service_centers(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_service_centers(read_tables(spark, root))


def validate_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_catalogue(read_tables(spark, root))


def validate_center_inventory(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_center_inventory(read_tables(spark, root))


def validate_visits(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_visits(read_tables(spark, root))


def validate_warranties(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_warranties(read_tables(spark, root))


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_orders(read_tables(spark, root))


def validate_locations(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_locations(read_tables(spark, root))


def audit_tables(spark: SparkSession, root: str) -> DataFrame:
    return validation.audit_tables(read_tables(spark, root))


# -- analytics -----------------------------------------------------------------

def maintenance_due(spark: SparkSession, root: str) -> DataFrame:
    return analytics.maintenance_due(read_tables(spark, root))


def repeat_repairs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_repairs(read_tables(spark, root))


def reorder_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reorder_suggestions(read_tables(spark, root))


def supplier_delivery_delays(spark: SparkSession, root: str) -> DataFrame:
    return analytics.supplier_delivery_delays(read_tables(spark, root))


def part_demand_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.part_demand_by_month(read_tables(spark, root))


def forecast_part_demand(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forecast_part_demand(read_tables(spark, root))


def warranties_expiring_soon(spark: SparkSession, root: str) -> DataFrame:
    return analytics.warranties_expiring_soon(read_tables(spark, root))


def mechanic_hours_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.mechanic_hours_rollup(read_tables(spark, root))


def center_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.center_monthly_kpis(read_tables(spark, root))


def customer_lifetime_spend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_lifetime_spend(read_tables(spark, root))


def service_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.service_interval_stats(read_tables(spark, root))


def approx_distinct_cars_per_center_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_cars_per_center_month(read_tables(spark, root))


def approx_visit_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_visit_hours_quantiles(read_tables(spark, root))


def approx_frequent_parts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_frequent_parts(read_tables(spark, root))


def resolve_mechanic_names(spark: SparkSession, root: str) -> DataFrame:
    return identity.resolve_mechanic_names(read_tables(spark, root))


def customer_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity.customer_duplicate_groups(read_tables(spark, root))



def write_new_version(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` into a fresh folder (never over a table being read) and read it back."""
    target = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def store_change(result: ChangeResult, spark: SparkSession, purpose: str) -> str:
    """Write a change's new table versions and its rejected rows to a fresh folder; returns the folder.

    A rejected batch leaves tables equal to the old ones.
    """
    folder = new_work_dir(spark, purpose)
    for table in result.changed:
        result.tables[table].write.parquet(f"{folder}/{table}.parquet")
    if result.rejected is not None:
        result.rejected.write.parquet(f"{folder}/rejected")
    return folder


def merge_customers_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Customers removed because another has their email; the four changed tables are stored as new versions."""
    result = merging.merge_customers_by_email(read_tables(spark, root))
    store_change(result, spark, "merge_customers_by_email")
    return result.report


def reorder_from_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reordering.reorder_from_forecast(read_tables(spark, root))


def close_month(spark: SparkSession, root: str, books: str | None = None) -> DataFrame:
    """The last month's figures by center. ``books`` names the folder that remembers closed months."""
    return closing.close_month(read_tables(spark, root), books or new_work_dir(spark, "books"))


def correct_visit_references(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected value on visits; the corrected visits are stored as a new version."""
    result = upkeep.correct_visit_references(read_tables(spark, root))
    store_change(result, spark, "correct_visit_references")
    return result.report


def reassign_overbooked_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every double-booked visit and who takes it over; the visits are stored as a new version."""
    ship_library(spark)
    result = rescheduling.reassign_overbooked_visits(read_tables(spark, root))
    store_change(result, spark, "reassign_overbooked_visits")
    return result.report


def erase_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose data were erased; both changed tables are stored as new versions."""
    result = upkeep.erase_inactive_customers(read_tables(spark, root))
    store_change(result, spark, "erase_inactive_customers")
    return result.report


def run_payroll(spark: SparkSession, root: str) -> DataFrame:
    return payroll.run_payroll(read_tables(spark, root))[0]


def part_survival(spark: SparkSession, root: str) -> DataFrame:
    return operations.part_survival(read_tables(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return operations.customer_retention(read_tables(spark, root))


def warranty_waivers(spark: SparkSession, root: str) -> DataFrame:
    return operations.warranty_waivers(read_tables(spark, root))


def mechanic_overbooking(spark: SparkSession, root: str) -> DataFrame:
    return operations.mechanic_overbooking(read_tables(spark, root))


def stock_movements(spark: SparkSession, root: str) -> DataFrame:
    return operations.stock_movements(read_tables(spark, root))


def validate_credentials(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_credentials(read_tables(spark, root))


def validate_distributor_stock(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_distributor_stock(read_tables(spark, root))


def issue_warranties(spark: SparkSession, root: str) -> DataFrame:
    return analytics.issue_warranties(read_tables(spark, root))


def late_order_notices(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_order_notices(read_tables(spark, root))


def refresh_car_state(spark: SparkSession, root: str) -> DataFrame:
    """Cars with their stored latest visit refreshed, written as a new table version."""
    return write_new_version(analytics.refresh_car_state(read_tables(spark, root)), spark,
                             "cars")


# -- snapshots -----------------------------------------------------------------

def load_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return snapshot.load_snapshot(spark, root, target or new_work_dir(spark, "snapshot"))


# -- streams and feeds -----------------------------------------------------------

# Each job reads its feed in batches of at most FILES_PER_BATCH files and keeps its progress and
# results under ``work``. Called again with the same folder, it goes on where it stopped; without
# one it starts anew.

FILES_PER_BATCH = 1000


def _visit_job(spark: SparkSession, purpose: str, work: str | None) -> visit_streams.VisitJob:
    return visit_streams.VisitJob(spark, work or new_work_dir(spark, purpose))


def stream_daily_center_visits(spark: SparkSession, root: str, work: str | None = None,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return visit_streams.stream_daily_center_visits(
        _visit_job(spark, "stream_daily_center_visits", work), feed_path(root, "service_history"),
        max_files_per_trigger=files_per_batch)


def daily_visits_with_lateness_cutoff(spark: SparkSession, root: str, work: str | None = None,
                                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return visit_streams.daily_visits_with_lateness_cutoff(
        _visit_job(spark, "daily_visits_with_lateness_cutoff", work),
        feed_path(root, "service_history"),
        max_files_per_trigger=files_per_batch)


def stream_car_state(spark: SparkSession, root: str, work: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return visit_streams.stream_car_state(
        _visit_job(spark, "stream_car_state", work), feed_path(root, "service_history"),
        read_tables(spark, root)["cars"],
        max_files_per_trigger=files_per_batch)


def stream_center_revenue(spark: SparkSession, root: str, work: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return visit_streams.stream_center_revenue(
        _visit_job(spark, "stream_center_revenue", work), feed_path(root, "service_history"),
        read_tables(spark, root),
        max_files_per_trigger=files_per_batch)


def stream_weekly_mechanic_hours(spark: SparkSession, root: str, work: str | None = None,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return visit_streams.stream_weekly_mechanic_hours(
        _visit_job(spark, "stream_weekly_mechanic_hours", work), feed_path(root, "service_history"),
        read_tables(spark, root),
        max_files_per_trigger=files_per_batch)


def incremental_invoices(spark: SparkSession, root: str, work: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return visit_streams.incremental_invoices(
        _visit_job(spark, "incremental_invoices", work), feed_path(root, "service_history"),
        read_tables(spark, root),
        max_files_per_trigger=files_per_batch)


def ingest_visits(spark: SparkSession, root: str, work: str | None = None,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return ingest.ingest_visits(
        spark, work or new_work_dir(spark, "ingest_visits"),
        feed_path(root, "service_history"), read_tables(spark, root),
        max_files_per_trigger=files_per_batch)


def ingest_warranties(spark: SparkSession, root: str, work: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return ingest.ingest_warranties(
        spark, work or new_work_dir(spark, "ingest_warranties"),
        feed_path(root, "warranty_history"), read_tables(spark, root),
        max_files_per_trigger=files_per_batch)


def ingest_part_orders(spark: SparkSession, root: str, work: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return ingest.ingest_part_orders(
        spark, work or new_work_dir(spark, "ingest_part_orders"),
        feed_path(root, "part_orders"), read_tables(spark, root),
        max_files_per_trigger=files_per_batch)
