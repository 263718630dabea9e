"""Runnable jobs over a data folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the job's result as a DataFrame. Jobs that write files
put them under a fresh folder in the session's checkpoint root.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.differences import differences, store_hashed
from tabulon.plans import (
    audit,
    customers,
    estimates,
    extracts,
    invoice,
    invoice_reports,
    pipelines,
    shopping,
    stores,
    suggestion,
    transfusion,
)
from tabulon.functions import rules
from tabulon.session import scratch_path
from tabulon.sources import workbooks
from tabulon.sources.batches import read_batches, write_batch
from tabulon.sources.csv_io import read_csv_strings
from tabulon.sources.staging import staged
from tabulon.sources.tables import read_table
from tabulon.streaming import customers as customer_streams
from tabulon.streaming import invoices as invoice_streams
from tabulon.streaming import prices as price_streams
from tabulon.streaming import transfusions as transfusion_streams
from tabulon.streaming.common import table_stream

log = logging.getLogger(__name__)


def _invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


# --- invoice dashboard --------------------------------------------------------

def customer_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer: profile, fee flags and unbundled revenue per product category."""
    return invoice.customer_dashboard(_invoice_lines(spark, folder))


def invoice_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoice lines with session number, age and the recoded store name."""
    return invoice.invoice_normalize(_invoice_lines(spark, folder))


def bundle_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice line marked as a bundle line or not."""
    return invoice.bundle_flag(_invoice_lines(spark, folder))


def session_bundle_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer session: bundle revenue, component revenue and their ratio."""
    return invoice.session_bundle_ratio(_invoice_lines(spark, folder))


def unbundle_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a known customer with its bundle revenue spread over the session's components."""
    return invoice.unbundle_revenue(_invoice_lines(spark, folder))


def category_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice line with its product category."""
    return invoice.category_rules(_invoice_lines(spark, folder))


def customer_fee_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: whether any line carries a seller fee or a depot fee."""
    return invoice.customer_fee_flags(_invoice_lines(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: unbundled revenue of eligible lines in each product category."""
    return invoice.category_revenue(_invoice_lines(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: the first known value of each profile attribute."""
    return invoice.customer_profile(_invoice_lines(spark, folder))


# --- transfusion audit --------------------------------------------------------


def _transfusions(spark: SparkSession, folder: str) -> DataFrame:
    """Transfusion rows; their free-text parsing is worth spreading over every core."""
    return read_table(spark, folder, "transfusions", spread=True)


def hospital_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: off-indication, no-evidence, stale and total counts per product class, and patients."""
    return transfusion.hospital_summary(_transfusions(spark, folder))


def hospital_summary_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The hospital summary's counts, one per row, under the headers of its workbook."""
    return transfusion.labelled_summary(hospital_summary(spark, folder), rules.SUMMARY_LABELS)


def lab_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfusion with the five lab values read from its history."""
    return transfusion.lab_detail(_transfusions(spark, folder))


def patient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital and patient: transfusions with a product, largest first."""
    return transfusion.patient_counts(_transfusions(spark, folder))


def evidence_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per transfusion: issue time, first history time and the time between them."""
    return transfusion.evidence_age(_transfusions(spark, folder))


def red_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: the four red cell counts."""
    return transfusion.red_cell_audit(_transfusions(spark, folder))


def platelet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: the four platelet counts."""
    return transfusion.platelet_audit(_transfusions(spark, folder))


def plasma_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: the four plasma counts."""
    return transfusion.plasma_audit(_transfusions(spark, folder))


def off_indication_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: the share of off-indication transfusions per product class."""
    return transfusion.off_indication_rates(transfusion.hospital_summary(_transfusions(spark, folder)))


def hospital_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook file: the hospital it names and its number of rows."""
    return transfusion.hospital_label(_transfusions(spark, folder))


def hospital_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The hospital summary per hospital and month of issue."""
    return transfusion.hospital_month_summary(_transfusions(spark, folder))


def stale_transfusions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfusion and product class in which its lab evidence was stale, for review."""
    return transfusion.stale_transfusions(_transfusions(spark, folder))


def transfusion_indication_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfusion judged by the newest matching lab value of the 24 hours before issue."""
    return transfusion.indication_check(_transfusions(spark, folder))


def lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """The lab results in all histories as one table per patient, lab and time."""
    return transfusion.lab_results(_transfusions(spark, folder))


def repeat_transfusion_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated transfusions, and whether a new lab value was read since the one before."""
    return transfusion.repeat_transfusion_check(_transfusions(spark, folder))


def product_class_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per product text: the product classes it falls in, its rows and hospitals."""
    return transfusion.product_class_map(_transfusions(spark, folder))


def transfusion_row_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Transfusion rows with exact repeats removed."""
    return transfusion.transfusion_row_dedup(_transfusions(spark, folder))


def issued_at_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """The parse report; rows with an unreadable issue time go to a quarantine folder."""
    rows = _transfusions(spark, folder)
    transfusion.unreadable_issue_times(rows).write.parquet(scratch_path(spark, "issued-at-quarantine"))
    return transfusion.issued_at_parse_report(rows)


# --- price query and extracts -------------------------------------------------

def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prices")


def date_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows that took effect strictly after the day-first cut-off date."""
    return extracts.date_filter(_prices(spark, folder))


def prices_csv_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the price query as a CSV extract and return the extract read back as text."""
    path = scratch_path(spark, "prices-extract")
    extracts.csv_extract(extracts.price_query(_prices(spark, folder)), path)
    return read_csv_strings(spark, path)


def extract_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of rows the price CSV extract wrote, observed during the write."""
    path = scratch_path(spark, "prices-extract")
    written = extracts.csv_extract(extracts.price_query(_prices(spark, folder)), path)
    return spark.createDataFrame([(written,)], "row_count bigint")


def paged_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every price row with its running row index and 1,000-row page."""
    return extracts.paged_export(_prices(spark, folder).select("price_id"), ["price_id"], page_rows=1000)


def prices_page_export(spark: SparkSession, folder: str) -> DataFrame:
    """The price query written as sheet-sized CSV pages; returns the paged rows."""
    path = scratch_path(spark, "prices-pages")
    return extracts.write_pages(extracts.price_query(_prices(spark, folder)), ["price_id"], path)


def global_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice line numbered consecutively by line id and extraction time."""
    rows = _invoice_lines(spark, folder).select("line_id", "extracted_at")
    return extracts.global_row_index(rows, ["line_id", "extracted_at"]).select(
        "row_index", "line_id", "extracted_at")


def file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The hospital workbooks directly in the incoming folder; warns of every legacy .xls, which no job can read."""
    found = extracts.file_discovery(read_table(spark, folder, "workbook_files"))
    for name in workbooks.legacy_workbooks(found):
        log.warning("legacy workbook, convert it to .xlsx: %s", name)
    return found


# --- invoice reports ------------------------------------------------------------

DASHBOARD_CHANGE_CUTOFF = "2024-07-01 00:00:00"


def invoice_extract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The check report; failing lines go to a quarantine folder."""
    report, quarantine, _ = invoice_reports.invoice_extract_validation(_invoice_lines(spark, folder))
    quarantine.write.parquet(scratch_path(spark, "invoice-quarantine"))
    return report


def invoice_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with exact repeats removed."""
    return invoice_reports.invoice_line_dedup(_invoice_lines(spark, folder))


def late_lines_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per visit month: lines and revenue extracted after the month closed."""
    return invoice_reports.late_lines_by_month(_invoice_lines(spark, folder))


def session_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Session numbers that stand for more than one customer and day tag."""
    return invoice_reports.session_key_collisions(_invoice_lines(spark, folder))


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose lines disagree on a profile attribute, with the value kept."""
    return invoice_reports.customer_attribute_conflicts(_invoice_lines(spark, folder))


def store_month_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Unbundled eligible revenue and lines per store, visit month and category."""
    return invoice_reports.store_month_category_revenue(_invoice_lines(spark, folder))


def seller_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Unbundled eligible revenue, lines and customers per seller and category."""
    return invoice_reports.seller_category_revenue(_invoice_lines(spark, folder))


def uncategorised_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes that fall into Other, with their volume."""
    return invoice_reports.uncategorised_codes(_invoice_lines(spark, folder))


def vanished_component_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose component revenue the allocation drops, and why."""
    return invoice_reports.vanished_component_revenue(_invoice_lines(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per visit month: raw revenue split into dashboard, bundle, excluded, lost and dropped revenue."""
    return invoice_reports.revenue_reconciliation(_invoice_lines(spark, folder))


def bundle_uptake_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and visit month: bundle revenue against the component lines it replaces."""
    return invoice_reports.bundle_uptake_by_store_month(_invoice_lines(spark, folder))


def dashboard_changes_since(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose dashboard row is new or changed by lines extracted after the cut-off."""
    return invoice_reports.dashboard_changes_since(_invoice_lines(spark, folder), DASHBOARD_CHANGE_CUTOFF)


def invoice_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every extracted line into a new table of extracts and read the current lines from it."""
    path = scratch_path(spark, "line-extracts")
    write_batch(_invoice_lines(spark, folder), path)
    return invoice_reports.current_lines(spark, path)


def invoice_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every extracted line into a new table of extracts; return all versions with the time they were current."""
    path = scratch_path(spark, "line-extracts")
    write_batch(_invoice_lines(spark, folder), path)
    return invoice_reports.line_history(read_batches(spark, path))


def line_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Store the current lines as of the cut-off and as of today, and return the lines that differ."""
    lines = _invoice_lines(spark, folder)
    known = F.col("extracted_at") <= F.lit(DASHBOARD_CHANGE_CUTOFF).cast("timestamp_ntz")
    old, new = scratch_path(spark, "lines-before"), scratch_path(spark, "lines-after")
    for extracts, path in ((lines.where(known), old), (lines, new)):
        current = invoice_reports.latest_lines(extracts).drop("extracted_at")
        store_hashed(current, path, "line_id", F.date_format("enter_date", "yyyy-MM"))
    return differences(spark, old, new, "line_id").withColumn("differing", F.array_join("differing", ","))


def bundle_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes bought together on one invoice, compared with chance."""
    return shopping.bundle_candidates(invoice_reports.latest_lines(_invoice_lines(spark, folder)))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first visit: the customers who come back in each later month."""
    return shopping.customer_retention(invoice_reports.latest_lines(_invoice_lines(spark, folder)))


def price_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Every current invoice line with the price-list entry in force at its store."""
    return shopping.price_at_visit(invoice_reports.latest_lines(_invoice_lines(spark, folder)), _prices(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they buy."""
    return customers.customer_segments(_invoice_lines(spark, folder))


def customer_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Customer numbers that likely belong to one person despite typing differences."""
    return customers.customer_duplicates(_invoice_lines(spark, folder))


def category_follow_on(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of one category buy from another within 30 days."""
    return customers.category_follow_on(invoice_reports.latest_lines(_invoice_lines(spark, folder)))


def store_unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every store's revenue per day, against the same weekday of the 12 weeks before."""
    return stores.store_unusual_days(_invoice_lines(spark, folder))


def store_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day: how many orders wait for delivery at once."""
    return stores.store_open_orders(invoice_reports.latest_lines(_invoice_lines(spark, folder)))


# --- estimates --------------------------------------------------------------------

def approx_patients_per_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital: rows and an estimate of distinct patients."""
    return estimates.approx_patients_per_hospital(_transfusions(spark, folder))


def approx_customers_per_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and visit month: lines and an estimate of distinct customers."""
    return estimates.approx_customers_per_store_month(_invoice_lines(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily customer sketches; per store and month, estimate the customers of the last 1, 3 and 12 months."""
    return estimates.active_customers(staged(estimates.daily_customer_sketches(_invoice_lines(spark, folder)), "customer-sketches"))


def revenue_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: approximate quartiles and 95th percentile of line revenue."""
    return estimates.revenue_quantiles_by_category(_invoice_lines(spark, folder))


def lab_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital and lab: approximate quartiles of the values read at transfusion."""
    return estimates.lab_value_quantiles(_transfusions(spark, folder))


# --- publishing -------------------------------------------------------------------

def dashboard_publish_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the published dashboard table (in a database of its own for this run)."""
    database = f"publish_{uuid.uuid4().hex[:12]}"
    root = scratch_path(spark, "published")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/{database}.db'")
    table = f"{database}.{pipelines.DASHBOARD_TABLE}"
    dashboard = invoice.customer_dashboard(_invoice_lines(spark, folder))
    pipelines.publish_dashboard(dashboard, table, "create", root=f"{root}/{pipelines.DASHBOARD_TABLE}")
    return spark.table(table)


# --- workbooks and audit outputs ---------------------------------------------------

def grouped_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write lab detail and patient counts per hospital; return the manifest of rows written."""
    return audit.grouped_export(_transfusions(spark, folder), scratch_path(spark, "grouped-export"))


def workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the lab detail as workbooks per hospital and page; return the manifest."""
    manifest = audit.workbook_export(_transfusions(spark, folder), scratch_path(spark, "workbooks"))
    return manifest.select("hospital", "page", "row_count")


def transfusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over the listed workbooks, whose rows are the transfusions table."""
    listed = workbooks.require_xlsx(
        extracts.file_discovery(read_table(spark, folder, "workbook_files")))
    return audit.run_transfusion_audit(
        _transfusions(spark, folder), listed.where("format = 'xlsx'"), scratch_path(spark, "transfusion-audit"))


# --- streams ------------------------------------------------------------------------

def hospital_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the transfusions table through the audit and return the final summary."""
    root = scratch_path(spark, "hospital-summary-stream")
    rows = table_stream(spark, folder, "transfusions")
    transfusion_streams.summary_stream(rows, f"{root}/state", f"{root}/checkpoint")
    return transfusion_streams.summary_from_state(spark, f"{root}/state")


def customer_dashboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the invoice lines through the dashboard's session state; return the final dashboard."""
    root = scratch_path(spark, "dashboard-stream")
    lines = table_stream(spark, folder, "invoice_lines")
    invoice_streams.dashboard_stream(lines, f"{root}/state", f"{root}/checkpoint")
    return invoice_streams.dashboard_from_state(spark, f"{root}/state")


def invoice_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream invoice lines into a table of extracts; return the current lines."""
    root = scratch_path(spark, "upsert-stream")
    invoice_streams.upsert_stream(table_stream(spark, folder, "invoice_lines"), f"{root}/extracts", f"{root}/checkpoint")
    return invoice_reports.current_lines(spark, f"{root}/extracts")


def daily_category_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream invoice lines into daily revenue per category, closing each day seven days after it ends."""
    root = scratch_path(spark, "daily-revenue-stream")
    lines = table_stream(spark, folder, "invoice_lines")
    invoice_streams.daily_revenue_stream(lines, f"{root}/closed", f"{root}/snapshots", f"{root}/checkpoint")
    invoice_streams.close_open_days(spark, f"{root}/closed", f"{root}/snapshots")
    return invoice_streams.daily_revenue_result(spark, f"{root}/snapshots")


def lapsed_customers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream invoice lines and notice customers who stay away for over 180 days."""
    root = scratch_path(spark, "lapse-stream")
    customer_streams.lapse_stream(table_stream(spark, folder, "invoice_lines"), f"{root}/lapses", f"{root}/checkpoint")
    return customer_streams.lapsed_customers(spark, f"{root}/lapses")


def fresh_price_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream invoice lines and price changes; return lines billed within 30 days after a change of their price."""
    root = scratch_path(spark, "price-stream")
    price_streams.fresh_price_stream(
        table_stream(spark, folder, "invoice_lines"), table_stream(spark, folder, "prices"), f"{root}/found", f"{root}/checkpoint")
    return price_streams.freshly_priced_lines(spark, f"{root}/found")


# --- suggestions ----------------------------------------------------------------------

def code_category_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested category for every uncategorised product code, learned from buying patterns."""
    return suggestion.suggest_categories(_invoice_lines(spark, folder))


def dashboard_workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dashboard delivered as sheet-sized spreadsheet pages; returns the manifest."""
    dashboard = invoice.customer_dashboard(_invoice_lines(spark, folder))
    manifest = audit.report_workbooks(dashboard, "customer_dashboard", ["customerno"],
                                      scratch_path(spark, "dashboard-workbooks"), labels=rules.DASHBOARD_LABELS)
    return manifest.select("page", "row_count")


def patient_counts_workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """Patient counts delivered as one workbook per hospital (and page); returns the manifest."""
    manifest = audit.patient_counts_workbooks(_transfusions(spark, folder), scratch_path(spark, "patient-workbooks"))
    return manifest.select("hospital", "page", "row_count")


def hospital_summary_workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """The audit summary delivered as a workbook, one row per hospital; returns the manifest."""
    summary = transfusion.hospital_summary(_transfusions(spark, folder))
    manifest = audit.report_workbooks(summary, "hospital_summary", ["hospital"],
                                      scratch_path(spark, "summary-workbook"), labels=rules.SUMMARY_LABELS)
    return manifest.select("page", "row_count")
