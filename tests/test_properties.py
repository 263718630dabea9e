"""Laws that hold for any input: order independence, conservation and plan shape."""

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from tabulon.plans import estimates, invoice, invoice_reports, suggestion, transfusion


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet")


def test_dashboard_ignores_row_order(lines):
    a = invoice.customer_dashboard(lines)
    b = invoice.customer_dashboard(lines.repartition(7, "line_id").sortWithinPartitions(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_allocated_components_sum_to_bundle_revenue(lines):
    ratios = invoice.session_bundle_ratio(lines).where("ratio IS NOT NULL")
    allocated = invoice.unbundle_revenue(lines).where("payment_tag = 'P'").groupBy("customerno", "date_tag").agg(
        F.sum("allocated_revenue").alias("allocated"))
    joined = ratios.join(allocated, ["customerno", "date_tag"]).collect()
    assert joined
    for r in joined:
        assert r["allocated"] == pytest.approx(r["bundle_revenue"], rel=1e-9, abs=1e-6)


def test_breakdowns_reconcile_with_dashboard(lines):
    dashboard = invoice.customer_dashboard(lines).agg(
        *[F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in invoice.CATEGORY_COLUMNS.values()]).collect()[0]
    by_store = {r["category"].lower(): r["revenue"] for r in invoice_reports.store_month_category_revenue(lines)
                .groupBy("category").agg(F.sum("revenue").alias("revenue")).collect()}
    for column, total in dashboard.asDict().items():
        assert by_store.get(column, 0.0) == pytest.approx(total, rel=1e-9, abs=1e-6)
    reconciled = invoice_reports.revenue_reconciliation(lines).agg(F.sum("dashboard_revenue")).collect()[0][0]
    assert reconciled == pytest.approx(sum(dashboard.asDict().values()), rel=1e-9)


def test_changes_since_matches_brute_force(spark, lines):
    cutoff = "2024-07-01 00:00:00"
    got = {r["customerno"]: r["change"] for r in invoice_reports.dashboard_changes_since(lines, cutoff).collect()}
    before = {r["customerno"]: r.asDict() for r in invoice.customer_dashboard(
        lines.where(F.col("extracted_at") < F.lit(cutoff).cast("timestamp_ntz"))).collect()}
    want = {}
    for row in invoice.customer_dashboard(lines).collect():
        old = before.get(row["customerno"])
        if old is None:
            want[row["customerno"]] = "added"
            continue
        for col, value in row.asDict().items():
            prior = old[col]
            if isinstance(value, float) and isinstance(prior, float):
                if abs(value - prior) > 1e-9 * max(abs(value), abs(prior)):
                    want[row["customerno"]] = "changed"
            elif value != prior:
                want[row["customerno"]] = "changed"
    assert got == want


def test_estimates_within_bounds(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/transfusions.parquet")
    exact = {r["hospital"]: r["patients"] for r in transfusion.hospital_summary(rows).collect()}
    for r in estimates.approx_patients_per_hospital(rows).collect():
        assert abs(r["patients_estimate"] - exact[r["hospital"]]) <= 0.05 * exact[r["hospital"]]
    values = transfusion.lab_detail(rows).where("hgb IS NOT NULL")
    for r in estimates.lab_value_quantiles(rows).where("lab = 'hgb'").collect():
        vals = sorted(x[0] for x in values.where(F.col("hospital") == r["hospital"]).select("hgb").collect())
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = vals.index(r[name])
            hi = len(vals) - 1 - vals[::-1].index(r[name])
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_suggestions_beat_chance_on_held_out_codes(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet")
    accuracy = suggestion.holdout_accuracy(lines)
    assert accuracy > 1 / 4
    out = suggestion.suggest_categories(lines).collect()
    assert out and all(r["suggested_category"] in suggestion.LISTED for r in out)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm_and_never_gather_rows(lines, spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/transfusions.parquet")
    for df in (invoice.customer_dashboard(lines), transfusion.hospital_summary(rows)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "SinglePartition" not in plan
        assert "PushedFilters" in plan or "FileScan" in plan


def test_customer_estimates_within_five_percent(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet")
    exact = {(r[0], r[1]): r[2] for r in lines.where("customerno IS NOT NULL").groupBy(
        "store_code", F.trunc(F.to_date("enter_date"), "month")).agg(F.countDistinct("customerno")).collect()}
    got = estimates.approx_customers_per_store_month(lines).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r["store_code"], r["month"])]
        assert abs(r["customers_estimate"] - want) <= 0.05 * want


def test_revenue_quantiles_are_within_one_percent_of_rank(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet")
    by_category = {}
    for r in invoice.typed_lines(lines).where("revenue IS NOT NULL").select(
            invoice.codes.category(F.col("main_category_code"), F.col("price_tag")).alias("c"), "revenue").collect():
        by_category.setdefault(r["c"], []).append(r["revenue"])
    for r in estimates.revenue_quantiles_by_category(lines).collect():
        vals = sorted(by_category[r["category"]])
        assert r["lines"] == len(vals)
        assert r["q25"] <= r["q50"] <= r["q75"] <= r["q95"]
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            lo = vals.index(r[name])
            hi = len(vals) - 1 - vals[::-1].index(r[name])
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1, (r["category"], name)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/transfusions.parquet")
    lines = spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet")

    def run():
        return (sorted((tuple(r) for r in transfusion.evidence_age(rows).collect()), key=str),
                sorted((tuple(r) for r in invoice_reports.late_lines_by_month(lines).collect()), key=str))

    before = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
