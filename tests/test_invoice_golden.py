"""Hand-worked invoice cases: bundles, components, fees, nulls and exact codes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulon.functions import codes
from tabulon.plans import invoice, invoice_reports

COLUMNS = "line_id bigint, customerno string, date_tag string, main_category_code string, price_tag int, " \
          "payment_tag string, revenue double, state string"
# Made-up invoice lines, each exercising one rule.
ROWS = [
    (1, "C1", "0301", "115", 1, "N", 90.0, None),     # bundle; a null first state is skipped
    (2, "C1", "0301", "102", 5, "P", 100.0, "TX"),    # component, ratio 90/150
    (3, "C1", "0301", "113", 5, "P", 50.0, "CA"),     # component, ratio 90/150
    (4, "C1", "0301", "04", 1, "M", 7.0, "CA"),       # seller fee on an excluded line
    (5, "C1", "0302", "04", 60, None, 20.0, "CA"),    # null tag kept; top of the professional range
    (6, "C2", "0301", "103", 5, "P", 40.0, "NY"),     # component without a bundle: lost
    (7, "C2", "0301", "45", 5, "N", 5.0, "NY"),       # depot fee
    (8, "C2", "0301", "44", 24, "N", 11.0, "NY"),     # just below the bundle tier
    (9, "C2", "0301", "4", 70, "N", 3.0, "NY"),       # '4' is not '04'
    (10, "C3", "0301", "44", 25, "N", 80.0, None),    # bundle at the tier, no components
    (11, "C3", "0301", "04", 100, "X", 9.0, None),    # customer without an eligible line
    (12, "C4", "0301", "147", 1, "N", 30.0, "WA"),    # bundle
    (13, "C4", "0301", "106", 5, "P", 10.0, "WA"),    # components summing to zero
    (14, "C4", "0301", "118", 5, "P", -10.0, "WA"),
    (15, "C5", "0301", "129", 1, "P", 60.0, "OR"),    # bundle that is also a component
    (16, "C5", "0301", "04", 70, "P", 40.0, "OR"),    # ratio 60/100
    (17, None, "0301", "102", 5, "N", 99.0, "OR"),    # null customer is dropped
]


@pytest.fixture(scope="module")
def lines(spark):
    df = spark.createDataFrame(ROWS, COLUMNS)
    return df.select(
        "*",
        F.lit(dt.datetime(2021, 3, 1, 9, 30)).cast("timestamp_ntz").alias("enter_date"),
        F.lit(dt.datetime(2021, 3, 2)).cast("timestamp_ntz").alias("leave_date"),
        F.lit(dt.datetime(1990, 12, 31)).cast("timestamp_ntz").alias("birth_date"),
        F.lit("F").alias("gender"), F.lit("S1").alias("store_code"), F.lit("Aadvark").alias("store_name"),
        F.lit("Name").alias("name_surname"), F.lit("Seller").alias("seller_name"),
        F.lit(None).cast("double").alias("price_no_discount"),
        F.lit(dt.datetime(2021, 3, 5)).cast("timestamp_ntz").alias("extracted_at"),
    )


def test_dashboard_golden_rows(lines):
    got = {r["customerno"]: r.asDict() for r in invoice.customer_dashboard(lines).collect()}
    assert set(got) == {"C1", "C2", "C3", "C4", "C5"}
    expect = {
        "C1": ("C10301", "TX", "YES", "NO", 30.0, None, None, 20.0, 60.0),
        "C2": ("C20301", "NY", "NO", "YES", None, 0.0, 19.0, None, None),
        "C3": ("C30301", None, "NO", "NO", None, None, None, None, None),
        "C4": ("C40301", "WA", "NO", "NO", None, 0.0, None, 0.0, None),
        "C5": ("C50301", "OR", "NO", "NO", None, 24.0, None, None, None),
    }
    keys = ["session_no", "state", "seller_fee_includes", "depot_fee_includes",
            "consumables", "homebuild", "other", "professional", "supplement"]
    for customer, values in expect.items():
        row = got[customer]
        for key, value in zip(keys, values):
            if isinstance(value, float):
                assert row[key] == pytest.approx(value), (customer, key)
            else:
                assert row[key] == value, (customer, key)
        assert row["age"] == 31 and row["store_name"] == "ADVRK" and row["operation"] == "DHL"
        assert row["enter_date"] == dt.date(2021, 3, 1)


def test_ratio_and_allocation(lines):
    ratios = {(r["customerno"], r["date_tag"]): r for r in invoice.session_bundle_ratio(lines).collect()}
    assert ratios[("C1", "0301")]["ratio"] == pytest.approx(0.6)
    assert ratios[("C2", "0301")]["bundle_revenue"] is None and ratios[("C2", "0301")]["ratio"] is None
    assert ratios[("C4", "0301")]["component_revenue"] == 0.0 and ratios[("C4", "0301")]["ratio"] is None
    assert ratios[("C5", "0301")]["ratio"] == pytest.approx(0.6)
    assert ("C1", "0302") not in ratios
    allocated = {r["line_id"]: r["allocated_revenue"] for r in invoice.unbundle_revenue(lines).collect()}
    assert 17 not in allocated
    assert allocated[2] == pytest.approx(60.0) and allocated[3] == pytest.approx(30.0)
    assert allocated[6] is None and allocated[13] is None
    assert allocated[1] == 90.0 and allocated[15] == pytest.approx(36.0)


def test_vanished_components(lines):
    rows = {r["customerno"]: r for r in invoice_reports.vanished_component_revenue(lines).collect()}
    assert set(rows) == {"C2", "C4"}
    assert rows["C2"]["reason"] == "no_bundle" and rows["C2"]["lost_revenue"] == 40.0
    assert rows["C4"]["reason"] == "zero_components" and rows["C4"]["p_lines"] == 2


def test_validation_reports_every_check(lines):
    report, quarantine, passed = invoice_reports.invoice_extract_validation(lines)
    got = {r["check_name"]: (r["lines"], r["revenue"]) for r in report.collect()}
    assert got["null_customer"] == (1, 99.0)
    assert got["null_revenue"] == (0, 0.0)
    assert got["unknown_payment_tag"] == (0, 0.0)
    # 04 at tier 1, 45, 44 below and at the tier, '4', and 147 (a bundle code in no category).
    assert got["unlisted_code"][0] == 6
    assert passed.count() == len(ROWS)
    assert quarantine.count() == 7


def test_text_typed_extract_fails_on_non_integer_price_tag(spark):
    # Made-up staged extract with a price tag that is not an integer.
    staged = spark.createDataFrame(
        [("1", "C1", "0301", "04", "25.0", "N", "1.5", "2021-03-01 00:00:00", "2021-03-01 00:00:00",
          "1990-01-01 00:00:00", "R1", "F", "S", "Store", "N", "S")],
        "LINE_ID string, CUSTOMERNO string, DATE_TAG string, MAIN_CATEGORY_CODE string, PRICE_TAG string, "
        "PAYMENT_TAG string, REVENUE string, ENTER_DATE string, LEAVE_DATE string, BIRTH_DATE string, STATE string, "
        "GENDER string, STORE_CODE string, STORE_NAME string, NAME_SURNAME string, SELLER_NAME string")
    with pytest.raises(Exception, match="price_tag is not an integer"):
        invoice.customer_dashboard(staged).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="price_tag is not an integer"):
            invoice.customer_dashboard(staged).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    ok = staged.withColumn("PRICE_TAG", F.lit(None).cast("string"))
    assert invoice.customer_dashboard(ok).count() == 1


def test_session_key_collisions_are_found(spark):
    # Made-up lines whose customer and day tag join to the same text.
    rows = spark.createDataFrame(
        [(1, "1", "23"), (2, "1", "23"), (3, "12", "3"), (4, "12", "4"), (5, None, "123")],
        "line_id bigint, customerno string, date_tag string")
    got = [tuple(r) for r in invoice_reports.session_key_collisions(rows).collect()]
    assert got == [("123", 2, 3)]


def test_attribute_conflicts_order_ages_as_numbers(spark):
    # Made-up copies of one line whose birth dates disagree (ages 10 and 9), and a case clash.
    rows = spark.createDataFrame(
        [(1, "C1", "0301", "2011-05-01", "Ayşe"), (1, "C1", "0301", "2012-05-01", "AYŞE"),
         (2, "C1", "0302", "2012-05-01", None)],
        "line_id bigint, customerno string, date_tag string, birth string, name_surname string",
    ).select("line_id", "customerno", "date_tag",
             F.lit("2021-03-01 00:00:00").cast("timestamp_ntz").alias("enter_date"),
             F.col("birth").cast("timestamp_ntz").alias("birth_date"), "name_surname",
             *[F.lit(None).cast("string").alias(c) for c in ("state", "gender", "store_code", "store_name",
                                                             "seller_name", "main_category_code", "payment_tag")],
             F.lit(None).cast("int").alias("price_tag"), F.lit(None).cast("double").alias("revenue"),
             F.lit(None).cast("timestamp_ntz").alias("leave_date"))
    got = {r["attribute"]: (r["distinct_values"], r["chosen"])
           for r in invoice_reports.customer_attribute_conflicts(rows).collect()}
    assert got == {"age": (2, "9"), "name_surname": (2, "AYŞE")}
    profile = invoice.customer_profile(rows).collect()[0]
    assert profile["age"] == 9 and profile["name_surname"] == "AYŞE"


def test_late_lines_boundary(spark):
    # Made-up lines visiting in March, extracted around the month's close.
    rows = spark.createDataFrame(
        [(1, "2021-03-31 23:00:00", "2021-03-31 23:59:59.999999", 1.0),
         (2, "2021-03-05 10:00:00", "2021-04-01 00:00:00", 2.0),
         (3, "2021-03-05 10:00:00", "2021-06-01 00:00:00", None)],
        "line_id bigint, enter string, extracted string, revenue double",
    ).select("line_id", F.col("enter").cast("timestamp_ntz").alias("enter_date"),
             F.col("extracted").cast("timestamp_ntz").alias("extracted_at"), "revenue")
    (row,) = invoice_reports.late_lines_by_month(rows).collect()
    assert row["month"] == dt.date(2021, 3, 1)
    assert (row["lines"], row["late_lines"], row["late_revenue"]) == (3, 2, 2.0)
    assert row["last_extracted_at"] == dt.datetime(2021, 6, 1)


def test_bundle_flag_edge_codes(spark):
    # Made-up codes: padded, zero-prefixed and null codes, and tier 44 without a price tag.
    rows = spark.createDataFrame(
        [(1, "44", None), (2, " 44", 30), (3, "44 ", 30), (4, "044", 30), (5, None, 30), (6, "161", None),
         (7, "44", 25), (8, "44", 24)],
        "line_id bigint, main_category_code string, price_tag int",
    ).select("*", F.lit("C").alias("customerno"), F.lit("1").alias("date_tag"),
             *[F.lit(None).cast("string").alias(c) for c in ("payment_tag", "state", "gender", "store_code",
                                                             "store_name", "name_surname", "seller_name")],
             F.lit(None).cast("double").alias("revenue"),
             *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("enter_date", "leave_date", "birth_date")])
    got = {r["line_id"]: r["is_bundle"] for r in invoice.bundle_flag(rows).collect()}
    assert got == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True, 8: False}


def test_seller_revenue_by_category(lines):
    got = {r["category"]: (r["seller_name"], r["customers"], r["lines"], round(r["revenue"], 9))
           for r in invoice_reports.seller_category_revenue(lines).collect()}
    assert got == {
        "SUPPLEMENT": ("Seller", 1, 1, 60.0), "CONSUMABLES": ("Seller", 1, 1, 30.0), "PROFESSIONAL": ("Seller", 2, 2, 20.0),
        "HOMEBUILD": ("Seller", 3, 3, 24.0), "Other": ("Seller", 1, 3, 19.0)}


def test_uncategorised_codes_keep_their_exact_text(lines):
    got = {tuple(r) for r in invoice_reports.uncategorised_codes(lines).collect()}
    assert got == {("04", 1, 1, 1, 7.0), ("45", 1, 1, 1, 5.0), ("44", 2, 2, 2, 91.0), ("4", 1, 1, 1, 3.0), ("147", 1, 1, 1, 30.0)}


def test_bundle_uptake_sets_bundles_against_components(lines):
    (row,) = invoice_reports.bundle_uptake_by_store_month(lines).collect()
    assert tuple(row)[:2] == ("S1", dt.date(2021, 3, 1))
    # Seven component lines; the bundle that is also a component gets its own share, 36 of 60.
    assert tuple(row)[2:] == pytest.approx((4, 260.0, 7, 290.0, 60 + 30 + 36 + 24))


def test_only_exact_repeats_of_lines_are_removed(lines):
    corrected = lines.where("line_id = 1").withColumn("revenue", F.lit(91.0))
    got = invoice_reports.invoice_line_dedup(lines.unionByName(lines).unionByName(corrected)).collect()
    assert sorted((r["line_id"], r["revenue"]) for r in got) == sorted([*((r[0], r[6]) for r in ROWS), (1, 91.0)])


def test_category_of_every_listed_code(spark):
    expected = {
        "SUPPLEMENT": "102 108 109 110 111 112 114 115 116 117 120 121 123 124 125 129 132 133 134 136 141 149 150 157 166 175 179 182",
        "CONSUMABLES": "113 122 128 145 163", "HOMEBUILD": "103 118 135", "PROFESSIONAL": "106 107 131 154 181",
    }
    listed = {code: category for category, text in expected.items() for code in text.split()}
    tiers = {9: "Other", 10: "PROFESSIONAL", 60: "PROFESSIONAL", 61: "Other", 70: "HOMEBUILD", 100: "HOMEBUILD", None: "Other"}
    cases = [(str(n), 70, listed.get(str(n), "Other")) for n in range(1, 200)] + [("04", tag, want) for tag, want in tiers.items()]
    cases += [(" 102", 1, "Other"), ("102 ", 1, "Other"), (None, 70, "Other")]
    rows = spark.createDataFrame(cases, "code string, price_tag int, want string")
    wrong = rows.where(codes.category(F.col("code"), F.col("price_tag")) != F.col("want")).collect()
    assert wrong == []
