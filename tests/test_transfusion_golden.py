"""Hand-worked transfusion cases: thresholds, first matches, stale evidence and classes."""

import datetime as dt

import pytest
from frames import data_dir

from tabulon import jobs
from tabulon.plans import transfusion

COLUMNS = "source_file string, patient_id string, product string, issued_at string, history string, " \
          "ward string, unit_no string"
# Made-up workbook rows; every row is issued at 03.04.2021 10:00.
ROWS = [
    ("A.xlsx", "1", "Eritrosit Süspansiyonu", "03.04.2021 08:00 HGB = 10.5"),
    ("A.xlsx", "1", "Eritrosit Süspansiyonu", "02.04.2021 10:00 HGB = 10"),
    ("A.xlsx", "1", "Eritrosit Süspansiyonu", "02.04.2021 09:59 HGB = 11 03.04.2021 09:00 HGB = 7"),
    ("A.xlsx", "2", "Eritrosit Süspansiyonu", None),
    ("A.xlsx", "2", "Aferez Trombosit", "01.04.2021 08:00 HGB = 9 03.04.2021 09:00 PLT = 150"),
    ("A.xlsx", "3", "Havuz PLT", "03.04.2021 08:00 HGB = 9"),
    ("A.xlsx", "3", "Taze Donmuş Plazma", "03.04.2021 08:00 aPTT = 31 PT = 12.5 INR = 1.5"),
    ("A.xlsx", "3", "Taze Donmuş Plazma", "03.04.2021 08:00 INR = 1,8"),
    ("A.xlsx", "4", "Kriyopresipitat", None),
    ("B.xlsx", "1", "Taze Donmuş Plazma", "01.04.2021 08:00 INR istendi"),
    ("B.xlsx", None, "Aferez Trombosit", "PLT = 100"),
    ("B.xlsx", "2", "ERİTROSİT", "03.04.2021 08:00 SGPT = 40 HGB = 12"),
]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(f, p, prod, "03.04.2021 10:00", h, None, f"U{i}") for i, (f, p, prod, h) in enumerate(ROWS)]
    return spark.createDataFrame(data, COLUMNS)


def test_summary_golden_rows(rows):
    got = {r["hospital"]: r.asDict() for r in transfusion.hospital_summary(rows).collect()}
    expect = {
        "A": {"red_cell": (2, 1, 1, 4), "platelet": (1, 1, 1, 2), "plasma": (1, 0, 0, 2), "all": (4, 2, 2, 8), "patients": 4},
        "B": {"red_cell": (0, 0, 0, 0), "platelet": (0, 0, 0, 1), "plasma": (0, 0, 1, 1), "all": (0, 0, 1, 2), "patients": 2},
    }
    for hospital, classes in expect.items():
        row = got[hospital]
        assert row["patients"] == classes.pop("patients")
        for name, values in classes.items():
            measures = ("off_indication", "no_evidence", "stale", "total")
            assert tuple(row[f"{name}_{m}"] for m in measures) == values, (hospital, name)


def test_lab_readings(rows):
    detail = {r["unit_no"]: r for r in transfusion.lab_detail(rows).collect()}
    assert detail["U6"]["aptt"] == 31.0 and detail["U6"]["pt"] == 12.5 and detail["U6"]["inr"] == 1.5
    assert detail["U7"]["inr"] == 1.0          # a decimal comma reads as the integer part
    assert detail["U9"]["inr"] is None         # a name without a number
    assert detail["U11"]["pt"] == 40.0         # SGPT contains PT
    assert detail["U0"]["hgb"] == 10.5 and detail["U2"]["hgb"] == 11.0  # first match wins


def test_patient_counts_order_and_rates(rows):
    got = [(r["hospital"], r["patient_id"], r["transfusions"]) for r in transfusion.patient_counts(rows).collect()]
    assert got == [("A", "1", 3), ("A", "3", 3), ("A", "2", 2), ("A", "4", 1), ("B", "1", 1), ("B", "2", 1)]
    rates = {r["hospital"]: r for r in transfusion.off_indication_rates(transfusion.hospital_summary(rows)).collect()}
    assert (rates["A"]["red_cell_rate"], rates["A"]["platelet_rate"], rates["A"]["plasma_rate"]) == (0.5, 0.5, 0.5)
    assert (rates["B"]["red_cell_rate"], rates["B"]["platelet_rate"], rates["B"]["plasma_rate"]) == (0.0, 0.0, 0.0)


def test_issue_time_parsing(spark):
    # Made-up issue times covering every accepted and rejected form.
    cases = [
        ("03.04.2021 10:00", "2021-04-03 10:00:00"), ("3.4.2021 7:05", "2021-04-03 07:05:00"),
        ("03.04.2021 10:00:30", "2021-04-03 10:00:30"), ("2021-04-03 10:00:00", "2021-04-03 10:00:00"),
        ("03.04.2021", "2021-04-03 00:00:00"), ("31.02.2021 10:00", None), ("-", None), ("", None),
        ("03.04.21 10:00", None), ("03/04/2021 10:00", None), (None, None), ("03.04.2021 25:00", None),
    ]
    df = spark.createDataFrame([("A.xlsx", "1", "x", text, None, None, str(i)) for i, (text, _) in enumerate(cases)],
                               COLUMNS)
    got = {r["unit_no"]: r["issued"] for r in transfusion.evidence_age(df).collect()}
    for i, (_, want) in enumerate(cases):
        value = got[str(i)]
        assert (value.strftime("%Y-%m-%d %H:%M:%S") if value else None) == want, cases[i]


def test_class_counts_never_exceed_totals(spark, rows):
    for r in transfusion.hospital_summary(rows).collect():
        for c in ("red_cell", "platelet", "plasma", "all"):
            assert r[f"{c}_no_evidence"] + r[f"{c}_stale"] <= r[f"{c}_total"]


def test_summary_labels_follow_the_summary(spark):
    folder = data_dir("sf0.001")
    summary = {r["hospital"]: r for r in jobs.hospital_summary(spark, folder).collect()}
    rows = jobs.hospital_summary_labels(spark, folder).collect()
    assert len(rows) == 17 * len(summary)
    for r in rows:
        assert r["value"] == summary[r["hospital"]][r["position"]]
    headers = {r["position"]: r["label"] for r in rows}
    assert (headers[1], headers[5], headers[15], headers[17]) == (
        "HGB > 10", "PLT > 100.000", " Toplam Son 24s Kanıtsız", "Toplam Hasta Sayısı")


def test_month_summary_adds_up_and_keeps_unreadable_times_apart(spark, rows):
    unreadable = spark.createDataFrame([("A.xlsx", "9", "Havuz PLT", "-", None, None, "U99")], COLUMNS)
    got = {(r["hospital"], r["month"]): r for r in transfusion.hospital_month_summary(rows.unionByName(unreadable)).collect()}
    april = dt.date(2021, 4, 1)
    assert set(got) == {("A", april), ("B", april), ("A", None)}
    assert [got["A", april][f"all_{m}"] for m in ("off_indication", "no_evidence", "stale", "total")] == [4, 2, 2, 8]
    assert (got["A", None]["platelet_total"], got["A", None]["all_total"], got["A", None]["patients"]) == (1, 1, 1)


def test_stale_transfusions_are_listed_per_class(rows):
    got = sorted((r["hospital"], r["class"], r["unit_no"]) for r in transfusion.stale_transfusions(rows.unionByName(rows)).collect())
    assert got == sorted([("A", "red_cell", "U2"), ("A", "platelet", "U4"), ("B", "plasma", "U9")] * 2)


def test_product_classes_by_exact_text(rows):
    got = {tuple(r) for r in transfusion.product_class_map(rows).collect()}
    assert got == {
        ("Eritrosit Süspansiyonu", True, False, False, 4, 1), ("Aferez Trombosit", False, True, False, 2, 2),
        ("Havuz PLT", False, True, False, 1, 1), ("Taze Donmuş Plazma", False, False, True, 3, 2),
        ("Kriyopresipitat", False, False, False, 1, 1), ("ERİTROSİT", False, False, False, 1, 1)}


def test_repeated_transfusion_rows_are_removed(rows):
    got = transfusion.transfusion_row_dedup(rows.unionByName(rows)).collect()
    assert sorted(map(str, got)) == sorted(map(str, rows.collect()))
