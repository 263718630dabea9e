"""Transfusion audit: lab evidence behind each blood product issued.

Each row is one product issued to a patient, with a free-text lab history.
Three product classes are audited, each against its own lab:

============ ===================== ===== ==========================
class        product text contains lab   off-indication when
============ ===================== ===== ==========================
red_cell     ``ritrosit``          HGB   value > 10
platelet     ``rombosit``, ``PLT`` PLT   value > 100 (thousands)
plasma       ``lazma``             INR   value < 1.5
============ ===================== ===== ==========================

Per class a row is *off-indication* by its lab value, has *no evidence* when
the history lacks the lab's name, and is *stale* when the history names the lab
but its first time stamp lies more than 24 hours before the issue time. Classes
are independent: a product matching two classes counts in both, one matching
none counts in no class but still counts as a patient.

All counts are conditional aggregates in one ``groupBy``; the distinct patient
count is planned by Spark as a two-step aggregate on (hospital, patient), so a
hospital holding a quarter of all rows never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions import labs, rules
from tabulon.functions.timeparse import with_day_first
from tabulon.operators.as_of import latest_entry


@dataclass(frozen=True)
class ProductClass:
    """An audited product class: the product texts it matches, its lab and its off-indication rule."""
    name: str
    product_texts: tuple[str, ...]
    lab_label: str
    lab_column: str
    threshold: float
    above: bool

    def off_indication(self, value: Column) -> Column:
        test = value > F.lit(self.threshold) if self.above else value < F.lit(self.threshold)
        return F.coalesce(test, F.lit(False))


PRODUCT_CLASSES = (
    ProductClass("red_cell", rules.RED_CELL_PRODUCT_TEXTS, rules.RED_CELL_LAB, "hgb",
                 rules.RED_CELL_OFF_INDICATION_ABOVE, True),
    ProductClass("platelet", rules.PLATELET_PRODUCT_TEXTS, rules.PLATELET_LAB, "plt",
                 rules.PLATELET_OFF_INDICATION_ABOVE, True),
    ProductClass("plasma", rules.PLASMA_PRODUCT_TEXTS, rules.PLASMA_LAB, "inr",
                 rules.PLASMA_OFF_INDICATION_BELOW, False),
)
MEASURES = ("off_indication", "no_evidence", "stale", "total")
SUMMARY_COLUMNS = (
    ["hospital"]
    + [f"{pc.name}_{m}" for pc in PRODUCT_CLASSES for m in MEASURES]
    + [f"all_{m}" for m in MEASURES]
    + ["patients"]
)


def _c(name: str) -> Column:
    return F.col(name)


def with_hospital(transfusions: DataFrame) -> DataFrame:
    """Tag rows with ``hospital`` (from ``source_file``) unless already tagged;
    ``hospital`` comes first and ``source_file`` is dropped."""
    if "hospital" in transfusions.columns:
        rest = [c for c in transfusions.columns if c not in ("hospital", "source_file")]
        return transfusions.select("hospital", *rest)
    rest = [c for c in transfusions.columns if c != "source_file"]
    return transfusions.select(labs.hospital_from_file(_c("source_file")).alias("hospital"), *rest)


def hospital_label(transfusions: DataFrame) -> DataFrame:
    """Per source file: the hospital it names and its number of rows."""
    return transfusions.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count")).select(
        "source_file", labs.hospital_from_file(_c("source_file")).alias("hospital"), "row_count"
    )


def lab_detail(transfusions: DataFrame) -> DataFrame:
    """Every row with the five lab values read from its history; other columns pass through."""
    rows = with_hospital(transfusions)
    return rows.select("*", *[labs.lab_value(_c("history"), label).alias(col)
                              for col, label in rules.LAB_LABELS.items()])


def audit_rows(transfusions: DataFrame) -> DataFrame:
    """Lab detail plus parsed times, evidence age and per-class verdict flags."""
    detail = lab_detail(transfusions)
    history = _c("history")
    out = with_day_first(detail, _c("issued_at"), "issued")
    out = with_day_first(out.withColumn("__history_text", labs.history_time_text(history)),
                              _c("__history_text"), "history_time").drop("__history_text")
    out = out.withColumn("evidence_age", _c("issued") - _c("history_time"))
    flags = {}
    for pc in PRODUCT_CLASSES:
        member = labs.matches_any(_c("product"), pc.product_texts)
        evidence = labs.mentions(history, pc.lab_label)
        flags[f"is_{pc.name}"] = member
        flags[f"{pc.name}_off"] = member & pc.off_indication(_c(pc.lab_column))
        flags[f"{pc.name}_no_ev"] = member & ~evidence
        flags[f"{pc.name}_stale"] = member & evidence & labs.is_stale(_c("evidence_age"))
    return out.withColumns(flags)


def evidence_age(transfusions: DataFrame) -> DataFrame:
    """Per row: parsed issue time, first history time and the time between them."""
    return audit_rows(transfusions).select("hospital", "unit_no", "issued", "history_time", "evidence_age")


def class_count_aggs(classes=PRODUCT_CLASSES) -> list[Column]:
    """The four count aggregates of each class: off-indication, no evidence, stale and total."""
    aggs = []
    for pc in classes:
        aggs += [
            F.count_if(_c(f"{pc.name}_off")).alias(f"{pc.name}_off_indication"),
            F.count_if(_c(f"{pc.name}_no_ev")).alias(f"{pc.name}_no_evidence"),
            F.count_if(_c(f"{pc.name}_stale")).alias(f"{pc.name}_stale"),
            F.count_if(_c(f"is_{pc.name}")).alias(f"{pc.name}_total"),
        ]
    return aggs


def with_totals(counts: DataFrame) -> DataFrame:
    """Add the cross-class totals of each measure."""
    return counts.withColumns({
        f"all_{m}": sum((_c(f"{pc.name}_{m}") for pc in PRODUCT_CLASSES[1:]), _c(f"{PRODUCT_CLASSES[0].name}_{m}"))
        for m in MEASURES
    })


def _summary(rows: DataFrame, keys: list[str]) -> DataFrame:
    counts = rows.groupBy(*keys).agg(
        *class_count_aggs(), F.count_distinct(_c("patient_id")).alias("patients")
    )
    return with_totals(counts).select(*keys, *SUMMARY_COLUMNS[1:])


def summary_of(rows: DataFrame) -> DataFrame:
    """The hospital summary from rows already passed through ``audit_rows``."""
    return _summary(rows, ["hospital"])


def hospital_summary(transfusions: DataFrame) -> DataFrame:
    """Per hospital: 12 class counts, 4 cross-class totals and distinct patients."""
    return summary_of(audit_rows(transfusions))


def hospital_month_summary(transfusions: DataFrame) -> DataFrame:
    """The hospital summary per hospital and month of issue (null month for unreadable times)."""
    rows = audit_rows(transfusions).withColumn("month", F.trunc(F.to_date(_c("issued")), "month"))
    return _summary(rows, ["hospital", "month"])


def class_audit(transfusions: DataFrame, class_name: str) -> DataFrame:
    """Per hospital: the four counts of one product class."""
    (pc,) = [p for p in PRODUCT_CLASSES if p.name == class_name]
    return audit_rows(transfusions).groupBy("hospital").agg(*class_count_aggs([pc]))


def red_cell_audit(transfusions: DataFrame) -> DataFrame:
    """Per hospital: the four red cell counts."""
    return class_audit(transfusions, "red_cell")


def platelet_audit(transfusions: DataFrame) -> DataFrame:
    """Per hospital: the four platelet counts."""
    return class_audit(transfusions, "platelet")


def plasma_audit(transfusions: DataFrame) -> DataFrame:
    """Per hospital: the four plasma counts."""
    return class_audit(transfusions, "plasma")


def off_indication_rates(summary: DataFrame) -> DataFrame:
    """Off-indication share per class; 0.0 when the class has no transfusion."""
    return summary.select("hospital", *[
        F.coalesce(F.try_divide(_c(f"{pc.name}_off_indication").cast("double"),
                                _c(f"{pc.name}_total").cast("double")), F.lit(0.0)).alias(f"{pc.name}_rate")
        for pc in PRODUCT_CLASSES
    ])


def patient_counts(transfusions: DataFrame) -> DataFrame:
    """Per hospital and patient, the number of rows with a product, largest first.

    The final ordering is a range-partitioned sort, so no single task sorts a
    whole hospital.
    """
    rows = with_hospital(transfusions).where(_c("patient_id").isNotNull())
    return (
        rows.groupBy("hospital", "patient_id")
        .agg(F.count(_c("product")).alias("transfusions"))
        .orderBy(_c("hospital").asc(), _c("transfusions").desc(), _c("patient_id").asc())
    )


def stale_transfusions(transfusions: DataFrame) -> DataFrame:
    """One row per row and product class in which its evidence is stale."""
    rows = audit_rows(transfusions)
    stale_classes = F.filter(
        F.array(*[F.when(_c(f"{pc.name}_stale"), F.lit(pc.name)) for pc in PRODUCT_CLASSES]),
        lambda x: x.isNotNull(),
    )
    return rows.where(F.size(stale_classes) > 0).select(
        "hospital", F.explode(stale_classes).alias("class"), "unit_no", "patient_id", "product",
        "history", "issued", "history_time", "evidence_age",
    )


def indication_check(transfusions: DataFrame) -> DataFrame:
    """One row per transfusion and product class, judged by the newest value of the class's
    lab from the 24 hours before issue, whichever history entry holds it.

    Exact repeats count once. ``verdict`` is ``off_indication``, ``indicated`` or
    ``no_recent_value``.
    """
    rows = with_day_first(with_hospital(transfusion_row_dedup(transfusions)), _c("issued_at"), "issued")
    judged = []
    for pc in PRODUCT_CLASSES:
        reading = labs.newest_reading(_c("history"), pc.lab_label, _c("issued"), rules.STALE_AFTER_HOURS)
        judged.append(F.when(labs.matches_any(_c("product"), pc.product_texts),
                             F.struct(F.lit(pc.name).alias("class"), reading.alias("reading"))))
    found = rows.select("hospital", "unit_no", "issued", F.explode(F.array_compact(F.array(*judged))).alias("judged"))
    value, verdict = _c("lab_value"), F.when(_c("lab_value").isNull(), F.lit("no_recent_value"))
    for pc in PRODUCT_CLASSES:
        verdict = verdict.when((_c("class") == pc.name) & pc.off_indication(value), F.lit("off_indication"))
    return found.select(
        "hospital", "unit_no", "judged.class", "issued",
        _c("judged.reading.time").alias("lab_time"), _c("judged.reading.value").alias("lab_value"),
    ).withColumn("verdict", verdict.otherwise(F.lit("indicated")))


def lab_results(transfusions: DataFrame) -> DataFrame:
    """Every lab result of every patient, with the number of transfusions whose history holds it.

    Any label counts, and unlike in the audit a comma is a decimal mark.
    """
    found = F.explode(labs.timed_readings(_c("history"), rules.ANY_LAB_PATTERN, rules.LAB_NUMBER_PATTERN)).alias("r")
    rows = with_hospital(transfusions).where(_c("patient_id").isNotNull()).select("hospital", "patient_id", "unit_no", found)
    return rows.where("r.time is not null").groupBy(
        "hospital", "patient_id", _c("r.lab").alias("lab"), _c("r.time").alias("taken_at"),
        F.replace("r.number", F.lit(","), F.lit(".")).cast("double").alias("value"),
    ).agg(F.count_distinct("unit_no").alias("transfusions"))


def repeat_transfusion_check(transfusions: DataFrame) -> DataFrame:
    """Each transfusion after a patient's first of its class, and whether the class's lab was read since the one before."""
    rows = with_day_first(with_hospital(transfusion_row_dedup(transfusions)), _c("issued_at"), "issued").where(_c("patient_id").isNotNull())
    patient = ["hospital", "patient_id", "class"]
    classes = F.array_compact(F.array(*[F.when(labs.matches_any(_c("product"), pc.product_texts), F.lit(pc.name)) for pc in PRODUCT_CLASSES]))
    order = Window.partitionBy(*patient).orderBy("issued", "unit_no")
    given = rows.where(_c("issued").isNotNull()).select("hospital", "patient_id", F.explode(classes).alias("class"), "unit_no", "issued")
    repeats = given.select("*", F.lag("unit_no").over(order).alias("previous_unit_no"), F.lag("issued").over(order).alias("previous_issued")) \
        .where(_c("previous_issued").isNotNull())
    by_class = F.array(*[
        F.struct(F.lit(pc.name).alias("class"), F.array_distinct(
            F.transform(labs.timed_readings(_c("history"), pc.lab_label, "[0-9]"), lambda r: r["time"])).alias("times"))
        for pc in PRODUCT_CLASSES])
    readings = rows.select("hospital", "patient_id", F.explode(by_class).alias("c")).select(
        "hospital", "patient_id", "c.class", F.explode("c.times").alias("read_at")).distinct()
    newest = latest_entry(repeats, readings, patient, "issued", ["read_at"])
    return newest.select(
        *patient, "unit_no", "issued", "previous_unit_no", "previous_issued",
        F.coalesce(_c("entry.read_at") > _c("previous_issued"), F.lit(False)).alias("rechecked"))


def issued_at_parse_report(transfusions: DataFrame) -> DataFrame:
    """Per hospital: rows, missing and unreadable issue times, histories without a time."""
    return parse_report_of(audit_rows(transfusions))


def parse_report_of(rows: DataFrame) -> DataFrame:
    """The issue-time report from rows already passed through ``audit_rows``."""
    return rows.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(_c("issued_at").isNull()).alias("null_issued"),
        F.count_if(_c("issued_at").isNotNull() & _c("issued").isNull()).alias("bad_issued"),
        F.count_if(_c("history").isNotNull() & _c("history_time").isNull()).alias("no_history_time"),
    )


def unreadable_issue_times(transfusions: DataFrame) -> DataFrame:
    """The rows whose issue time is present but cannot be read, for quarantine."""
    rows = audit_rows(transfusions)
    return rows.where(_c("issued_at").isNotNull() & _c("issued").isNull()).select(
        "hospital", *[c for c in with_hospital(transfusions).columns if c != "hospital"]
    )


def product_class_map(transfusions: DataFrame) -> DataFrame:
    """Per distinct product text: which classes it falls in, its rows and hospitals."""
    rows = with_hospital(transfusions)
    counts = rows.groupBy("product").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(_c("hospital")).alias("hospitals"),
    )
    return counts.select(
        "product",
        *[labs.matches_any(_c("product"), pc.product_texts).alias(pc.name) for pc in PRODUCT_CLASSES],
        "row_count", "hospitals",
    )


def transfusion_row_dedup(transfusions: DataFrame) -> DataFrame:
    """Rows exported twice collapse to one; a map-side partial step removes most copies before the shuffle."""
    return transfusions.distinct()


def labelled_summary(summary: DataFrame, labels: dict[str, str]) -> DataFrame:
    """The counts of a hospital summary as rows, each under the header that its workbook shows."""
    counts = [c for c in summary.columns if c != "hospital"]
    cells = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(labels[c]).alias("label"), F.col(c).cast("bigint").alias("value"))
        for i, c in enumerate(counts, 1)
    ])
    return summary.select("hospital", F.explode(cells).alias("cell")).select("hospital", "cell.*")
