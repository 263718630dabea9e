"""Business rules kept as data: code lists, thresholds, patterns and limits.

The values are fixed by the reporting rules of the invoice dashboard and the
transfusion audit; changing one changes the published numbers.
"""

from __future__ import annotations

# --- invoice lines -----------------------------------------------------------

# Product codes that are always sold as a bundle.
BUNDLE_CODES = ("115", "129", "147", "161")
# Code 44 is a bundle from this price tier upwards.
TIERED_BUNDLE_CODE = "44"
TIERED_BUNDLE_MIN_PRICE_TAG = 25

# Category of each listed product code; every other code is "Other".
SUPPLEMENT_CODES = (
    "102", "108", "109", "110", "111", "112", "114", "115", "116", "117",
    "120", "121", "123", "124", "125", "129", "132", "133", "134", "136",
    "141", "149", "150", "157", "166", "175", "179", "182",
)
CONSUMABLES_CODES = ("113", "122", "128", "145", "163")
HOMEBUILD_CODES = ("103", "118", "135")
PROFESSIONAL_CODES = ("106", "107", "131", "154", "181")
# Code 04 is split by price tag: 70 and 100 are home build, 10 to 60 professional.
SERVICE_CODE = "04"
SERVICE_HOMEBUILD_PRICE_TAGS = (70, 100)
SERVICE_PROFESSIONAL_PRICE_TAG_RANGE = (10, 60)

CATEGORIES = ("CONSUMABLES", "HOMEBUILD", "Other", "PROFESSIONAL", "SUPPLEMENT")
OTHER_CATEGORY = "Other"

# A line with code 04 and price tag 1 is a seller fee; code 45 is a depot fee.
SELLER_FEE_CODE = "04"
SELLER_FEE_PRICE_TAG = 1
DEPOT_FEE_CODE = "45"

# Payment tags: P marks a bundle component; M, S and X never reach the revenue pivot.
COMPONENT_TAG = "P"
EXCLUDED_PAYMENT_TAGS = ("M", "S", "X")
KNOWN_PAYMENT_TAGS = ("N", "P", "M", "S", "X")

# Store name recodes applied to whole values.
STORE_NAME_RECODES = {"Aadvark": "ADVRK"}

# Operation tag of the invoice pipeline.
OPERATION = "DHL"

# --- transfusions ------------------------------------------------------------

# Product class: literal text the product name must contain (case-sensitive),
# the lab that justifies it, and the off-indication test on that lab's value.
RED_CELL_PRODUCT_TEXTS = ("ritrosit",)
PLATELET_PRODUCT_TEXTS = ("rombosit", "PLT")
PLASMA_PRODUCT_TEXTS = ("lazma",)
RED_CELL_LAB, PLATELET_LAB, PLASMA_LAB = "HGB", "PLT", "INR"
RED_CELL_OFF_INDICATION_ABOVE = 10.0   # HGB greater than 10
PLATELET_OFF_INDICATION_ABOVE = 100.0  # PLT greater than 100 (thousands)
PLASMA_OFF_INDICATION_BELOW = 1.5      # INR less than 1.5

# Labs read from the free-text history, with their output column names.
LAB_LABELS = {"hgb": "HGB", "plt": "PLT", "aptt": "aPTT", "pt": "PT", "inr": "INR"}
# A lab reading: the label, " = ", digits, optionally a dot and digits.
LAB_VALUE_PATTERN = "{label} = ([0-9]+(?:[.][0-9]+)?)"
# The first date and time in a history: digits, dot, digits, any character,
# digits, space, digits, colon, digits.
HISTORY_TIME_PATTERN = r"[0-9]+\.[0-9]+.[0-9]+ [0-9]+:[0-9]+"
# The time that heads an entry of a history, with literal dots.
ENTRY_TIME_PATTERN = r"[0-9]+[.][0-9]+[.][0-9]+ [0-9]+:[0-9]+"
# Any lab in a history: letters and digits from a letter on, and a number with a dot or comma.
ANY_LAB_PATTERN = r"\p{L}[\p{L}\p{Nd}]*"
LAB_NUMBER_PATTERN = "[0-9]+(?:[.,][0-9]+)?"
# Evidence older than this many hours is stale.
STALE_AFTER_HOURS = 24

WORKBOOK_SUFFIX = ".xlsx"
LEGACY_WORKBOOK_SUFFIX = ".xls"

# --- extracts ----------------------------------------------------------------

# Rows per spreadsheet sheet, header included; a page holds one row less.
SHEET_ROW_LIMIT = 1_048_576
PAGE_ROWS = SHEET_ROW_LIMIT - 1
SINGLE_PAGE_NAME = "page"
# The price query's cut-off date, written day-first.
PRICE_QUERY_AFTER = "12.12.2012"
# Rows fetched per database round trip.
FETCH_SIZE = 100_000

# Field values a CSV reader treats as missing (the common spreadsheet/pandas set).
CSV_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan",
    "-NaN", "-nan", "None", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# --- display labels for spreadsheet deliveries ------------------------------------

# Column headers of the customer dashboard sheet, by output column.
DASHBOARD_LABELS = {
    "customerno": "CUSTOMERNO", "session_no": "SESSION_NO", "state": "STATE", "gender": "GENDER",
    "age": "AGE", "store_code": "STORE CODE", "store_name": "STORE NAME", "operation": "OPERATION",
    "name_surname": "NAME SURNAME", "seller_name": "SELLER NAME", "enter_date": "ENTER DATE",
    "leave_date": "LEAVE DATE", "seller_fee_includes": "SELLER FEE INCLUDES",
    "depot_fee_includes": "DEPOT FEE INCLUDES", "consumables": "CONSUMABLES", "homebuild": "HOMEBUILD",
    "other": "Other", "professional": "PROFESSIONAL", "supplement": "SUPPLEMENT",
}

# Column headers of the transfusion audit summary sheet, by output column.
SUMMARY_LABELS = {
    "red_cell_off_indication": "HGB > 10", "red_cell_no_evidence": "Kanıtsız ES Sayı",
    "red_cell_stale": "Son 24s Kanıtsız ES", "red_cell_total": "Toplam ES Sayısı",
    "platelet_off_indication": "PLT > 100.000", "platelet_no_evidence": "Kanıtsız PLT Sayı",
    "platelet_stale": "Son 24s Kanıtsız PLT", "platelet_total": "Toplam PLT Trans.",
    "plasma_off_indication": "INR < 1,5", "plasma_no_evidence": "Kanıtsız TDP Sayı",
    "plasma_stale": "Son 24s Kanıtsız TDP", "plasma_total": "Top TDP Trans.",
    "all_off_indication": "Toplam End. Dışı", "all_no_evidence": "Toplam Kanıtsız",
    "all_stale": " Toplam Son 24s Kanıtsız", "all_total": "Toplam Transfüzyon",
    "patients": "Toplam Hasta Sayısı",
}
