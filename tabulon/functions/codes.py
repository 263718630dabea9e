"""Invoice line predicates and categories as Spark column expressions.

Codes and tags are compared as exact, case-sensitive text: ``'04'``, ``'4'``
and ``' 04'`` are different codes, and ``'p'`` is not the component tag ``'P'``.
Literals stay strings so Spark never coerces a code to a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions import rules


def _text(values) -> list[Column]:
    return [F.lit(v).cast("string") for v in values]


def is_bundle(code: Column, price_tag: Column) -> Column:
    """True for bundle lines; false (never null) for everything else."""
    tiered = (code == F.lit(rules.TIERED_BUNDLE_CODE)) & (
        price_tag >= F.lit(rules.TIERED_BUNDLE_MIN_PRICE_TAG)
    )
    return F.coalesce(code.isin(*_text(rules.BUNDLE_CODES)) | tiered, F.lit(False))


def category(code: Column, price_tag: Column) -> Column:
    """One of the five categories; unlisted and null codes are ``Other``."""
    service = code == F.lit(rules.SERVICE_CODE)
    lo, hi = rules.SERVICE_PROFESSIONAL_PRICE_TAG_RANGE
    return (
        F.when(code.isin(*_text(rules.SUPPLEMENT_CODES)), "SUPPLEMENT")
        .when(code.isin(*_text(rules.CONSUMABLES_CODES)), "CONSUMABLES")
        .when(code.isin(*_text(rules.HOMEBUILD_CODES)), "HOMEBUILD")
        .when(code.isin(*_text(rules.PROFESSIONAL_CODES)), "PROFESSIONAL")
        .when(service & price_tag.isin(*rules.SERVICE_HOMEBUILD_PRICE_TAGS), "HOMEBUILD")
        .when(service & price_tag.between(lo, hi), "PROFESSIONAL")
        .otherwise(rules.OTHER_CATEGORY)
    )


def is_component(payment_tag: Column) -> Column:
    """Exactly ``'P'``; null tags are not components."""
    return F.coalesce(payment_tag == F.lit(rules.COMPONENT_TAG), F.lit(False))


def is_excluded_tag(payment_tag: Column) -> Column:
    """Exactly ``'M'``, ``'S'`` or ``'X'``; a null tag is not excluded."""
    return F.coalesce(payment_tag.isin(*_text(rules.EXCLUDED_PAYMENT_TAGS)), F.lit(False))


def is_eligible(bundle: Column, payment_tag: Column) -> Column:
    """Lines that feed the revenue pivot: not a bundle and not an excluded tag."""
    return ~bundle & ~is_excluded_tag(payment_tag)


def is_seller_fee(code: Column, price_tag: Column) -> Column:
    """A seller-fee line: code 04 with price tag 1."""
    return F.coalesce(
        (code == F.lit(rules.SELLER_FEE_CODE)) & (price_tag == F.lit(rules.SELLER_FEE_PRICE_TAG)),
        F.lit(False),
    )


def is_depot_fee(code: Column) -> Column:
    """A depot-fee line: code 45."""
    return F.coalesce(code == F.lit(rules.DEPOT_FEE_CODE), F.lit(False))


def yes_no(flag: Column) -> Column:
    """``YES`` for true, ``NO`` otherwise."""
    return F.when(flag, F.lit("YES")).otherwise(F.lit("NO"))


def recode_store_name(name: Column) -> Column:
    """Replace whole store names listed in the recode table; others pass unchanged."""
    out = name
    for old, new in rules.STORE_NAME_RECODES.items():
        out = F.when(name == F.lit(old), F.lit(new)).otherwise(out)
    return out
