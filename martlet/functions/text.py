"""Normalised text keys for matching dirty values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(c: Column) -> Column:
    """Remove white space around a value (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def email_key(c: Column) -> Column:
    """Email compared without case and surrounding white space."""
    return F.lower(strip_space(c))


def phone_key(c: Column) -> Column:
    """The last ten digits of a phone number's digits; null when it has none."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    k = F.when(F.length(digits) > 10, F.substring(digits, -10, 10)).otherwise(digits)
    return F.when(k != "", k)


def name_key(c: Column) -> Column:
    """A name compared without case and surrounding white space."""
    return F.lower(strip_space(c))


def status_key(c: Column) -> Column:
    """A payment status compared trimmed and without case."""
    return F.lower(strip_space(c))


# The four payment methods the shop accepts, as they are reported.
PAYMENT_METHODS = ["Visa", "Mastercard", "Stripe", "PayPal"]


def clean_payment_method(c: Column) -> Column:
    """Map a sent payment method to Visa, Mastercard, Stripe, PayPal, Other or Unknown (null)."""
    k = F.lower(F.regexp_replace(c, r"\s", ""))
    expr = F.when(c.isNull(), F.lit("Unknown"))
    for m in PAYMENT_METHODS:
        expr = expr.when(k == m.lower(), F.lit(m))
    return expr.otherwise(F.lit("Other"))
