"""Phone number formats: raw ("55 1234 5678"), normalized ("+525512345678"), URN ("tel:+52...")."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlytics.functions.text import null_if_empty
from flowlytics.programme import COUNTRY_PREFIX

PHONE_SCHEME = "tel:"


def typed_number(raw_phone: Column | str) -> Column:
    """Remove spaces from a raw phone number. Blanks become null so that they never match."""
    return null_if_empty(F.replace(raw_phone, F.lit(" ")))


def normalize_phone(raw_phone: Column | str, prefix: str = COUNTRY_PREFIX) -> Column:
    """Normalize a raw phone number to the format used in contact records; null if blank."""
    return F.concat(F.lit(prefix), typed_number(raw_phone))


def phone_urn(phone: Column | str) -> Column:
    """Return the URN for a normalized phone number, or null if it is empty."""
    return F.concat(F.lit(PHONE_SCHEME), null_if_empty(phone))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove a scheme or country prefix, returning null if the text doesn't start with it."""
    return F.when(text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1)))
