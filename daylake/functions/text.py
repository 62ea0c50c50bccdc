"""Strict parsers for string columns. Malformed input yields null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, trim, upper, when

TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"\A[0-9]{1,16}(\.[0-9]{1,2})?\z"
SIGNED_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
PHONE_NUMBER_PATTERN = r"\A\+?([0-9]{10,15})\z"


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a code, since sources may send it padded or in mixed case."""
    return upper(trim(text))


def to_timestamp(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as yyyy-MM-dd HH:mm:ss."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_amount(text: Column, signed: bool = False) -> Column:
    """Parse an amount with up to two decimal places. Rejects thousands separators, exponents and NaN."""
    return when(
        text.rlike(SIGNED_AMOUNT_PATTERN if signed else AMOUNT_PATTERN),
        text.try_cast("decimal(18,2)"),
    )


def to_phone_number(text: Column) -> Column:
    """Parse a phone number of 10 to 15 digits, stripping the optional leading plus sign."""
    return when(
        text.rlike(PHONE_NUMBER_PATTERN), regexp_extract(text, PHONE_NUMBER_PATTERN, 1)
    )
