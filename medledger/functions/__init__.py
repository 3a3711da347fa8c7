"""Column expressions shared by every job (all built-in Spark functions)."""

from medledger.functions.dates import (age_in_years, d8_blank, legacy_datetime_text, month_start,
                                       parse_d8, start_timestamp)
from medledger.functions.numbers import parse_number, percent_hundredths, percent_text
from medledger.functions.text import flag, norm_code, norm_id, zero_guid

__all__ = [
    "age_in_years", "d8_blank", "flag", "legacy_datetime_text", "month_start", "norm_code", "norm_id",
    "parse_d8", "parse_number", "percent_hundredths", "percent_text", "start_timestamp", "zero_guid",
]
