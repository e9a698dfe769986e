"""Column expressions shared by batch and streaming jobs."""

from jobpulse.functions.json_fields import utf8_text, with_json_fields
from jobpulse.functions.salary import (
    average_salary,
    fill_salary,
    raw_average_salary,
    salary_tier,
)
from jobpulse.functions.time import (
    epoch_ms_to_iso,
    iso_to_epoch_ms,
    ms_hour_start,
    ms_utc_date,
    ms_utc_hour,
    ms_utc_weekday,
    ms_week_start,
)
from jobpulse.functions.text import MISSING_TOKENS, decimal_text_to_double, normalize_missing_text

__all__ = [
    "with_json_fields",
    "utf8_text",
    "average_salary",
    "fill_salary",
    "raw_average_salary",
    "epoch_ms_to_iso",
    "ms_hour_start",
    "ms_utc_date",
    "ms_utc_hour",
    "ms_utc_weekday",
    "ms_week_start",
    "MISSING_TOKENS",
    "decimal_text_to_double",
    "normalize_missing_text",
]
