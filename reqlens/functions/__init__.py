"""Column expressions shared by the operators.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation and never evaluate Python per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqlens.functions.records import (
    is_object,
    json_variant,
    record_columns,
    record_json,
    record_message_value,
    utf8_json_variant,
)
from reqlens.functions.rounding import mean_binary2, rate_binary2, ratio_half_up, round2_binary
from reqlens.functions.text import python_float_text
from reqlens.functions.timestamps import (
    batch_name,
    hour_start,
    iso_text,
    parse_iso_utc,
    utc_date,
    utc_hour,
)

# A request fails when its status is 400 or above; 4xx and 5xx both count.
ERROR_STATUS_MIN = 400


def is_error(status="status_code", min_status: int = ERROR_STATUS_MIN) -> Column:
    """True for an error status, false otherwise; a null status is not an error."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(status >= F.lit(min_status), F.lit(False))


def error_flag(status="status_code", min_status: int = ERROR_STATUS_MIN) -> Column:
    """1 for an error status, else 0, as an int."""
    return F.when(is_error(status, min_status), F.lit(1)).otherwise(F.lit(0)).cast("int")


__all__ = [
    "ERROR_STATUS_MIN",
    "batch_name",
    "error_flag",
    "hour_start",
    "is_error",
    "iso_text",
    "is_object",
    "json_variant",
    "mean_binary2",
    "parse_iso_utc",
    "python_float_text",
    "rate_binary2",
    "ratio_half_up",
    "record_columns",
    "record_json",
    "record_message_value",
    "round2_binary",
    "utc_date",
    "utc_hour",
    "utf8_json_variant",
]
