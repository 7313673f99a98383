"""Column expressions used across planning, publishing and auditing.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from slicewright.functions.flags import (
    FAILED,
    SUCCESS,
    database_name,
    is_success_status,
    ledger_message,
    load_mode,
    mixed_status,
    normalized_status,
    target_name,
)
from slicewright.functions.text import (
    WHITESPACE,
    batch_date,
    file_stem,
    instant_to_ntz,
    ntz_micros,
    ntz_to_instant,
    strip_whitespace,
    trim_spaces,
    utc_date,
)

__all__ = [
    "FAILED", "SUCCESS", "WHITESPACE", "batch_date", "database_name", "file_stem", "instant_to_ntz",
    "is_success_status", "ledger_message", "load_mode", "mixed_status",
    "normalized_status", "ntz_micros", "ntz_to_instant", "strip_whitespace", "target_name", "trim_spaces", "utc_date",
]
