"""Column expressions (``Column -> Column``) used by the operators."""

from tenderlog.functions.text import (
    clean_sector,
    code_prefix,
    missing,
    nan_to_null,
    normalize_region,
    presence_flag,
    recode_contract_type,
    remove_literal,
    replace_literals,
)
from tenderlog.functions.time import (
    duration_months,
    duration_units,
    parse_event_time,
    round_half_even,
    time_has_clock,
    time_is_readable,
    whole_days,
    whole_months,
)

__all__ = [
    "clean_sector",
    "code_prefix",
    "duration_months",
    "duration_units",
    "missing",
    "nan_to_null",
    "normalize_region",
    "parse_event_time",
    "presence_flag",
    "recode_contract_type",
    "remove_literal",
    "replace_literals",
    "round_half_even",
    "time_has_clock",
    "time_is_readable",
    "whole_days",
    "whole_months",
]
