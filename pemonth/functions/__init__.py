"""Column expressions shared by the operators; all are JVM-side built-ins."""

from pemonth.functions.columns import (
    eps_from_doubles,
    eps_from_decimals,
    is_blank,
    is_iso_date,
    is_plain_decimal,
    local_wall_clock,
    month_start,
    nan_to_null,
    null_safe_differs,
    parse_iso_date,
    parse_plain_decimal,
    round_half_even,
    utc_month,
    utc_instant,
)
