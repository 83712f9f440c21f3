"""Column expressions shared by the operators; all are built-in Spark functions."""

from voltide.functions.columns import (
    bucket_start_minute,
    epoch_to_ms,
    file_date,
    header_has_field,
    minute_of_day,
    nan_to_null,
    project_once,
    ny_wall_clock,
    strip_all,
    at_minute,
    hms,
    time_of_day,
    utc_now,
    weekday_flag,
)
