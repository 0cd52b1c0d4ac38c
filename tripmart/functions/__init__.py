"""Column functions: each takes and returns a ``Column`` and runs on the JVM."""

from tripmart.functions.keys import surrogate_key, key_text, trip_key
from tripmart.functions.money import to_money, exact_mean, nan_to_null, round_half_away_to_long
from tripmart.functions.payment import PAYMENT_DESCRIPTIONS, payment_description, register_sql_functions
from tripmart.functions.timefuncs import (
    month_start, month_start_ts, pickup_date, duration_minutes, weekday_iso, file_month,
)

__all__ = [
    "surrogate_key", "key_text", "trip_key", "to_money", "exact_mean", "nan_to_null",
    "round_half_away_to_long", "PAYMENT_DESCRIPTIONS", "payment_description",
    "register_sql_functions", "month_start", "month_start_ts", "pickup_date",
    "duration_minutes", "weekday_iso", "file_month",
]
