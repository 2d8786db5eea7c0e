"""Column expressions shared by the operators."""

from rollcall.functions.text import (
    fold, clean_id, datetime_text, days_label, is_casual, seconds_of_day, epoch_seconds_exact,
    day_of, idle_exceeded,
)
from rollcall.functions.totp import totp_token, token_step, decode_secret
from rollcall.functions.links import scan_url, token_from_url

__all__ = [
    "fold", "clean_id", "datetime_text", "days_label", "is_casual", "seconds_of_day",
    "epoch_seconds_exact", "day_of", "idle_exceeded", "totp_token", "token_step", "decode_secret", "scan_url",
    "token_from_url",
]
