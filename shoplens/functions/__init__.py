"""Column expressions used across the analyses."""

from shoplens.functions.text import (
    KEYPAD_LETTERS, KEYPAD_DIGITS, category_of, city_of, first_bracket, first_name,
    initials, item_of, keypad_number, norm_name, phone_digits, replace_first,
    split_exact, surname, trim_space, word_alternation,
)
from shoplens.functions.dates import (
    age_on, age_band, epoch_seconds, hour_start, ntz_literal, in_month_day_window,
    month_start, month_day,
)

__all__ = [
    "KEYPAD_LETTERS", "KEYPAD_DIGITS", "category_of", "city_of", "first_bracket",
    "first_name", "initials", "item_of", "keypad_number", "norm_name",
    "phone_digits", "replace_first", "split_exact", "surname", "trim_space",
    "word_alternation", "age_on", "age_band", "epoch_seconds", "ntz_literal",
    "hour_start", "in_month_day_window", "month_start", "month_day",
]
