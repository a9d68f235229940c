"""Column expressions shared by the plans: parsing, list splitting, text tags."""

from venuelens.functions.columns import (
    char_length,
    date_prefix,
    hour_start,
    split_list,
    strict_timestamp,
    weekday_name,
    weekday_number,
)
from venuelens.functions.text import VIBES, lower_words, tag_vibes, vibe_labels

__all__ = [
    "VIBES",
    "char_length",
    "date_prefix",
    "hour_start",
    "lower_words",
    "split_list",
    "strict_timestamp",
    "tag_vibes",
    "vibe_labels",
    "weekday_name",
    "weekday_number",
]
