"""Column expressions shared by the operators."""

from cartwise.functions.text import (
    clean_items,
    split_items,
    strip_controls,
    utc_day,
)
from cartwise.functions.ordering import score_order, rounded_score

__all__ = [
    "clean_items",
    "split_items",
    "strip_controls",
    "utc_day",
    "score_order",
    "rounded_score",
]
