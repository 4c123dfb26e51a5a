"""Column expressions shared by the operators."""

from tillroll.functions.numeric import pct_change, round_half_even, safe_ratio
from tillroll.functions.calendar import (
    month_name, month_start, months_between_starts, quarter_start, week_start,
)
from tillroll.functions.text import (
    VARIANT_STOP_WORDS, product_label, stock_code_prefix, strip_blanks, word_tokens,
)

__all__ = [
    "pct_change", "round_half_even", "safe_ratio", "month_name", "month_start",
    "months_between_starts", "quarter_start", "week_start", "VARIANT_STOP_WORDS",
    "product_label", "stock_code_prefix", "strip_blanks", "word_tokens",
]
