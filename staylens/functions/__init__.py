"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation; no Python runs per row.
"""

from staylens.functions.dates import month_key, month_no, real_date, year_of
from staylens.functions.ids import digit_id, is_digit_id
from staylens.functions.money import money_to_decimal
from staylens.functions.words import (
    STOP_WORDS,
    TOKENIZER_STOP_WORDS,
    case_kept_pieces,
    normalized_pieces,
    normalized_words,
    raw_tokens,
    token_run_count,
    tokenize_case_kept,
)

__all__ = [
    "STOP_WORDS",
    "TOKENIZER_STOP_WORDS",
    "case_kept_pieces",
    "digit_id",
    "is_digit_id",
    "money_to_decimal",
    "month_key",
    "month_no",
    "normalized_pieces",
    "normalized_words",
    "raw_tokens",
    "real_date",
    "token_run_count",
    "tokenize_case_kept",
    "year_of",
]
