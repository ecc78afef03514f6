"""Column expressions shared by the operators.

Everything here builds built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python per row.
"""

from costsplit.functions.dates import (
    as_date,
    day_after,
    month_start,
    utc_date,
    utc_midnight,
)
from costsplit.functions.money import (
    money_share,
    round_percent,
)
from costsplit.functions.weights import (
    DEFAULT_WEIGHTS,
    validate_weights,
)

__all__ = [
    "DEFAULT_WEIGHTS",
    "as_date",
    "day_after",
    "money_share",
    "month_start",
    "round_percent",
    "utc_date",
    "utc_midnight",
    "validate_weights",
]
