"""Column expressions shared by the operators."""

from carbonledger.functions.numeric import (
    as_decimal,
    exact_sum,
    micro_sum,
    micros,
    micros_to_double,
    round_decimal,
    round_half_away,
    round_micros,
    to_double,
)
from carbonledger.functions.text import clean_region, default_label, in_values

__all__ = [
    "as_decimal",
    "exact_sum",
    "micro_sum",
    "micros",
    "micros_to_double",
    "round_micros",
    "round_decimal",
    "round_half_away",
    "to_double",
    "clean_region",
    "default_label",
    "in_values",
]
