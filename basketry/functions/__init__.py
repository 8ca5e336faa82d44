"""Column expressions and small DataFrame helpers shared by the operators."""

from basketry.functions.columns import (
    materialize,
    elapsed_days,
    line_amount,
    round_half_even,
    safe_ratio,
    stable_hash,
)
from basketry.functions.ordering import average_rank, ordered_index

__all__ = [
    "average_rank",
    "elapsed_days",
    "line_amount",
    "materialize",
    "ordered_index",
    "round_half_even",
    "safe_ratio",
    "stable_hash",
]
