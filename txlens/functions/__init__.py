"""Column-level building blocks: validity rules and exact ratio rounding."""

from txlens.functions.ratios import half_up_ratio
from txlens.functions.rules import (
    amount_is_usable,
    is_failed,
    is_valid,
    outcome,
    rejection_flags,
    status_is_allowed,
    valid_filter,
)

__all__ = [
    "amount_is_usable",
    "half_up_ratio",
    "is_failed",
    "is_valid",
    "outcome",
    "rejection_flags",
    "status_is_allowed",
    "valid_filter",
]
