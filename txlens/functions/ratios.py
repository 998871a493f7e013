"""Exact ratio rounding.

``round(f / n, 4)`` rounds the double nearest to f / n, which for some pairs
lies just below a half and rounds down. Rounding half-up on the exact
fraction is done in integer arithmetic instead: floor((2*s*f + n) / (2*n)) / s
with s = 10^places. The products are taken as DECIMAL(38,0) so they cannot
overflow whatever the counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: str, denominator: str, places: int = 4) -> Column:
    """numerator / denominator rounded half-up to ``places`` decimals, as double.

    NULL when the denominator is 0 or NULL. Both arguments are column names
    holding non-negative integers.
    """
    scale = 10**places
    num = f"CAST(`{numerator}` AS DECIMAL(38,0))"
    den = f"CAST(`{denominator}` AS DECIMAL(38,0))"
    quotient = F.expr(f"({num} * {2 * scale} + {den}) div ({den} * 2)")
    return F.when(F.col(denominator) > 0, quotient.cast("double") / F.lit(float(scale)))
