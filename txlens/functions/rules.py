"""Validity rule of a transaction, as named Column predicates.

A row is valid when its status is exactly one of the allowed outcomes and its
amount is a finite number above zero. The predicates never return NULL, so
``valid`` and ``~valid`` always split a table into two parts that add up to it
(a NULL status or amount makes a row rejected, not lost).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlens.contract import AMOUNT, CURATED, FAILED_STATUS, REJECTED, STATUS, VALID_STATUSES

_INF = float("inf")


def status_is_allowed(status: str = STATUS) -> Column:
    """Status is exactly one of the allowed outcomes; NULL gives false."""
    return F.coalesce(F.col(status).isin(*VALID_STATUSES), F.lit(False))


def amount_is_usable(amount: str = AMOUNT) -> Column:
    """Amount is non-NULL, finite and above zero.

    NaN compares greater than every number in Spark, so it is excluded
    explicitly rather than through ``> 0``.
    """
    a = F.col(amount)
    return F.coalesce(
        a.isNotNull() & ~F.isnan(a) & (a > F.lit(0)) & (a < F.lit(_INF)),
        F.lit(False),
    )


def is_valid(status: str = STATUS, amount: str = AMOUNT) -> Column:
    """The validity rule: allowed status and usable amount. Never NULL."""
    return status_is_allowed(status) & amount_is_usable(amount)


def valid_filter(status: str = STATUS, amount: str = AMOUNT) -> Column:
    """The validity rule written for ``where``: a plain conjunction.

    A filter treats NULL as false, so no ``coalesce`` is needed, and leaving
    it out lets Catalyst push ``IN``, ``IS NOT NULL``, ``>`` and ``<`` into the
    file scan (row-group statistics skip data that cannot match). Use
    :func:`is_valid` wherever the value itself is kept or negated.
    """
    a = F.col(amount)
    return F.col(status).isin(*VALID_STATUSES) & a.isNotNull() & ~F.isnan(a) & (a > F.lit(0)) & (a < F.lit(_INF))


def is_failed(status: str = STATUS) -> Column:
    """Status is 'Failed' (exact match); NULL gives false."""
    return F.coalesce(F.col(status) == F.lit(FAILED_STATUS), F.lit(False))


def outcome(status: str = STATUS, amount: str = AMOUNT) -> Column:
    """'curated' for valid rows, 'rejected' for every other row."""
    return F.when(is_valid(status, amount), F.lit(CURATED)).otherwise(F.lit(REJECTED))


def rejection_flags(status: str = STATUS, amount: str = AMOUNT) -> dict[str, Column]:
    """One boolean Column per rule a row can break, keyed by reason name.

    A row breaks at least one rule exactly when :func:`is_valid` is false; a
    row can break a status rule and an amount rule at once.
    """
    s = F.col(status)
    a = F.col(amount)
    finite = ~F.isnan(a) & (a < F.lit(_INF)) & (a > F.lit(-_INF))
    return {
        "status_null": s.isNull(),
        "status_not_allowed": s.isNotNull() & ~s.isin(*VALID_STATUSES),
        "amount_null": a.isNull(),
        "amount_not_finite": a.isNotNull() & ~finite,
        "amount_not_positive": F.coalesce(finite & (a <= F.lit(0)), F.lit(False)),
    }
