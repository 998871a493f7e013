"""Invariants on random small tables, odd values included."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.fixtures import transactions
from txlens.operators import measures, quality, timeline

amounts = st.one_of(
    st.none(),
    st.sampled_from([0.0, -1.5, math.nan, math.inf, -math.inf, 1e9]),
    st.floats(min_value=0.01, max_value=500, allow_nan=False).map(lambda v: round(v, 2)),
)
statuses = st.sampled_from([None, "Success", "Failed", "Pending", "failed", " Failed", "", "Refunded"])
regions = st.sampled_from([None, "North", "north", "North ", "South"])
times = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=3 * 24 * 60).map(lambda m: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=m)),
)
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.integers(1, 4)),
        st.sampled_from([None, "Books", "Toys"]), times, amounts, regions,
        st.sampled_from([None, "A", "Ñandú"]), statuses,
    ),
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _valid_py(r):
    amount, status = r[4], r[7]
    return status in ("Success", "Failed", "Pending") and amount is not None and math.isfinite(amount) and amount > 0


@SETTINGS
@given(rows)
def test_split_and_reasons_add_up(spark, data):
    df = transactions(spark, data)
    acc = quality.row_accounting(df).collect()[0]
    expected_valid = sum(_valid_py(r) for r in data)
    assert (acc["ingested"], acc["valid"], acc["rejected"]) == (len(data), expected_valid, len(data) - expected_valid)
    reasons = {r["reason"]: r["rows"] for r in quality.rejection_reasons(df).collect()}
    assert len(reasons) == 5
    # A row has a reason exactly when it is rejected.
    flagged = quality.mark_outcome(df).where("outcome = 'rejected'").count()
    assert flagged == acc["rejected"] and (acc["rejected"] == 0) == (sum(reasons.values()) == 0)


@SETTINGS
@given(rows)
def test_measures_agree_with_each_other(spark, data):
    valid = quality.valid_rows(transactions(spark, data))
    total = measures.grand_total(valid).collect()[0]["total_amount"]
    by_region = [r["total_sales"] for r in measures.sales_by(valid, "region").collect()]
    if total is None:
        assert by_region == []
    else:
        assert math.isclose(sum(by_region), total, rel_tol=1e-9, abs_tol=1e-9)
    shares = [r["share"] for r in measures.status_share(valid).collect()]
    assert shares == [] or math.isclose(sum(shares), 1.0, rel_tol=1e-9)
    for region, group in _group(measures.status_share_by(valid, "region").collect()).items():
        assert math.isclose(sum(r["share"] for r in group), 1.0, rel_tol=1e-9), region
    rates = measures.failure_rate_by(valid, "region").collect()
    assert sum(r["total_transactions"] for r in rates) == sum(_valid_py(r) for r in data)


@SETTINGS
@given(rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    df = transactions(spark, data)
    for operator in (
        lambda d: measures.failure_rate_by(quality.valid_rows(d), "region"),
        lambda d: measures.top_products(quality.valid_rows(d), 3),
        lambda d: timeline.failure_timeline(quality.valid_rows(d), 60),
    ):
        one = sorted(map(_key, operator(df.coalesce(1)).collect()))
        many = sorted(map(_key, operator(df.repartition(7)).collect()))
        assert one == many


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r["region"], []).append(r)
    return out


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)
