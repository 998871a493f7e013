"""Failure probabilities: better than a constant, right on average, and the same for equal payments."""

from collections import defaultdict

import pytest

from tests.fixtures import transactions, ts
from txlens.operators import risk
from txlens.plans import catalog


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_later_payments_are_scored_well(spark, data_root, scale):
    scored = catalog.payment_failure_risk_job(spark, f"{data_root}/{scale}").cache()
    valid = catalog.valid_purchases(spark, f"{data_root}/{scale}")
    newest = valid.selectExpr("max(transaction_datetime) - interval 30 days").first()[0]
    earlier, later = (valid.where(f"transaction_datetime {side} timestamp'{newest}'") for side in ("<=", ">"))
    assert scored.count() == later.count()
    share = earlier.where("transaction_status = 'Failed'").count() / earlier.count()
    own, constant = risk.log_losses(scored, share)
    assert own < constant
    regions = defaultdict(list)
    for row in scored.collect():
        assert 0 < row.failure_probability < 1
        regions[row.region].append((row.failure_probability, row.transaction_status == "Failed"))
    for rows in regions.values():
        if len(rows) >= 1000:
            assert sum(p for p, _ in rows) / len(rows) == pytest.approx(sum(f for _, f in rows) / len(rows), abs=0.05)


def test_one_outcome_unknown_values_and_no_payments(spark, scratch):
    rows = transactions(spark, [(1, 1, "c", ts("2025-01-01"), 1.0, "r", None, "Failed")] * 5)
    new = transactions(spark, [(1, 1, None, ts("2025-01-01"), 1.0, "new", "x", "Success")] * 2)
    assert not risk.train(rows.limit(0), f"{scratch}/none")
    assert risk.train(rows, f"{scratch}/model")
    first, second = risk.score(new, f"{scratch}/model").collect()
    assert first == second and 0.9 < first.failure_probability < 1
