"""Physical-plan properties that matter at scale."""

import contextlib
import io

import pytest

from txlens.plans import catalog


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan_of(df) -> str:
    return _explain(df, "simple")


def optimized_of(df) -> str:
    text = _explain(df, "extended")
    return text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name",
    ["sales_by_region", "failure_rate_by_region", "top_products", "status_share", "region_scorecard",
     "failure_buckets_hourly", "bucket_spikes", "sample_summary", "top_products_by_region",
     "outage_windows", "daily_sales_by_region", "product_category_conflicts", "verification_job"],
)
def test_no_python_in_plan_and_filter_pushed(spark, tables, name):
    plan = plan_of(getattr(catalog, name)(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [In(transaction_status" in plan


def test_failure_rate_needs_no_join(spark, tables):
    assert "Join" not in optimized_of(catalog.failure_rate_by_region(spark, tables))


def test_top_k_without_full_sort(spark, tables):
    assert "TakeOrderedAndProject" in plan_of(catalog.top_products(spark, tables))
    assert "TakeOrderedAndProject" in plan_of(catalog.sample_summary(spark, tables))


def test_group_limit_before_shuffle(spark, tables):
    plan = plan_of(catalog.top_products_by_region(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_column_pruning(spark, tables):
    plan = plan_of(catalog.sales_by_region(spark, tables))
    assert "ReadSchema: struct<purchase_amount:double,region:string,transaction_status:string>" in plan


def test_building_operators_runs_no_job(spark, tables):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    for name in ["sales_by_region", "top_products", "failure_rate_by_city", "bucket_spikes", "status_share_by_region"]:
        getattr(catalog, name)(spark, tables)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_spike_detectors_scan_the_source_once(spark, tables):
    df = catalog.failure_spikes_by_city(spark, tables)
    df.collect()
    assert "ReusedExchange" in plan_of(df)


def test_overlap_without_broadcast_gives_the_same_rows(spark, data_root):
    tables = f"{data_root}/sf0.01"
    broadcast = sorted(tuple(r) for r in catalog.partner_overlap(spark, tables).fillna("").collect())
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        df = catalog.partner_overlap(spark, tables)
        assert "SortMergeJoin" in plan_of(df)
        shuffled = sorted(tuple(r) for r in df.fillna("").collect())
    finally:
        spark.conf.set(key, previous)
    assert shuffled == broadcast


@pytest.mark.parametrize("name", ["top_products_by_region", "failure_buckets_15min", "outage_windows"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_root, name):
    tables = f"{data_root}/sf0.01"
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    results = []
    try:
        for n in ("1", "8", "64"):
            spark.conf.set(key, n)
            rows = getattr(catalog, name)(spark, tables).collect()
            results.append(sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr))
    finally:
        spark.conf.set(key, previous)
    assert results[0] == results[1] == results[2]
