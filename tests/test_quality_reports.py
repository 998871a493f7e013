"""Quality reports against the files themselves, read with pyarrow."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from txlens.contract import CONTRACT_TYPE_NAMES
from txlens.plans import catalog


def spark_type_name(t: pa.DataType) -> str:
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    raise AssertionError(f"unexpected type {t}")


def expected_report(path: str, with_nulls: bool):
    table = pq.read_table(path)
    out = []
    for name, exp in CONTRACT_TYPE_NAMES.items():
        present = name in table.column_names
        actual = spark_type_name(table.schema.field(name).type) if present else None
        row = (name, exp, actual, actual == exp)
        if with_nulls:
            row = (name, table.column(name).null_count if present else None, exp, actual, actual == exp)
        out.append(row)
    return out


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (f"{root}/sf0.001", f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(d)]


@pytest.mark.parametrize("tables_dir", _dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
def test_reports_match_the_files(spark, tables_dir):
    purchases = f"{tables_dir}/purchases.parquet"
    partner = f"{tables_dir}/partner_purchases.parquet"
    got = [tuple(r) for r in catalog.quality_report_job(spark, tables_dir).collect()]
    assert got == expected_report(purchases, with_nulls=True)
    got = [tuple(r) for r in catalog.partner_quality_report(spark, tables_dir).collect()]
    assert got == expected_report(partner, with_nulls=True)
    got = [tuple(r) for r in catalog.partner_schema_conformance(spark, tables_dir).collect()]
    assert got == expected_report(partner, with_nulls=False)
