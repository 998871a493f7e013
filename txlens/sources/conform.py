"""Bring a drifted export into the transaction contract.

Columns bind by name. A contract column the export lacks becomes NULL; a
column of another type is cast with ``try_cast``, so values that do not fit
(a 64-bit id beyond 32 bits) become NULL instead of failing the job; columns
outside the contract are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.contract import CONTRACT_SCHEMA


def conform_to_contract(
    df: DataFrame, schema: T.StructType = CONTRACT_SCHEMA, extra: list[str] | None = None
) -> DataFrame:
    """``df`` with exactly the contract's columns and types, in contract order.

    Columns named in ``extra`` are kept unchanged after the contract's.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(f"`{field.name}`"))
        else:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
    cols += [F.col(f"`{c}`") for c in (extra or [])]
    return df.select(*cols)
