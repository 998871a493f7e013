"""Reading transaction files by the contract schema, and writing results."""

from txlens.sources.readers import (
    read_csv_transactions,
    read_parquet_transactions,
    read_transactions,
    stored_schema,
)
from txlens.sources.writers import read_back_count, write_dataset

__all__ = [
    "read_csv_transactions",
    "read_parquet_transactions",
    "read_transactions",
    "read_back_count",
    "stored_schema",
    "write_dataset",
]
