"""txlens: validation and analytics of purchase transactions on Spark.

Every operator is a function from DataFrame to DataFrame (usable with
``df.transform``); only the jobs in :mod:`txlens.plans` and the stream
runners in :mod:`txlens.streaming` run actions or write files.
"""

from txlens.contract import CONTRACT_COLUMNS, CONTRACT_SCHEMA, VALID_STATUSES

__all__ = ["CONTRACT_COLUMNS", "CONTRACT_SCHEMA", "VALID_STATUSES"]
