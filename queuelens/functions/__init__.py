"""Column -> Column helpers.  All are built-in Spark expressions (no UDFs)."""

from queuelens.functions.arith import hours, idiv, pct
from queuelens.functions.text import blank_to_null, clean_key, is_blank, is_null_token, null_token_to_null, strip_space
from queuelens.functions.time import epoch_ms_to_local, hour_bucket, local_to_utc, utc_to_local

__all__ = [
    "blank_to_null",
    "clean_key",
    "epoch_ms_to_local",
    "hour_bucket",
    "hours",
    "idiv",
    "is_blank",
    "is_null_token",
    "local_to_utc",
    "null_token_to_null",
    "pct",
    "strip_space",
    "utc_to_local",
]
