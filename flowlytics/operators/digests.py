"""Content hashes for identifying tables."""

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def table_digest(df: DataFrame, *parameters: object) -> str:
    """Return a 32-character hex digest of ``df`` and the JSON-serializable ``parameters``.

    Row hashes are summed, so row order doesn't matter, no sort is needed and each task emits only
    two numbers.
    """
    hashed = df.select(
        F.md5(F.to_json(F.struct("*"), _JSON_TIMESTAMP_OPTIONS)).alias("hash")
    )
    halves = (
        F.conv(F.substring("hash", pos, 16), 16, 10).cast("decimal(28)")
        for pos in (1, 17)
    )
    sums = hashed.agg(*map(F.sum, halves)).first()
    payload = json.dumps([*map(str, sums), *parameters], sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:32]
