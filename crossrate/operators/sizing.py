"""Size checks that decide between a broadcast and a shuffle join.

A side is broadcast only after its rows and the bytes of its texts have been
measured and found within bounds; otherwise the caller takes a shuffle-based
plan.  Measuring is cheap for the small, already reduced tables these checks
are used on: every partition sends two numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest table broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_TEXT_BYTES = 128 << 20


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_text_bytes: int = MAX_BROADCAST_TEXT_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_text_bytes`` bytes in its text columns."""
    text_bytes = F.lit(0).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            text_bytes += F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(text_bytes), F.lit(0))).first()
    return rows <= max_rows and size <= max_text_bytes
