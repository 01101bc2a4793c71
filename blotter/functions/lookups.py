"""Small lookup tables brought to the driver behind a size check.

Only fixed-size lookups (area names, site boxes) pass through here. Each
helper reads at most one row past its bound and refuses anything larger, so a
lookup that unexpectedly grows with the data fails loudly instead of being
shipped to the driver and every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that may be collected.
MAX_LOOKUP_ROWS = 100_000


def checked_rows(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> list:
    """Collect a lookup after checking that it has at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup has more than {max_rows} rows; refusing to collect it")
    return rows


def distinct_values(df: DataFrame, column: str, max_rows: int = MAX_LOOKUP_ROWS) -> list:
    """Sorted distinct non-NULL values of a lookup column."""
    rows = checked_rows(df.select(column).where(F.col(column).isNotNull()).distinct(), max_rows)
    return sorted(r[0] for r in rows)
