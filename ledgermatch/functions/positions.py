"""Column expressions for row positions within a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import monotonically_increasing_id


def index_in_partition() -> Column:
    """Return each row's 0-based index in its partition: the low 33 bits of its monotonic ID."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
