"""How intermediate tables reach the tasks that need them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sent(table: DataFrame, most: int) -> DataFrame:
    """A written table, marked to be sent to all tasks if it has at most so many rows; else it is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= most else table
