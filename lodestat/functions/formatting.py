"""Display formatting of report numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_thousands(col: Column | str, decimals: int = 2) -> Column:
    """Text with a comma between every three integer digits and ``decimals``
    fraction digits, rounded half-even from the exact binary value
    (305000000 -> '305,000,000.00').  Null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, decimals)
