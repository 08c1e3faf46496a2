"""Array helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_non_null(*columns: Column) -> Column:
    """Return an array of the distinct non-null strings, preserving order.

    Avoids ``array_compact``, which lacks codegen and forces its inputs to be interpreted too.
    """
    return F.array_except(F.array(*columns), F.array(F.lit(None))).cast("array<string>")
