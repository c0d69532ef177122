"""Row-level validation."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def failed_checks(**conditions: Column) -> Column:
    """Return the names of the true failure conditions, in argument order. Null counts as false."""
    return array_compact(
        array(*(when(failed, name) for name, failed in conditions.items()))
    )
