"""Column expressions that use only built-in Spark functions and run in the JVM."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def is_true(flag: ColumnOrName) -> Column:
    """Return the flag, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def fraction_true(flag: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of rows in a group where the flag is true."""
    return F.count_if(flag) / F.count("*")
