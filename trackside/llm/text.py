"""Column expressions for text processing. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Make the text safe to decode in Python: null becomes empty, and invalid bytes U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split the text on every ASCII whitespace character, keeping empty strings."""
    # Java splits on a single literal character several times faster than on a character class.
    normalized = null_to_empty(text)
    for char in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.split(normalized, " ")


def split_words(text: ColumnOrName) -> Column:
    """Split the text into non-empty words on ASCII whitespace. Null gives an empty array."""
    return F.array_remove(split_on_whitespace(text), "")


def split_lines(text: ColumnOrName) -> Column:
    """Split the text on line feeds."""
    return F.split(as_column(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def is_held_out(doc_id: ColumnOrName, folds: int) -> Column:
    """Check whether the document is in the one fold of ``folds`` held out from training."""
    return (F.crc32(as_column(doc_id).cast("string")) % folds).eqNullSafe(1)
