"""Text helpers for as-delivered fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def is_blank(c: Column | str) -> Column:
    """Null or the empty string (no trimming)."""
    c = _c(c)
    return c.isNull() | (c == "")


def is_blank_trimmed(c: Column | str) -> Column:
    """Null, empty or only white space."""
    c = _c(c)
    return c.isNull() | ~c.rlike(r"\S")


def flag(predicate: Column) -> Column:
    """A predicate as a 0/1 integer, null counting as 0."""
    return F.coalesce(predicate.cast("int"), F.lit(0))


def pad_zip_staged(c: Column | str) -> Column:
    """Trim, left-pad with zeros to 5 and cut to 5 characters ('' -> '00000')."""
    return F.lpad(F.trim(_c(c)), 5, "0")


def money_to_double(c: Column | str) -> Column:
    """'$1,234.56' -> 1234.56; anything that is not a number -> null."""
    cleaned = F.regexp_replace(_c(c), r"[$,]", "")
    return F.when(
        cleaned.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"),
        F.trim(cleaned).try_cast("double"),
    )


# A comma and the field after it: in double quotes, where "" stands for ", or up to the next comma.
_CSV_FIELD = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'


def csv_fields(line: Column | str) -> Column:
    """Fields of one CSV line as an array of text; quotes around a field are taken off."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(_CSV_FIELD), F.lit(1))
    return F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
