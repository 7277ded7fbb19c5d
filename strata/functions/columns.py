"""Column expressions shared by the jobs. All are native Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# White space of any script, control characters that separate records included.
_WHITESPACE = r"[\s\x1C-\x1F\x85\p{Z}]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True for text that is empty or holds only white space of any script."""
    return _col(c).rlike(rf"^(?:{_WHITESPACE})?\z")


def whole_number(c: ColumnOrName) -> Column:
    """Text read as a 64-bit whole number after trimming spaces.

    Only an optional minus sign followed by ASCII digits is accepted, so '+5',
    '1e3', '' and values beyond 64 bits all give NULL instead of failing the job.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


def is_bad_whole_number(c: ColumnOrName) -> Column:
    """True where a value is present but is not a whole number (see ``whole_number``)."""
    c = _col(c)
    return c.isNotNull() & whole_number(c).isNull()


def fold_key(c: ColumnOrName) -> Column:
    """Comparison key that ignores letter case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def percent(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den * 100 as a double; NULL when either side is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)


def split_first(c: ColumnOrName, sep: str = ",") -> tuple[Column, Column]:
    """Text before and after the first ``sep``.

    The part after keeps its leading space. Without a separator the result is
    (whole text, NULL); a trailing separator gives an empty second part.
    """
    c = _col(c)
    pos = F.instr(c, sep)
    before = F.when(pos > 0, F.substring_index(c, sep, 1)).otherwise(c)
    after = F.when(pos > 0, c.substr(pos + 1, F.length(c)))
    return before, after


def part_from_right(c: ColumnOrName, n: int, max_parts: int = 4) -> Column:
    """The n-th part counted from the right after splitting at commas and dots.

    NULL where the part does not exist or is empty, or where the text has more
    than ``max_parts`` parts. Parts keep their spaces.
    """
    parts = F.split(F.translate(_col(c), ",", "."), r"\.", -1)
    part = F.try_element_at(parts, F.lit(-n))
    return F.when(F.size(parts) <= max_parts, F.nullif(part, F.lit("")))


def recode_yes_no(c: ColumnOrName) -> Column:
    """Y to Yes and N to No, ignoring case and trailing spaces; anything else unchanged."""
    c = _col(c)
    k = fold_key(c)
    return F.when(k == "y", F.lit("Yes")).when(k == "n", F.lit("No")).otherwise(c)


def last_digit_token(c: ColumnOrName) -> Column:
    """The last whitespace-separated token made only of ASCII digits, as a bigint.

    NULL when the text is NULL, has no such token, or the token exceeds 64 bits.
    """
    tokens = F.filter(F.split(_col(c), _WHITESPACE), lambda t: t.rlike(r"^[0-9]+\z"))
    return F.try_element_at(tokens, F.lit(-1)).try_cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """end - start in fractional minutes, from the exact microsecond difference."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(60_000_000.0)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """end - start in fractional hours, from the exact microsecond difference."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3_600_000_000.0)


def day_first_text(c: ColumnOrName) -> Column:
    """Timestamp as day-first text dd/MM/yyyy HH:mm:ss."""
    return F.date_format(_col(c), "dd/MM/yyyy HH:mm:ss")
