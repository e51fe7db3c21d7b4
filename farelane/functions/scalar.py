"""Native scalar expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Taxi payment codes and their labels (codes outside this list have no label).
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Sino-Korean numerals: digit names for 1-9, place units inside a four-digit
# group (ones, tens, hundreds, thousands) and the units of successive groups.
KOREAN_DIGITS = ["일", "이", "삼", "사", "오", "육", "칠", "팔", "구"]
KOREAN_PLACE_UNITS = ["", "십", "백", "천"]
KOREAN_GROUP_UNITS = ["", "만", "억", "조"]
KOREAN_LIMIT = 10**16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str) -> Column:
    """True division as a double; null (not an error) when the divisor is 0 or null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def square(n: Column | str) -> Column:
    """Integer square as a 64-bit integer (``pow`` would give a double)."""
    c = _col(n).cast("long")
    return c * c


def digits_to_long(s: Column | str) -> Column:
    """Keep the ASCII digits of a text in order and read them as a base-10 long.

    No digits gives 0; signs, points and non-ASCII digits are ignored; a null
    text or a value beyond the 64-bit range gives null.
    """
    c = _col(s)
    digits = F.regexp_replace(F.regexp_replace(c, "[^0-9]", ""), "^0+", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("long"))
        .when(digits == "", F.lit(0).cast("long"))
        .otherwise(digits.try_cast("long"))
    )


def _sql_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def korean_amount(n: Column | str, suffix: str = "") -> Column:
    """Spell a whole number in Sino-Korean numerals.

    Digits 1-9 are always spelled (10 is 일십), zero digits and all-zero
    four-digit groups are skipped, and groups take 만, 억 and 조. Zero or a
    negative amount gives empty text without suffix; null or at least 10^16
    gives null. ``suffix`` (for example 원) follows every non-empty result.
    """
    c = _col(n).cast("long")
    s = c.cast("string")
    size = F.length(s)
    digits = _sql_array(KOREAN_DIGITS)
    places = _sql_array(KOREAN_PLACE_UNITS)
    groups = _sql_array(KOREAN_GROUP_UNITS)

    # Digit i (0-based from the left) stands for 10^p with p = L-1-i: p % 4
    # picks its place unit and p / 4 its group; a group's unit follows the
    # group's last digit unless all four of its digits are zero.
    def piece(i: Column) -> Column:
        digit = F.substring(s, i + 1, 1)
        p = size - 1 - i
        named = F.when(digit == "0", F.lit("")).otherwise(
            F.concat(F.element_at(digits, digit.cast("int")), F.element_at(places, (p % 4) + 1))
        )
        first = F.greatest(i - 2, F.lit(1))
        group = F.substring(s, first, i + 2 - first)
        unit = F.when(
            ((p % 4) == 0) & (group.cast("long") > 0), F.element_at(groups, (p / 4).cast("int") + 1)
        ).otherwise(F.lit(""))
        return F.concat(named, unit)

    spelled = F.array_join(F.transform(F.sequence(F.lit(0), size - 1), piece), "")
    if suffix:
        spelled = F.concat(spelled, F.lit(suffix))
    return (
        F.when(c.isNull() | (c >= F.lit(KOREAN_LIMIT)), F.lit(None).cast("string"))
        .when(c <= 0, F.lit(""))
        .otherwise(spelled)
    )


def payment_label(code: Column | str) -> Column:
    """Readable label of a taxi payment code; null for any other code or null."""
    pairs = []
    for k, v in PAYMENT_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(code).cast("int"))


def weekday_name(d: Column | str) -> Column:
    """Full English day name (Sunday ... Saturday)."""
    return F.date_format(_col(d), "EEEE")


def weekday_order(d: Column | str) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def local_time_text(ts: Column | str, zone: str, fmt: str) -> Column:
    """Format a UTC instant as wall-clock text in ``zone``."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), fmt)


def words_single_space(text: Column | str) -> Column:
    """Split on each single space U+0020; case kept and empty pieces kept."""
    return F.split(_col(text), " ", -1)


# Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS) plus the
# information separators U+001C-U+001F, which Python's str.split() also
# treats as white space.
_NON_SPACE_RUN = r"(?U)[^\s\x{1c}-\x{1f}]+"


def stripped(text: Column | str) -> Column:
    """``text`` without Unicode white space at either end."""
    return F.regexp_replace(_col(text), r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def words_whitespace(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters (Unicode white space separates)."""
    return F.regexp_extract_all(_col(text), F.lit(_NON_SPACE_RUN), 0)
