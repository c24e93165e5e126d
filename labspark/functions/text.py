"""Text predicates and display defaults used across the back-office views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters A-Z only, leaving accented and non-Latin letters as they are.

    This is the case folding of the SQL engine the back office was written against: 'É'
    stays 'É', so 'él' never matches 'Élan'.
    """
    return F.translate(c, _UPPER, _LOWER)


def equals_ascii_ci(c: Column, word: str) -> Column:
    """``c`` equals the lower-case ``word`` after ASCII folding, nothing trimmed; NULL is false."""
    return F.coalesce(ascii_lower(c) == F.lit(word), F.lit(False))


def like_contains(text: Column, term: Column) -> Column:
    """``text LIKE '%term%'`` with ASCII-only case folding.

    In the term, ``%`` matches any run and ``_`` any one character; a backslash is literal
    (it is doubled so Spark's ``like`` does not read it as an escape). NULL text or term gives
    false.
    """
    pattern = F.concat(
        F.lit("%"), F.replace(ascii_lower(term), F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )
    return F.coalesce(F.like(ascii_lower(text), pattern), F.lit(False))


def blank_to(c: Column, default: Column | str) -> Column:
    """Replace NULL or ``''`` with ``default``, the display fallback of the web pages."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.nullif(c, F.lit("")), d)


def first_word(c: Column) -> Column:
    """Text before the first space, after removing leading spaces."""
    return F.substring_index(F.ltrim(c), " ", 1)


def payment_class(status: Column) -> Column:
    """Display class of a payment status: paid, failed, or pending for anything else."""
    s = F.lower(F.trim(status))
    return F.when(s == "paid", "paid").when(s == "failed", "failed").otherwise("pending")


def split_tests(c: Column) -> Column:
    """Split a comma-joined test list without trimming; ``''`` gives an empty list."""
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, ",", -1))


def join_tests(tests: Column) -> Column:
    """Join a list of test names with ``,``, nothing trimmed."""
    return F.array_join(tests, ",")


def uri_component(c: Column) -> Column:
    """Percent-encode text as a URI component: UTF-8 bytes, upper-case hex.

    Letters, digits and ``- _ . ! ~ * ' ( )`` are kept; a space becomes ``%20``. Spark's
    ``url_encode`` follows form encoding instead (space as ``+``, and ``!~*'()`` escaped), so
    its output is adjusted back to the URI-component rules.
    """
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    for escaped, kept in (("%21", "!"), ("%7E", "~"), ("%27", "'"), ("%28", "("), ("%29", ")")):
        enc = F.replace(enc, F.lit(escaped), F.lit(kept))
    return enc


def normalized_mobile(c: Column) -> Column:
    """A phone number as its national digits: non-digits removed, then a leading ``91``
    country code (12 digits) or trunk ``0`` (11 digits) dropped; empty gives NULL."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    national = (
        F.when((F.length(digits) == 12) & digits.startswith("91"), F.substring(digits, 3, 10))
        .when((F.length(digits) == 11) & digits.startswith("0"), F.substring(digits, 2, 10))
        .otherwise(digits)
    )
    return F.nullif(national, F.lit(""))


def phone_key(c: Column) -> Column:
    """The last ten ASCII digits of a phone text, however it is spaced or prefixed; NULL if it has fewer."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))
