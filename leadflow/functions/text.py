"""Normalize keys and parse values from scraped or manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName, as_column

# Unicode whitespace: the whitespace control characters plus category Z.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Capture groups: integer part (up to twelve digits, with optional commas), fractional digits, unit.
_FOLLOWERS = r"\A([0-9](?:,*[0-9]){0,11})(?:\.([0-9]+))?([KM]?) followers?\z"


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_blank(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def company_key(name: ColumnOrName) -> Column:
    """Normalize a company name to its id: ``" Acme, Inc. "`` becomes ``"acmeinc"``. Other punctuation is kept."""
    return F.lower(F.translate(strip(name), " ,.", ""))


def first_name(name: ColumnOrName) -> Column:
    """Return the text before the first space; empty for a null name."""
    return null_to_blank(F.substring_index(name, " ", 1))


def last_name(name: ColumnOrName) -> Column:
    """Return the text after the first space; empty if there is no space."""
    return null_to_blank(F.get(F.split(name, " ", 2), 1))


def name_key(name: ColumnOrName) -> Column:
    """Return the lowercased letters before the first comma, dropping suffixes such as ``, MBA``."""
    return F.regexp_replace(F.lower(F.substring_index(name, ",", 1)), r"\P{L}+", "")


def email_domain(email: ColumnOrName) -> Column:
    """Return the second ``@``-separated segment, unchanged; null if there is no ``@``."""
    return F.get(F.split(email, "@", 3), 1)


def email_key(email: ColumnOrName) -> Column:
    """Strip and lowercase an email; null unless it has exactly one ``@`` with text on both sides."""
    return blank_to_null(F.regexp_extract(F.lower(strip(email)), r"\A[^@]+@[^@]+\z", 0))


def canonical_link(link: ColumnOrName) -> Column:
    """Strip and lowercase a link and remove its query string and trailing slashes; null if the result is empty."""
    return blank_to_null(
        F.rtrim(F.substring_index(F.lower(strip(link)), "?", 1), F.lit("/"))
    )


def words(text: ColumnOrName) -> Column:
    """Return the distinct lowercased alphabetic tokens; an empty array for null."""
    tokens = F.regexp_extract_all(null_to_blank(text), F.lit(r"\p{L}+"), 0)
    return F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct substrings of three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def follower_count(display_text: ColumnOrName) -> Column:
    """The number in ``"2,417 followers"`` or ``"3.2K followers"``, rounded down; else null."""
    text = strip(display_text)
    digits, fraction, unit = (
        F.regexp_extract(text, _FOLLOWERS, group) for group in (1, 2, 3)
    )
    # Shift the decimal point in the string to keep the result exact for any number of fractional digits.
    shifted_digits = F.rpad(
        fraction, F.when(unit == "K", 3).when(unit == "M", 6).otherwise(0), F.lit("0")
    )
    return F.concat(F.translate(digits, ",", ""), shifted_digits).try_cast("bigint")


def amount_text(amount: ColumnOrName) -> Column:
    """Format an amount in plain notation with two decimal places, omitting them for whole numbers."""
    return F.regexp_replace(
        as_column(amount).try_cast("decimal(38,2)").cast("string"), r"\.00\z", ""
    )
