"""Lenient parsers for the text in downloaded files. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.functions.numeric import as_column

_UTF8_BOM = b"\xef\xbb\xbf"
# Two-digit years map to the range 1969 to 2068.
_FIRST_SHORT_YEAR = 1969

_NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*$"
_DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/(\d{2}|(?!0000)\d{4})\z"
_SEASON_LABEL = r"^[^-]*([0-9]{2})-[^-]*([0-9]{2})\z"
_CSV_FIELD = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'
_QUOTED_PART = r'^"((?:[^"]++|"")*+)"?'


def strip_bom(content: Column) -> Column:
    """Remove a leading UTF-8 byte order mark from binary ``content``."""
    has_bom = F.substring(content, 1, len(_UTF8_BOM)) == F.lit(_UTF8_BOM)
    return F.when(has_bom, F.substr(content, F.lit(len(_UTF8_BOM) + 1))).otherwise(
        content
    )


def is_utf8(content: Column) -> Column:
    """Return true if all of binary ``content`` is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decoded(content: Column) -> Column:
    """Decode binary ``content`` as UTF-8, falling back to Latin-1 if it is not valid UTF-8."""
    body = strip_bom(content)
    return F.when(is_utf8(content), body.cast("string")).otherwise(
        F.decode(body, "ISO-8859-1")
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields. ``from_csv`` would need the field count in advance."""
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))
    return F.when(
        line.contains('"'), F.transform(quoted_fields, _unquote_field)
    ).otherwise(F.split(line, ","))


def to_number(text: Column) -> Column:
    """Parse a double, returning null for non-numeric text, including ``NaN`` and ``#N/A``."""
    return F.when(text.rlike(_NUMBER), text).try_cast("double")


def to_whole_number(text: Column) -> Column:
    """Parse an int from text such as ``2`` or ``2.0``."""
    number = to_number(text)
    return F.when(number == F.rint(number), number).try_cast("int")


def expand_two_digit_year(short_year: Column) -> Column:
    """Convert a two-digit year to a four-digit year."""
    return _FIRST_SHORT_YEAR + F.pmod(
        short_year.try_cast("int") - _FIRST_SHORT_YEAR, F.lit(100)
    )


def to_day_first_date(text: Column) -> Column:
    """Parse a day/month/year date with a two- or four-digit year."""
    day, month, year = (
        F.split_part(text, F.lit("/"), F.lit(part)) for part in (1, 2, 3)
    )
    year = F.when(
        F.length(year) == 2, expand_two_digit_year(year).cast("string")
    ).otherwise(year)
    return F.when(
        text.rlike(_DAY_FIRST_DATE), F.concat_ws("-", year, month, day)
    ).try_cast("date")


def season_code(label: Column | str) -> Column:
    """Convert a season label to the four-digit code used in file names: ``1999-00`` becomes ``9900``."""
    label = as_column(label)
    return F.when(
        label.rlike(_SEASON_LABEL), F.regexp_replace(label, _SEASON_LABEL, "$1$2")
    )


def normalise_team_name(name: Column | str) -> Column:
    """Trim and lowercase a team name. Accents and inner spaces are preserved."""
    return F.lower(F.trim(name))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_PART, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
