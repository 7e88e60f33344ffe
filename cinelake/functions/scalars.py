"""Scalar expressions: typed casts, recodes, safe division and date parts.

Everything here returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre names as the genre endpoint returns them in Portuguese, with their English names.
# Names not listed here (Crime, Drama, Romance, Thriller and any unknown spelling) pass
# through unchanged.
GENRE_NAMES_PT_TO_EN = {
    "Ação": "Action",
    "Aventura": "Adventure",
    "Animação": "Animation",
    "Comédia": "Comedy",
    "Documentário": "Documentary",
    "Família": "Family",
    "Fantasia": "Fantasy",
    "História": "History",
    "Terror": "Horror",
    "Música": "Music",
    "Mistério": "Mystery",
    "Ficção científica": "Science Fiction",
    "Cinema TV": "TV Movie",
    "Guerra": "War",
    "Faroeste": "Western",
}

# Gender codes of cast credits and their English labels; any other code is "Unknown".
CAST_GENDER_LABELS = {1: "Female", 2: "Male", 3: "Non-Binary"}
CAST_GENDER_OTHER = "Unknown"

# Gender codes of crew credits and their Portuguese labels; any other code is "Desconhecido".
CREW_GENDER_LABELS = {1: "Feminino", 2: "Masculino", 3: "Não-Binário"}
CREW_GENDER_OTHER = "Desconhecido"

# Full English month names, January first.
MONTH_NAMES_EN = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, mapping: dict, default: Column | str | None = None) -> Column:
    """Simple ``CASE c WHEN k THEN v ... ELSE default END``.

    ``default`` is a column (for example the input itself), a constant, or null.  A null
    input never matches a key, so it takes the default.
    """
    c = _col(c)
    if default is None:
        otherwise = F.lit(None)
    elif isinstance(default, Column):
        otherwise = default
    else:
        otherwise = F.lit(default)
    items = list(mapping.items())
    if not items:
        return otherwise
    first_key, first_val = items[0]
    expr = F.when(c == F.lit(first_key), F.lit(first_val))
    expr = reduce(lambda acc, kv: acc.when(c == F.lit(kv[0]), F.lit(kv[1])), items[1:], expr)
    return expr.otherwise(otherwise)


def english_genre_name(name: Column | str) -> Column:
    """Translate a Portuguese genre name; other names (and null) pass through unchanged."""
    name = _col(name)
    return recode(name, GENRE_NAMES_PT_TO_EN, default=name)


def cast_gender_label(code: Column | str) -> Column:
    return recode(code, CAST_GENDER_LABELS, default=CAST_GENDER_OTHER)


def crew_gender_label(code: Column | str) -> Column:
    return recode(code, CREW_GENDER_LABELS, default=CREW_GENDER_OTHER)


def month_name_en(month: Column | str) -> Column:
    """Full English month name of a month number 1..12 (``monthname`` gives ``Feb``)."""
    return recode(month, {i + 1: n for i, n in enumerate(MONTH_NAMES_EN)})


def parse_iso_date(text: Column | str, what: str = "date") -> Column:
    """``YYYY-MM-DD`` text to a date: null or empty gives null, anything else fails the job.

    The check does not depend on ANSI mode: a value that is neither empty nor a real
    calendar date raises through ``raise_error``.
    """
    s = F.nullif(_col(text), F.lit(""))
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    bad = parsed.isNull() | ~s.rlike(ISO_DATE_PATTERN)
    return (
        F.when(s.isNull(), F.lit(None).cast("date"))
        .when(bad, F.raise_error(F.concat(F.lit(f"malformed {what}: "), s)).cast("date"))
        .otherwise(parsed)
    )


def is_valid_iso_date_or_empty(text: Column | str) -> Column:
    """True when the text is null, empty or a valid ``YYYY-MM-DD`` date."""
    s = F.nullif(_col(text), F.lit(""))
    return s.isNull() | (s.rlike(ISO_DATE_PATTERN) & F.try_to_date(s, "yyyy-MM-dd").isNotNull())


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division giving null for a zero or null divisor, as a double."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def year_of(d: Column | str) -> Column:
    return F.year(_col(d)).cast("bigint")


def decade_of(d: Column | str) -> Column:
    """``floor(year / 10) * 10`` as a long integer (1994 gives 1990)."""
    y = F.year(_col(d)).cast("bigint")
    return (F.floor(y / F.lit(10)) * F.lit(10)).cast("bigint")


def recent_cutoff(as_of: dt.date, years: int = 5) -> Column:
    """``as_of`` minus whole calendar years (29 February maps to 28 February)."""
    return F.add_months(F.lit(as_of), -12 * years)


def dated_key(day: dt.date, pattern: str = "%Y_%m_%d") -> str:
    """A date as it stands in the name of a daily file."""
    return day.strftime(pattern)
