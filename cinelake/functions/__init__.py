"""Column expressions shared by the staging views and marts (all JVM-side built-ins)."""

from cinelake.functions.scalars import (
    CAST_GENDER_LABELS,
    CREW_GENDER_LABELS,
    GENRE_NAMES_PT_TO_EN,
    MONTH_NAMES_EN,
    cast_gender_label,
    crew_gender_label,
    decade_of,
    english_genre_name,
    month_name_en,
    parse_iso_date,
    recent_cutoff,
    recode,
    safe_ratio,
    year_of,
)

__all__ = [
    "CAST_GENDER_LABELS",
    "CREW_GENDER_LABELS",
    "GENRE_NAMES_PT_TO_EN",
    "MONTH_NAMES_EN",
    "cast_gender_label",
    "crew_gender_label",
    "decade_of",
    "english_genre_name",
    "month_name_en",
    "parse_iso_date",
    "recent_cutoff",
    "recode",
    "safe_ratio",
    "year_of",
]
