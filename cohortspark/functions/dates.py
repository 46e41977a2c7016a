"""Date parsing for French notes and claim extracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_add,
    lit,
    lpad,
    regexp_extract,
    regexp_substr,
    try_element_at,
    when,
)

from cohortspark.functions.arrays import constant
from cohortspark.functions.patterns import build_terms_pattern, with_word_boundaries

# Normalised French month names in calendar order.
MONTHS = (
    "janvier fevrier mars avril mai juin juillet aout septembre octobre novembre decembre"
).split()

# Relative day words, mapped to their offset in days from the note date.
RELATIVE_DAY_OFFSETS = {"hier": -1, "aujourd'hui": 0, "demain": 1}

DEFAULT_DAY = 15

_NUMBER = "[0-9]{1,2}"
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = build_terms_pattern(MONTHS)

# When two formats can match at the same position, the longer one is listed first.
_DATE_FORMATS = (
    f"{_NUMBER}[/.-]{_NUMBER}[/.-]{_YEAR}",
    f"{_YEAR}-{_NUMBER}-{_NUMBER}",
    f"(?:1er|{_NUMBER}) {_MONTH}(?: {_YEAR})?",
    f"{_MONTH} {_YEAR}",
    f"{_NUMBER}/{_YEAR}",
    build_terms_pattern(RELATIVE_DAY_OFFSETS),
    "(?:il y a|dans) [0-9]{1,3} (?:jours?|semaines?|mois|ans?)",
)
DATE_PATTERN = with_word_boundaries("|".join(_DATE_FORMATS))


def resolve_date(
    date_text: Column, note_date: Column, default_day: int = DEFAULT_DAY
) -> Column:
    """Convert a :data:`DATE_PATTERN` match to a date.

    A missing year defaults to the note's year, and relative dates are resolved against
    ``note_date``. Returns null if the date is invalid, or if ``note_date`` is required but null.
    """

    def extract_int(pattern: str) -> Column:
        return regexp_substr(date_text, lit(pattern)).cast("int")

    month_numbers = constant(
        {name: n for n, name in enumerate(MONTHS, 1)}, "map<string,int>"
    )
    month_from_name = try_element_at(
        month_numbers, regexp_extract(date_text, _MONTH, 0)
    )
    absolute_date = _try_make_date(
        coalesce(extract_int(r"\d{4}"), F.year(note_date)),
        coalesce(month_from_name, extract_int(r"(?<=^\d{4}-)\d+|\d+(?=[/.-]\d{4}$)")),
        coalesce(
            extract_int(r"^\d\d?(?=er | |[/.-]\d+[/.-])|(?<=-)\d\d?$"), lit(default_day)
        ),
    )
    signed_count = extract_int(r"\d+") * when(
        date_text.startswith("dans"), 1
    ).otherwise(-1)
    day_offset = try_element_at(
        constant(RELATIVE_DAY_OFFSETS, "map<string,int>"), date_text
    )
    return (
        when(day_offset.isNotNull(), date_add(note_date, day_offset))
        .when(~date_text.rlike("^(?:il y a|dans) "), absolute_date)
        .when(date_text.contains("jour"), date_add(note_date, signed_count))
        .when(date_text.contains("semaine"), date_add(note_date, signed_count * 7))
        .when(date_text.contains("mois"), add_months(note_date, signed_count))
        .otherwise(add_months(note_date, signed_count * 12))
    )


def date_status(resolved_date: Column) -> Column:
    """Return ``ok`` if the date was resolved, otherwise ``error``."""
    return when(resolved_date.isNull(), "error").otherwise("ok")


def parse_claim_date(text: Column) -> Column:
    """Parse a leading year-month-day date, returning null if it is missing or invalid."""
    return regexp_extract(text, r"^(?!0000)\d{4}-\d\d?-\d\d?", 0).try_cast("date")


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    dash = lit("-")
    return concat(lpad(year, 4, "0"), dash, month, dash, day).try_cast("date")
