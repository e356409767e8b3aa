"""Column-level expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Social-index bands and their bounds: below 80 is low, 80 up to (not
# including) 120 is medium, anything else (120 and above, and also null or
# NaN) is high.
BAND_LOW = "Faible"
BAND_MEDIUM = "Moyen"
BAND_HIGH = "Élevé"
BAND_LABELS = (BAND_LOW, BAND_MEDIUM, BAND_HIGH)
BAND_BOUNDS = (80.0, 120.0)

# A number as published: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Applied after trimming and after a
# decimal comma has been turned into a point.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_SPACE = r"^\s+|\s+$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_as_col(c), _EDGE_SPACE, "")


def parse_index(c: Column | str) -> Column:
    """Parse an index published as text into a double.

    Surrounding white space is ignored and a decimal comma reads as a point.
    Anything else that is not a plain number (``NS``, empty, null) is null.
    """
    text = F.replace(trim_space(c), F.lit(","), F.lit("."))
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def index_band(c: Column | str) -> Column:
    """Band label of an index: low below 80, medium below 120, else high."""
    x = _as_col(c)
    low, high = BAND_BOUNDS
    return (
        F.when(x < F.lit(low), F.lit(BAND_LOW))
        .when(x < F.lit(high), F.lit(BAND_MEDIUM))
        .otherwise(F.lit(BAND_HIGH))
    )


def blank_if_null(c: Column | str) -> Column:
    """Null becomes the empty string, so that null and '' compare equal."""
    return F.coalesce(_as_col(c), F.lit(""))


def year_start(c: Column | str) -> Column:
    """First calendar year of a school-year label such as ``2022-2023``."""
    return F.substring(_as_col(c), 1, 4).cast("int")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_as_col(num).cast("double"), _as_col(den).cast("double"))
