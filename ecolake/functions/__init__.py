"""Column expressions shared by the operators and plans."""

from ecolake.functions.columns import (
    BAND_HIGH,
    BAND_LOW,
    BAND_MEDIUM,
    BAND_LABELS,
    blank_if_null,
    index_band,
    parse_index,
    ratio,
    year_start,
)

__all__ = [
    "BAND_HIGH",
    "BAND_LOW",
    "BAND_MEDIUM",
    "BAND_LABELS",
    "blank_if_null",
    "index_band",
    "parse_index",
    "ratio",
    "year_start",
]
