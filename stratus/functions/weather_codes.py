"""Decode WMO weather codes into the descriptions stored with each observation.

The map stops at code 86: thunderstorm codes 95, 96 and 99 decode to NULL, which
is what the unmapped-code report finds and the description patch repairs.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather code -> description stored in the fact table.
WEATHER_CODE_DESCRIPTIONS: dict[int, str] = {
    0: "Clear",
    1: "Partly cloudy",
    2: "Partly cloudy",
    3: "Partly cloudy",
    45: "Foggy",
    48: "Foggy",
    51: "Drizzle",
    53: "Drizzle",
    55: "Drizzle",
    56: "Freezing Drizzle",
    57: "Freezing Drizzle",
    61: "Rain",
    63: "Rain",
    65: "Rain",
    66: "Freezing Rain",
    67: "Freezing Rain",
    71: "Snow",
    73: "Snow",
    75: "Snow",
    77: "Snow Grains",
    80: "Rain Showers",
    81: "Rain Showers",
    82: "Rain Showers",
    85: "Snow Showers",
    86: "Snow Showers",
}

# Default repair for codes the map leaves without a description.
DESCRIPTION_PATCH: dict[int, str] = {95: "Thunderstorm"}


def code_map(mapping: dict[int, str]) -> Column:
    """A literal ``map<int,string>`` column built from a Python dict."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(mapping.items())))


def decode(code: Column | str, mapping: dict[int, str] | None = None) -> Column:
    """Description of a weather code; NULL for a NULL or unmapped code."""
    mapping = WEATHER_CODE_DESCRIPTIONS if mapping is None else mapping
    code = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(code_map(mapping), code)


def backfill(description: Column | str, code: Column | str, patch: dict[int, str] | None = None) -> Column:
    """Fill a NULL description from ``patch`` by code; every other value is kept as it is."""
    patch = DESCRIPTION_PATCH if patch is None else patch
    description = F.col(description) if isinstance(description, str) else description
    code = F.col(code) if isinstance(code, str) else code
    if not patch:
        return description
    return F.when(description.isNull(), F.try_element_at(code_map(patch), code)).otherwise(description)
