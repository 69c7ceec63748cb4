"""Colour ramp for rendering temperatures."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour stops, mapping degrees Celsius to (red, green, blue).
COLOUR_RAMP = {
    -2: (49, 54, 149),
    4: (69, 117, 180),
    10: (116, 173, 209),
    15: (171, 217, 233),
    20: (254, 224, 144),
    26: (244, 109, 67),
    30: (165, 0, 38),
}
CHANNELS = ("red", "green", "blue")


def ramp_channel(temperature: str, channel: str) -> Column:
    """Return one 8-bit colour channel for a temperature, linearly interpolated, truncated and clamped to the end stops."""
    stops = [
        (stop, colour[CHANNELS.index(channel)]) for stop, colour in COLOUR_RAMP.items()
    ]
    (min_temp, first_value), (max_temp, last_value) = stops[0], stops[-1]
    interpolation_sql = " ".join(
        f"WHEN {temperature} < {high} THEN int({(end - start) / (high - low)}D * ({temperature} - ({low})) + {start})"
        for (low, start), (high, end) in pairwise(stops)
    )
    return F.expr(
        f"CASE WHEN {temperature} <= {min_temp} THEN {first_value} {interpolation_sql} WHEN {temperature} >= {max_temp} THEN {last_value} END"
    )
