"""Numeric helpers for missing values, rounding (half away from zero and exact half-even) and lenient parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_finite_sql(value: str) -> str:
    return f"abs({value}) < double('Infinity')"


def _round_half_away_sql(value: str) -> str:
    # Equivalent to round(value), but avoids the conversion to BigDecimal.
    return f"if(abs({value} - rint({value})) = 0.5D, {value} + signum({value}) / 2, rint({value}))"


def _round_exact_sql(value: str, decimals: int) -> str:
    # Scaling can turn a near-tie into an exact tie; Dekker's error-free product recovers the correct rounding direction.
    if not 0 <= decimals <= 7:
        raise ValueError("decimals must be from 0 to 7")
    x, scale = f"double({value})", f"{10**decimals}D"
    scaled = f"({x} * {scale})"
    high = f"({x} * {2**27 + 1}D - ({x} * {2**27 + 1}D - {x}))"
    error = f"(({high} * {scale} - {scaled}) + ({x} - {high}) * {scale})"
    return f"""CASE WHEN abs({scaled} - rint({scaled})) = 0.5D THEN rint({scaled} + signum({error}) / 2) / {scale} + 0D
                    WHEN abs({scaled}) < {2**52}D THEN rint({scaled}) / {scale} + 0D
                    WHEN {_is_finite_sql(x)} THEN {x} END"""


def is_finite(value: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.expr(_is_finite_sql(value))


def finite_or_null(value: str) -> Column:
    """Cast to double, replacing NaN and infinities with null so that aggregates skip them."""
    return F.expr(f"if({_is_finite_sql(value)}, double({value}), NULL)")


def snap_to_grid(coordinate: str) -> Column:
    """Snap a coordinate to the 0.1-degree grid by rounding ten times its value half away from zero. -0.0 becomes 0.0."""
    return F.expr(f"{_round_half_away_sql(f'(({coordinate}) * 10D)')} / 10 + 0D")


def round_finite(value: str, decimals: int = 1) -> Column:
    """Round a double by its exact binary value, with exact ties to even. Non-finite values return null.

    For example, 0.35 is stored as slightly less than 0.35 and rounds to 0.3, whereas ``round`` and ``bround`` give 0.4.
    """
    return F.expr(_round_exact_sql(value, decimals))


def round_finite_elements(values: str, decimals: int = 1) -> Column:
    """Apply ``round_finite`` to every element of an array."""
    return F.expr(
        f"transform({values}, element -> {_round_exact_sql('element', decimals)})"
    )


def try_cast_int(value: str, from_text: bool = True) -> Column:
    """Cast a date part to int, rounding half away from zero. Return null if it is not a plain decimal or overflows."""
    rounded = f"try_cast(round(double({value})) AS int)"
    if not from_text:
        return F.expr(f"if({_is_finite_sql(f'double({value})')}, {rounded}, NULL)")
    # Nearly all values are short digit strings, so the first branch is a fast path that skips the much slower regex.
    return F.expr(rf"""
        CASE WHEN ltrim('0123456789', {value}) = '' AND octet_length({value}) IN (1, 2, 3, 4) THEN int({value})
             WHEN {value} RLIKE r'\A *[+-]?[0-9]+(\.[0-9]+)? *\z' THEN {rounded} END""")


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array that is sent to the JVM as a single literal, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
