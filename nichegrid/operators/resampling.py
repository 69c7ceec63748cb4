"""Map Web-Mercator pixels to positions on a latitude-longitude grid, and resample one band of pixel rows at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nichegrid.operators.grid import Grid

# The latitude at which a Web-Mercator map of the world is square.
MERCATOR_LIMIT = 85.05112878

SUPERSAMPLING = 4
BAND_ROWS = 64


@dataclass(frozen=True)
class _InterpolationTaps:
    """Linear interpolation taps on one axis: each sample lies a ``fraction`` from index ``lower`` to ``upper``."""

    lower: np.ndarray
    upper: np.ndarray
    fraction: np.ndarray

    @classmethod
    def at(
        cls, positions: np.ndarray, source_indices: np.ndarray
    ) -> _InterpolationTaps:
        """Build taps for fractional grid ``positions``, indexing into an array that holds only ``source_indices``."""
        lower = np.floor(positions)
        return cls(
            np.searchsorted(source_indices, lower),
            np.searchsorted(source_indices, np.ceil(positions)),
            positions - lower,
        )

    def across(self, values: np.ndarray) -> np.ndarray:
        return (
            values[:, self.lower] * (1 - self.fraction)
            + values[:, self.upper] * self.fraction
        )

    def down(self, values: np.ndarray) -> np.ndarray:
        return (
            values[self.lower] * (1 - self.fraction)[:, None]
            + values[self.upper] * self.fraction[:, None]
        )


@dataclass(frozen=True)
class Band:
    """Pixel rows starting at ``top``, with the gap-filled temperatures and ocean mask of their source cells."""

    top: int
    sst: np.ndarray
    ocean: np.ndarray
    rows: _InterpolationTaps
    fine_rows: _InterpolationTaps
    columns: _InterpolationTaps
    fine_columns: _InterpolationTaps

    def pixel_indices(self) -> dict[str, np.ndarray]:
        py, px = np.indices(
            (len(self.rows.lower), len(self.columns.lower)), "int32"
        ).reshape(2, -1)
        return {"py": py + self.top, "px": px}

    def temperature(self) -> np.ndarray:
        return self.rows.down(np.ascontiguousarray(self.columns.across(self.sst)))

    def coverage(self) -> np.ndarray:
        """Return the fraction of each pixel's samples at which the interpolated ocean mask is at least 0.5.

        Pixels whose source rows are all above or all below the threshold are classified directly, so only coastal
        pixels need their samples evaluated.
        """
        mask = self.fine_columns.across(self.ocean).reshape(
            len(self.ocean), -1, SUPERSAMPLING
        )
        row_taps = self.fine_rows
        lower, upper, fraction = (
            taps.reshape(-1, SUPERSAMPLING)
            for taps in (row_taps.lower, row_taps.upper, row_taps.fraction)
        )
        source_rows = np.hstack([lower, upper])
        is_ocean = (mask > 0.5).all(axis=2)[source_rows].all(axis=1)
        is_land = (mask < 0.5).all(axis=2)[source_rows].all(axis=1)
        y, x = np.nonzero(~(is_ocean | is_land))
        weight = fraction[y][:, :, None]
        samples = (
            mask[lower[y], x[:, None]] * (1 - weight)
            + mask[upper[y], x[:, None]] * weight
        )
        coverage = is_ocean.astype("float64")
        coverage[y, x] = (samples >= 0.5).mean(axis=(1, 2))
        return coverage


class MercatorRaster:
    """A north-up raster covering the whole grid, with its outermost pixels aligned to the grid's outermost columns.

    ``source_columns`` holds the grid columns that it samples and ``source_rows`` the grid rows that each band samples.
    """

    def __init__(self, grid: Grid, width: int, height: int) -> None:
        if min(width, height) < 2:
            raise ValueError("a raster needs at least 2 by 2 pixels")
        self._columns, self._fine_columns = (
            _compute_column_positions(grid, width * scale)
            for scale in (1, SUPERSAMPLING)
        )
        rows, fine_rows = (
            _compute_row_positions(grid, height * scale) for scale in (1, SUPERSAMPLING)
        )
        band_boundaries = np.arange(BAND_ROWS, height, BAND_ROWS)
        self._rows = np.split(rows, band_boundaries)
        self._fine_rows = np.split(fine_rows, band_boundaries * SUPERSAMPLING)
        self.source_columns = _get_source_indices(self._columns, self._fine_columns)
        self.source_rows = list(map(_get_source_indices, self._rows, self._fine_rows))

    def band(self, index: int, sst: np.ndarray, ocean: np.ndarray) -> Band:
        row_taps = (
            _InterpolationTaps.at(positions[index], self.source_rows[index])
            for positions in (self._rows, self._fine_rows)
        )
        column_taps = (
            _InterpolationTaps.at(positions, self.source_columns)
            for positions in (self._columns, self._fine_columns)
        )
        return Band(index * BAND_ROWS, sst, ocean, *row_taps, *column_taps)


def _compute_column_positions(grid: Grid, n_samples: int) -> np.ndarray:
    return np.arange(n_samples) * (len(grid.lons) - 1) / (n_samples - 1)


def _compute_row_positions(grid: Grid, n_samples: int) -> np.ndarray:
    northing = np.arcsinh(np.tan(np.radians(MERCATOR_LIMIT))) * (
        1 - 2 * np.arange(n_samples) / (n_samples - 1)
    )
    return grid.lats.positions(np.degrees(np.arctan(np.sinh(northing))))


def _get_source_indices(*positions: np.ndarray) -> np.ndarray:
    all_positions = np.concatenate(positions)
    return np.union1d(np.floor(all_positions), np.ceil(all_positions)).astype("int64")
