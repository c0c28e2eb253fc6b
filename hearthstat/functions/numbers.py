"""SQL expressions for numeric parsing and null-safe arithmetic."""

from __future__ import annotations

from collections.abc import Sequence


def to_number(text: str) -> str:
    """Parse digits with an optional minus sign and fraction as a double.

    Placeholders such as ``-``, ``…`` or ``NaN`` become null.
    """
    return rf"IF({text} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z', double({text}), NULL)"


def digits_to_bigint(text: str) -> str:
    """Cast a digits-only string to bigint; return null for anything else."""
    return rf"IF({text} RLIKE r'\A[0-9]+\z', try_cast({text} AS bigint), NULL)"


def to_exact_bigint(number: str) -> str:
    """Cast a number to bigint; return null if it has a fractional part."""
    return f"IF({number} % 1 = 0, try_cast({number} AS bigint), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def rounded_ratio(numerator: str, denominator: str, digits: int, per: int = 1) -> str:
    """Return a ratio of counts scaled by ``per``, rounded half away from zero; null if the denominator is zero.

    Scaling is applied before the division so that ties land exactly on .5 and round correctly.
    """
    scaled_ratio = safe_divide(f"({numerator}) * {per * 10**digits}D", denominator)
    return f"(bigint({scaled_ratio} + signum({scaled_ratio}) / 2) / {10**digits})"


def flag_above(value: str, threshold: str | float) -> str:
    """Return 1 if the value is strictly above the threshold, otherwise 0 (including when either is null)."""
    return f"IF({value} > {threshold}, 1, 0)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Return the zero-based bin index, or null if the value is out of range. The last bin includes ``high``."""
    bin_index = f"coalesce(floor(try_divide({num_bins} * ({value} - {low}), {high} - {low})), 0)"
    return f"IF({low} <= {value} AND {value} <= {high}, int(least({bin_index}, {num_bins - 1})), NULL)"


def select_band_value(
    value: str, band_columns: Sequence[str], first: int, width: int
) -> str:
    """Select the column for the equal-width band that contains ``value``; return null if it is out of range.

    This avoids a range join against the bands.
    """
    return f"get(array({', '.join(band_columns)}), int(floor(({value} - {first}) / {width})))"
