"""Geohash encoding as base32 strings and as integers with the same sort order."""

from placeloom.functions.sql import literal

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
PRECISION = 7


def _spread_cell_bits(degrees: str, span: float, bits: int) -> str:
    """Build SQL for the cell index along one axis, with a zero inserted before each bit for interleaving."""
    cell_size = literal(span / 2**bits)
    approx_cell = f"floor({degrees} / {cell_size})"
    # Floating-point division can round a coordinate just below a cell boundary up to that boundary.
    cell = f"least({approx_cell} - IF({approx_cell} * {cell_size} > {degrees}, 1, 0) + {2 ** (bits - 1)}, {2**bits - 1})"
    return f"CAST(conv(bin({cell}), 4, 10) AS BIGINT)"


def geohash_bits(lon: str = "lon", lat: str = "lat", precision: int = PRECISION) -> str:
    """Build SQL for a geohash's interleaved bits (precision up to 12). Boundary points map to the east/north cell."""
    bits = 5 * precision
    lon_bits = _spread_cell_bits(lon, 360.0, (bits + 1) // 2)
    lat_bits = _spread_cell_bits(lat, 180.0, bits // 2)
    return (
        f"({lon_bits} + 2 * {lat_bits})"
        if bits % 2
        else f"(2 * {lon_bits} + {lat_bits})"
    )


def geohash_to_base32(bits_col: str, precision: int = PRECISION) -> str:
    """Build SQL that encodes a column of `geohash_bits` values as base32 strings."""
    chars = (
        f"substr('{ALPHABET}', CAST(shiftright({bits_col}, {5 * position}) & 31 AS INT) + 1, 1)"
        for position in reversed(range(precision))
    )
    return f"concat({', '.join(chars)})"
