"""Geohash cells from built-in Spark expressions.

A geohash of precision ``p`` has ``5p`` bits.  Longitude gets ``ceil(5p/2)``
of them and latitude ``floor(5p/2)``.  An axis with ``b`` bits over a span of
``S`` degrees (360 or 180) is cut into cells of width ``w = S / 2^b``; the
index of ``x`` is ``ceil(x / w) - 1 + 2^(b-1)`` clamped to ``[0, 2^b - 1]``,
so a point exactly on an edge lies in the lower cell and out-of-range values
saturate.  Bits interleave from the top, longitude first, and each group of
five bits maps to a character of :data:`ALPHABET`.

Everything is plain column arithmetic: no Python UDF, so the expressions stay
inside whole-stage code generation.  The two axis indices are projected once
and every output character reads them, which keeps the parse from being
repeated per bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_PRECISION = 12


def axis_bits(precision: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) of a geohash of this precision."""
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be 1..{MAX_PRECISION}, got {precision}")
    n = 5 * precision
    return (n + 1) // 2, n // 2


def _bit_layout(precision: int) -> list[tuple[str, int]]:
    """For each hash bit from the top: (axis, bit number from the axis' low end)."""
    lng_bits, lat_bits = axis_bits(precision)
    layout = []
    for i in range(5 * precision):
        if i % 2 == 0:
            layout.append(("lng", lng_bits - 1 - i // 2))
        else:
            layout.append(("lat", lat_bits - 1 - (i - 1) // 2))
    return layout


def axis_index(x: Column, span: float, bits: int) -> Column:
    """Cell index of coordinate ``x`` on an axis of ``span`` degrees and ``bits`` bits.

    Null or NaN input gives null (``greatest``/``least`` skip nulls, so the
    guard is explicit).  The coordinate is clamped to +-span before the
    division so that absurd values cannot overflow the integer index.
    """
    width = span / (1 << bits)
    safe = F.least(F.greatest(x, F.lit(-span)), F.lit(span))
    raw = F.ceil(safe / F.lit(width)) - 1 + (1 << (bits - 1))
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")
    return F.when(x.isNotNull() & ~F.isnan(x), idx)


# Digits of Spark's conv() in base 32, position for position with ALPHABET.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def _spread_bits(idx: Column) -> Column:
    """``idx`` with a zero bit before each of its bits: its binary digits read in base 4.

    No axis has more than 30 bits.  Rows outside the grid may pass here before a filter drops them.
    """
    return F.conv(F.bin(idx.bitwiseAND(F.lit((1 << 30) - 1))), 4, 10).cast("long")


def _encode(lng_idx: Column, lat_idx: Column, precision: int) -> Column:
    """Geohash text of two axis indices; null if either is null.

    Each index is read once, so the generated code stays small.  Java never
    compiles methods of more than 8,000 bytes, and a term for each bit made
    such methods wherever a cell was computed.
    """
    lng, lat = _spread_bits(lng_idx), _spread_bits(lat_idx)
    code = lng * 2 + lat if precision % 2 == 0 else lng + lat * 2
    return F.translate(F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0"), _CONV_DIGITS, ALPHABET)


def geohash(lat: Column | str, lng: Column | str, precision: int = 4) -> Column:
    """Geohash text of (lat, lng); null when either axis is null or NaN.

    Prefer :func:`with_geohash` on DataFrames: it projects the two axis
    indices once before encoding.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lng) if isinstance(lng, str) else lng
    lng_bits, lat_bits = axis_bits(precision)
    return _encode(axis_index(lo, 360.0, lng_bits), axis_index(la, 180.0, lat_bits), precision)


def has_position(lat: Column, lng: Column) -> Column:
    """Both axes non-null and not NaN: exactly the rows whose geohash is not null."""
    return lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def with_geohash(df: DataFrame, out: str, lat: str | Column, lng: str | Column,
                 precision: int = 4, drop_null: bool = False) -> DataFrame:
    """Append column ``out`` holding the geohash of each row's (lat, lng).

    ``drop_null`` leaves out rows without a position.  Filter this way rather
    than on ``out``: a filter on the hash column would be pushed below the
    projection with the whole hash expression inlined into it.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lng) if isinstance(lng, str) else lng
    if drop_null:
        df = df.where(has_position(la, lo))
    lng_bits, lat_bits = axis_bits(precision)
    i_lng, i_lat = f"__{out}_lng_idx", f"__{out}_lat_idx"
    staged = df.withColumns({i_lng: axis_index(lo, 360.0, lng_bits),
                             i_lat: axis_index(la, 180.0, lat_bits)})
    return staged.withColumn(out, _encode(F.col(i_lng), F.col(i_lat), precision)).drop(i_lng, i_lat)


def cell_code(cell: Column | str) -> Column:
    """The 5p-bit integer a geohash text spells (null for null text)."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.conv(F.translate(c, ALPHABET, _CONV_DIGITS), 32, 10).cast("long")


def decode_columns(code: Column, precision: int) -> tuple[Column, Column]:
    """(longitude index, latitude index) expressions from a cell's integer ``code``.

    Pass a column reference for ``code`` (see :func:`with_cell_indices`): it
    is read once per bit.
    """
    layout = _bit_layout(precision)
    n = 5 * precision
    lng_terms, lat_terms = [], []
    for i, (axis, k) in enumerate(layout):
        bit = F.shiftleft(F.shiftright(code, n - 1 - i).bitwiseAND(F.lit(1)), k)
        (lng_terms if axis == "lng" else lat_terms).append(bit)

    def total(terms: list[Column]) -> Column:
        out = terms[0]
        for t in terms[1:]:
            out = out.bitwiseOR(t)
        return out

    return total(lng_terms), total(lat_terms)


def with_cell_indices(df: DataFrame, cell: str, lng_out: str, lat_out: str, precision: int) -> DataFrame:
    """Append the longitude and latitude indices of each cell text."""
    staged = df.withColumn("__code", cell_code(cell))
    lng_idx, lat_idx = decode_columns(F.col("__code"), precision)
    return staged.withColumns({lng_out: lng_idx, lat_out: lat_idx}).drop("__code")


def encode_indices(lng_idx: Column, lat_idx: Column, precision: int) -> Column:
    """Geohash text from axis indices (used for neighbour cells)."""
    return _encode(lng_idx, lat_idx, precision)


def with_cell_bounds(df: DataFrame, cell: str, precision: int = 4) -> DataFrame:
    """Append min/max/centre latitude and longitude of each cell text."""
    lng_bits, lat_bits = axis_bits(precision)
    lng_w, lat_w = 360.0 / (1 << lng_bits), 180.0 / (1 << lat_bits)
    staged = with_cell_indices(df, cell, "__lng_idx", "__lat_idx", precision)
    return (staged.withColumns({
        "min_lat": F.col("__lat_idx") * lat_w - 90.0,
        "max_lat": (F.col("__lat_idx") + 1) * lat_w - 90.0,
        "min_lng": F.col("__lng_idx") * lng_w - 180.0,
        "max_lng": (F.col("__lng_idx") + 1) * lng_w - 180.0,
    }).withColumns({
        "center_lat": (F.col("min_lat") + F.col("max_lat")) / 2.0,
        "center_lng": (F.col("min_lng") + F.col("max_lng")) / 2.0,
    }).drop("__lng_idx", "__lat_idx"))


def explode_neighbors(df: DataFrame, cell: str, out: str, precision: int = 4,
                      include_self: bool = False) -> DataFrame:
    """One row per (input row, cell touching ``cell``) with the touching cell in ``out``.

    Longitude wraps around at 180 degrees and there are no cells beyond the
    top or bottom row.  Every precision has at least 4 rows and 8 columns, so
    the eight offsets always name distinct cells.  With ``include_self`` the
    row's own cell is listed too.
    Rows with a null cell produce no rows.  The offsets are exploded into
    rows before encoding, so each output row encodes one cell.
    """
    lng_bits, lat_bits = axis_bits(precision)
    n_lng, n_lat = 1 << lng_bits, 1 << lat_bits
    offsets = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if include_self or (dy, dx) != (0, 0)]
    offset_array = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in offsets])
    staged = (with_cell_indices(df, cell, "__nb_lng", "__nb_lat", precision)
              .withColumn("__nb_off", F.explode(offset_array)))
    # A null cell gets row -10, which every offset leaves outside the grid.
    # The coalesce also keeps the optimizer from inferring "cell is not
    # null" from the range test and pushing that down with the hash
    # expression of the cell inlined.
    moved = staged.withColumns({
        "__nb_lat2": F.coalesce(F.col("__nb_lat"), F.lit(-10)) + F.col("__nb_off.dy"),
        "__nb_lng2": F.pmod(F.col("__nb_lng") + F.col("__nb_off.dx"), F.lit(n_lng)),
    }).where((F.col("__nb_lat2") >= 0) & (F.col("__nb_lat2") < n_lat))
    encoded = moved.withColumn(out, encode_indices(F.col("__nb_lng2"), F.col("__nb_lat2"), precision))
    return encoded.drop("__nb_lng", "__nb_lat", "__nb_off", "__nb_lat2", "__nb_lng2")


def geohash_sql(lat: str, lng: str, precision: int = 4) -> str:
    """The same geohash as DuckDB SQL text, for cross-engine checks."""
    lng_bits, lat_bits = axis_bits(precision)

    def idx(x: str, span: float, bits: int) -> str:
        width = span / (1 << bits)
        safe = f"least(greatest({x}, {-span}), {span})"
        raw = f"(CAST(ceil({safe} / {width!r}) AS BIGINT) - 1 + {1 << (bits - 1)})"
        return f"least(greatest({raw}, 0), {(1 << bits) - 1})"

    li, ai = idx(lng, 360.0, lng_bits), idx(lat, 180.0, lat_bits)
    layout = _bit_layout(precision)
    chars = []
    for c in range(precision):
        terms = []
        for t in range(5):
            axis, k = layout[5 * c + t]
            src = li if axis == "lng" else ai
            terms.append(f"(((({src}) >> {k}) & 1) << {4 - t})")
        chars.append(f"substr('{ALPHABET}', CAST(({' + '.join(terms)}) AS INTEGER) + 1, 1)")
    return (f"(CASE WHEN {lat} IS NULL OR {lng} IS NULL OR isnan({lat}) OR isnan({lng}) "
            f"THEN NULL ELSE {' || '.join(chars)} END)")
