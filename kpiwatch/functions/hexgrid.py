"""A grid of equal hexagons over an equal-area map of the earth, as Column arithmetic.

A point lies at ``x = R * longitude`` and ``y = R * sin(latitude)`` (kilometres, angles in
radians). Hexagons of one area tile that plane; cell ``(q, r)`` has its centre ``q + r / 2``
widths to the right and ``r`` rows up. Cells are named ``level:q:r``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiwatch.functions.numeric import EARTH_KM

#: Area in square kilometres of a cell at each level.
CELL_KM2 = {8: 0.74, 7: 5.2}


def _edge_km(level: int) -> float:
    return math.sqrt(2 * CELL_KM2[level] / (3 * math.sqrt(3)))


def is_located(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are present and on the globe; NaN is not."""
    return F.coalesce(latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0), F.lit(False))


def hex_cell(latitude: Column, longitude: Column, level: int) -> Column:
    """The id of the cell with the nearest centre; of equally near ones, that with the smaller ``r``, then ``q``."""
    edge = _edge_km(level)
    width = F.radians(longitude) * F.lit(EARTH_KM / (edge * math.sqrt(3)))
    height = F.sin(F.radians(latitude)) * F.lit(EARTH_KM / (1.5 * edge))
    near = []
    # The nearest centre is in one of the two rows around the point, beside it to the left or right.
    for up in (0, 1):
        r = F.floor(height) + up
        for right in (0, 1):
            q = F.floor(width - r / 2) + right
            distance = F.pow(width - r / 2 - q, 2) + F.pow(height - r, 2) * 0.75
            near.append(F.struct(distance.alias("d"), r.alias("r"), q.alias("q")))
    cell = F.least(*near)
    return F.concat_ws(":", F.lit(str(level)), cell["q"], cell["r"])


def hex_ring(cell: Column) -> Column:
    """The outline of a cell from its id: seven ``[longitude, latitude]`` pairs, the last equal to the first.

    Corners beyond a pole or the date line are moved onto it.
    """
    parts = F.split(cell, ":")
    q, r = parts[1].cast("double"), parts[2].cast("double")
    edge = F.element_at(F.create_map(*[F.lit(x) for level in CELL_KM2 for x in (str(level), _edge_km(level))]), parts[0])
    corners = []
    for i in range(7):
        angle = math.radians(60 * (i % 6) - 30)
        x = (q + r / 2) * math.sqrt(3) + math.cos(angle)
        y = r * 1.5 + math.sin(angle)
        longitude = F.degrees(x * edge / EARTH_KM)
        latitude = F.degrees(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), y * edge / EARTH_KM))))
        corners.append(F.array(F.greatest(F.lit(-180.0), F.least(F.lit(180.0), longitude)), latitude))
    return F.array(*corners)
