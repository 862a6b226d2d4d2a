"""Point-in-ring assignment without a cross join.

Rings are spread over a fixed grid of cells covering their bounding boxes;
points fall into one cell each.  The equi-join on the cell id only pairs a
point with the few rings whose box overlaps its cell, and the exact even-odd
test then runs as a native higher-order expression over the ring's edges.
Points exactly on an edge are outside (edges are open).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grid cell size in degrees (about 1 km), small against a district, large against a dock.
CELL_DEG = 0.01

_INSIDE = """
aggregate(
  sequence(2, size({ring})),
  named_struct('inside', false, 'edge', false),
  (acc, i) -> named_struct(
    'inside', acc.inside != (
      (element_at({ring}, i - 1)[1] > {lat}) != (element_at({ring}, i)[1] > {lat})
      AND {lon} < (element_at({ring}, i)[0] - element_at({ring}, i - 1)[0])
                  * ({lat} - element_at({ring}, i - 1)[1])
                  / (element_at({ring}, i)[1] - element_at({ring}, i - 1)[1])
                  + element_at({ring}, i - 1)[0]
    ),
    'edge', acc.edge OR (
      (element_at({ring}, i)[0] - element_at({ring}, i - 1)[0]) * ({lat} - element_at({ring}, i - 1)[1])
        = (element_at({ring}, i)[1] - element_at({ring}, i - 1)[1]) * ({lon} - element_at({ring}, i - 1)[0])
      AND {lon} BETWEEN least(element_at({ring}, i - 1)[0], element_at({ring}, i)[0])
                    AND greatest(element_at({ring}, i - 1)[0], element_at({ring}, i)[0])
      AND {lat} BETWEEN least(element_at({ring}, i - 1)[1], element_at({ring}, i)[1])
                    AND greatest(element_at({ring}, i - 1)[1], element_at({ring}, i)[1])
    )
  ),
  acc -> acc.inside AND NOT acc.edge
)
"""


def inside_ring(ring: str, lon: str, lat: str):
    """Even-odd rule on a closed ring of [lon, lat] points; edge points are outside."""
    return F.expr(_INSIDE.format(ring=ring, lon=lon, lat=lat))


def _cell(v):
    return F.floor(v / F.lit(CELL_DEG)).cast("long")


def assign_points(points: DataFrame, rings: DataFrame, point_id: str, ring_id: str) -> DataFrame:
    """Pairs (point_id, ring_id) with the point strictly inside the ring.

    ``points`` has columns point_id, lon, lat (NULL coordinates are inside
    nothing); ``rings`` has ring_id and ``ring`` (array<array<double>>).
    """
    pts = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        point_id, "lon", "lat", _cell(F.col("lon")).alias("cx"), _cell(F.col("lat")).alias("cy")
    )
    xs = F.transform("ring", lambda p: p[0])
    ys = F.transform("ring", lambda p: p[1])
    boxed = rings.select(
        ring_id, "ring",
        _cell(F.array_min(xs)).alias("x0"), _cell(F.array_max(xs)).alias("x1"),
        _cell(F.array_min(ys)).alias("y0"), _cell(F.array_max(ys)).alias("y1"),
    )
    cells = boxed.select(
        ring_id, "ring",
        F.explode(F.sequence("x0", "x1")).alias("cx"), "y0", "y1",
    ).select(ring_id, "ring", "cx", F.explode(F.sequence("y0", "y1")).alias("cy"))
    cand = pts.join(cells, ["cx", "cy"])
    return cand.where(inside_ring("ring", "lon", "lat")).select(point_id, ring_id).distinct()
