"""Polygon area of AOI keyframes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Screen size that AOI coordinates (0..1) are scaled to.
SCREEN_WIDTH = 1920
SCREEN_HEIGHT = 1080


def polygon_area(points: str | Column, width: float = SCREEN_WIDTH, height: float = SCREEN_HEIGHT) -> Column:
    """Absolute shoelace area of a closed ring of ``struct<x, y>`` points.

    Points are scaled by ``width`` and ``height`` first.  Fewer than three
    points give 0; a null array gives null.  Runs as one JVM-side
    ``aggregate`` over the vertex indexes, with no Python.
    """
    pts = F.col(points) if isinstance(points, str) else points
    n = F.size(pts)

    def term(acc, i):
        j = (i + 1) % n
        xi = pts[i]["x"] * F.lit(float(width))
        yi = pts[i]["y"] * F.lit(float(height))
        xj = pts[j]["x"] * F.lit(float(width))
        yj = pts[j]["y"] * F.lit(float(height))
        return acc + (xi * yj - xj * yi)

    shoelace = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    return F.when(pts.isNull(), F.lit(None).cast("double")).when(n < 3, F.lit(0.0)).otherwise(F.abs(shoelace) / 2.0)


def outline_edges(points: str | Column, width: float = SCREEN_WIDTH, height: float = SCREEN_HEIGHT) -> Column:
    """The edges ``struct<x1, y1, x2, y2>`` of a closed ring of ``struct<x, y>`` points, scaled by ``width`` and ``height``.

    Null unless there are at least three points, all with both coordinates.
    """
    pts = F.col(points) if isinstance(points, str) else points
    n = F.size(pts)

    def edge(a: Column, i: Column) -> Column:
        b = pts[(i + 1) % n]
        return F.struct((a["x"] * F.lit(float(width))).alias("x1"), (a["y"] * F.lit(float(height))).alias("y1"),
                        (b["x"] * F.lit(float(width))).alias("x2"), (b["y"] * F.lit(float(height))).alias("y2"))

    whole = (n >= 3) & ~F.exists(pts, lambda p: p["x"].isNull() | p["y"].isNull())
    return F.when(whole, F.transform(pts, edge))


def inside_outline(x: str, y: str, edges: str) -> Column:
    """Whether the point lies inside the ring of ``edges`` by the even-odd rule, or on its line."""
    px, py = F.col(x), F.col(y)

    def side(e: Column) -> Column:
        return (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])

    def touches(e: Column) -> Column:
        return ((side(e) == 0) & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))

    def crosses(e: Column) -> Column:
        # A line from the point to the right meets the edge.
        return ((e["y1"] > py) != (e["y2"] > py)) & ((side(e) > 0) == (e["y2"] > e["y1"]))

    odd = F.aggregate(edges, F.lit(False), lambda inside, e: inside != crosses(e))
    return odd | F.exists(edges, touches)
