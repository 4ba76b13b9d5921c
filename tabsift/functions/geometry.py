"""SQL for Euclidean distances between points and bounding boxes, given as coordinate lists."""

from collections.abc import Sequence

from tabsift.functions.missing import number_sql
from tabsift.functions.sqltext import total

Point = Sequence[str]


def coordinate_names(prefix: str, dimensions: int) -> list[str]:
    """Return the coordinate column names ``<prefix>0``, ``<prefix>1`` and so on."""
    return [f"{prefix}{i}" for i in range(dimensions)]


def coordinate_exprs(features: Sequence[str], prefix: str) -> list[str]:
    """Build select expressions that cast features to double, aliased per ``coordinate_names``."""
    return [f"{number_sql(name)} AS {prefix}{i}" for i, name in enumerate(features)]


def squared_distance(a: Point, b: Point) -> str:
    """Build SQL for the squared distance between two points."""
    return total(f"pow({x} - {y}, 2)" for x, y in zip(a, b, strict=True))


def min_squared_distance_sql(
    a_low: Point, a_high: Point, b_low: Point, b_high: Point
) -> str:
    """Build SQL for the minimum squared distance between boxes. Use equal corners for a point."""
    bounds = zip(a_low, a_high, b_low, b_high, strict=True)
    return total(
        f"pow(greatest({bl} - {ah}, {al} - {bh}, 0D), 2)" for al, ah, bl, bh in bounds
    )


def max_squared_distance_sql(point: Point, low: Point, high: Point) -> str:
    """Build SQL for the squared distance from a point to the furthest corner of a box."""
    bounds = zip(point, low, high, strict=True)
    return total(
        f"pow(greatest({x} - {start}, {end} - {x}), 2)" for x, start, end in bounds
    )


def bounding_box_exprs(point: Point) -> list[str]:
    """Build aggregates for the ``low<i>`` and ``high<i>`` corners of a group's bounding box."""
    min_exprs = [f"min({x}) AS low{i}" for i, x in enumerate(point)]
    return min_exprs + [f"max({x}) AS high{i}" for i, x in enumerate(point)]
