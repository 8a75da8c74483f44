"""Groups of similar points, by k-means on weighted distinct points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ROUNDS = 500

def _nearest(centres: dict[str, list[list[float]]], group: str, point: list[str]) -> Column:
    """(distance, role): squared distance to the nearest centre of the row's group; ties to the smaller role."""
    found = F.lit(None).cast("struct<distance:double,role:int>")
    for name, own in centres.items():
        away = [
            F.struct(sum(((F.col(c) - x) * (F.col(c) - x) for c, x in zip(point, centre)), F.lit(0.0)).alias("distance"), F.lit(i).alias("role"))
            for i, centre in enumerate(own)
        ]
        found = F.when(F.col(group) == name, F.array_min(F.array(*away))).otherwise(found)
    return found


def _farthest(points: DataFrame, centres: dict[str, list[list[float]]], group: str, point: list[str], weight: Column) -> dict[str, list[float]]:
    """For every group, the point with the largest weight times squared distance to its centres, if any lies apart."""
    rated = points.withColumn("d", _nearest(centres, group, point)["distance"]).where(F.col("d") > 1e-12)
    best = rated.groupBy(group).agg(F.max(F.struct((F.col("d") * weight).alias("rating"), *point)).alias("best"))
    return {r[group]: [r.best[c] for c in point] for r in best.collect()}


def kmeans(points: DataFrame, group: str, point: list[str], weight: str, k: int) -> Column:
    """The role, from 0 to ``k`` - 1, of every point within its group, as a column expression.

    ``points`` is a written table of distinct points (group, point, weight).  The
    first centre is the group's mean; each further one is the point that adds most
    to the squared distances.  Then centres and roles settle in turns.  A role that
    loses all its points starts again at the farthest one, so that all ``k`` roles
    occur if there are as many points.  Only the centres pass through the driver.
    Should roles still change after ``MOST_ROUNDS`` turns, the last ones stand.
    """
    mean = lambda c: (F.sum(F.col(c) * F.col(weight)) / F.sum(weight)).alias(c)
    centres = {r[group]: [[r[c] for c in point]] for r in points.groupBy(group).agg(*map(mean, point)).collect()}
    for _ in range(k - 1):
        for name, start in _farthest(points, centres, group, point, F.col(weight)).items():
            centres[name].append(start)
    for _ in range(MOST_ROUNDS if centres else 0):
        means = points.withColumn("role", _nearest(centres, group, point)["role"]).groupBy(group, "role").agg(*map(mean, point)).collect()
        found: dict[str, dict[int, list[float]]] = {name: {} for name in centres}
        for r in means:
            found[r[group]][r["role"]] = [r[c] for c in point]
        lost = {name for name, own in centres.items() if len(found[name]) < len(own)}
        restart = _farthest(points, centres, group, point, F.lit(1.0)) if lost else {}
        after = {name: [found[name].get(i, restart.get(name, old)) for i, old in enumerate(own)] for name, own in centres.items()}
        moved = max(abs(a - b) for name in centres for new, old in zip(after[name], centres[name]) for a, b in zip(new, old))
        centres = after
        if moved < 1e-4:
            break
    return _nearest(centres, group, point)["role"]
