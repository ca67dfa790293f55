"""Station-to-territory lookup."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from helioguard.schemas import DEFAULT_TERRITORY, STATION_DIRECTORY


def territory_of(
    lat: Column,
    lon: Column,
    stations: Iterable[tuple[float, float, str]] = STATION_DIRECTORY,
    default: str = DEFAULT_TERRITORY,
) -> Column:
    """Territory of a station by exact numeric equality of its coordinates.

    ``lat`` and ``lon`` are doubles, so '151.10' and '151.1' match the same
    station. Unknown, junk or NULL coordinates get ``default``. The directory
    is small and fixed, so it compiles into one CASE expression evaluated
    in generated code, with no join.
    """
    expr = None
    for s_lat, s_lon, name in stations:
        cond = (lat == F.lit(float(s_lat))) & (lon == F.lit(float(s_lon)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return F.lit(default)
    # A NULL coordinate makes every condition NULL, which CASE treats as false.
    return expr.otherwise(F.lit(default))
