"""Spatial aggregation over neighbouring stations, without materializing a table of neighbour pairs.

Stations are points on the unit sphere, indexed by a grid of cubes. Unlike a latitude/longitude grid, this
needs no special cases for the antimeridian or the poles. A cube is four times as wide as the search radius,
and vertically stacked cubes form a cell, so a station's radius overlaps about two cells and at most eight.
Each value is replicated to those cells, where the exact distance is checked. The shuffle size is therefore
linear in the number of readings, regardless of station density.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.operators import vicinity
from stationwatch.session import get_shuffle_partition_count

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 50.0

_AXES = ("x", "y", "z")
_CUBE_WIDTH_CHORDS = 4
_ROUNDING_TOLERANCE = 1e-9
# The minimum radius keeps the magnitude of every cube coordinate below _FAR.
_LEAST_RADIUS_KM, _FAR = 0.02, 1_000_000
# Target group size when bucketing a cell's values by time. Dense cells go down to one time step per group.
_VALUES_PER_GROUP = 16_384
_MAX_PERIOD_LENGTH = 1024
_TYPICAL_REPLICATION_FACTOR = 2


@dataclass(frozen=True)
class Neighbourhoods:
    """Spatial index of stations with valid coordinates. `visits` has a row per station and cell in range.

    `is_host` marks a station's own cell. Its `clique` is a cube small enough that all stations in it are
    neighbours. The methods take DataFrames of wsid, time (a bigint) and value, with one row per station
    and time. They use shuffle joins to avoid rebroadcasting the stations on every iteration of a loop.
    """

    visits: DataFrame
    chord: float

    @classmethod
    def of(
        cls, stations: DataFrame, radius_km: float = NEIGHBOUR_KM
    ) -> "Neighbourhoods":
        if radius_km < _LEAST_RADIUS_KM:
            raise ValueError(f"the radius must be at least {_LEAST_RADIUS_KM} km")
        chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
        station_cells = _replicate_to_cells(_to_unit_vectors(stations), chord)
        cells = station_cells.groupBy("cell").agg(
            F.expr("bool_or(is_host) AS has_hosts"),
            F.expr(
                f"least({_VALUES_PER_GROUP} div count(*) + 1, {_MAX_PERIOD_LENGTH}) AS period_length"
            ),
        )
        spatial_index = station_cells.join(
            cells.filter("has_hosts").drop("has_hosts"), "cell"
        )
        return cls(scratch.materialize(spatial_index), chord)

    @property
    def hosts(self) -> DataFrame:
        """One row per station, in its own cell."""
        return self.visits.filter("is_host")

    def spread(self, values: DataFrame) -> DataFrame:
        """Replicate each value to every cell in range of its station, adding its time bucket as `period`."""
        period = F.expr("time - pmod(time, period_length)")
        station_cells = self.visits.hint("shuffle_hash")
        return (
            values.select("wsid", "time", "value")
            .join(station_cells, "wsid")
            .withColumn("period", period)
        )

    def medians(self, values: DataFrame) -> DataFrame:
        """Return the values of indexed stations with the neighbour_count and neighbour_median at each time."""
        schema = "wsid STRING, time BIGINT, value DOUBLE, neighbour_count BIGINT, neighbour_median DOUBLE"
        values, value_count = scratch.materialize_counted(
            values.select("wsid", "time", "value")
        )
        return self._by_cell(
            self.spread(values), value_count, vicinity.neighbour_medians, schema
        )

    def sums_for_others(self, values: DataFrame, excluded: DataFrame) -> DataFrame:
        """Compute neighbour_count and neighbour_sum for each station and time with neighbouring values.

        Station-times in `excluded` are dropped before the distance check. It must include all those in `values`.
        """
        sources = self.spread(values).withColumn("is_host", F.lit(False))
        hosts = self.hosts.hint("shuffle_hash")
        candidates = (
            sources.select("cell", "period", "time").distinct().join(hosts, "cell")
        )
        targets = candidates.join(excluded.hint("merge"), ["wsid", "time"], "left_anti")
        combined = sources.unionByName(targets, allowMissingColumns=True)
        schema = "wsid STRING, time BIGINT, value DOUBLE, neighbour_count BIGINT, neighbour_sum DOUBLE"
        sums = self._by_cell(combined, values.count(), vicinity.neighbour_sums, schema)
        return sums.filter("neighbour_count > 0").drop("value")

    def touching_cliques(self, values: DataFrame) -> DataFrame:
        """Return (time, clique, near_clique) for clique pairs with simultaneous values at neighbouring stations."""
        schema = "time BIGINT, clique BIGINT, near_clique BIGINT"
        return self._by_cell(
            self.spread(values),
            values.count(),
            vicinity.touching_cliques,
            schema,
            "clique",
        )

    def _by_cell(
        self,
        df: DataFrame,
        value_count: int,
        func: Callable[[float, pa.Table], pa.Table],
        schema: str,
        *extra_columns: str,
    ) -> DataFrame:
        chord = self.chord
        projected = df.select(
            "cell", "period", "wsid", "time", "value", *_AXES, "is_host", *extra_columns
        )
        # Dense cells cost far more than their byte size suggests, so partitions must not be coalesced by size.
        partition_count = get_shuffle_partition_count(
            df.sparkSession, _TYPICAL_REPLICATION_FACTOR * value_count
        )
        partitioned = projected.repartition(partition_count, "cell", "period")
        return partitioned.groupBy("cell", "period").applyInArrow(
            lambda group: func(chord, group), schema
        )


def _to_unit_vectors(stations: DataFrame) -> DataFrame:
    return stations.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    ).selectExpr(
        "wsid",
        "cos(radians(latitude)) * cos(radians(longitude)) AS x",
        "cos(radians(latitude)) * sin(radians(longitude)) AS y",
        "sin(radians(latitude)) AS z",
    )


def _replicate_to_cells(points: DataFrame, chord: float) -> DataFrame:
    """Replicate each point to the cells of its own cube and of adjacent cubes within distance `chord`."""
    width = _CUBE_WIDTH_CHORDS * chord * (1 + _ROUNDING_TOLERANCE)
    centre_offsets = {
        axis: f"({axis} / {width}D - floor({axis} / {width}D) - 0.5)" for axis in _AXES
    }
    candidates = []
    for axis_mask in itertools.product((False, True), repeat=len(_AXES)):
        shifted_axes = list(itertools.compress(_AXES, axis_mask))
        shifts = {
            axis: f"IF({centre_offsets[axis]} < 0, -1, 1)" for axis in shifted_axes
        }
        squared_distance = (
            " + ".join(
                f"pow(0.5 - abs({centre_offsets[axis]}), 2)" for axis in shifted_axes
            )
            or "0D"
        )
        candidates.append(
            f"struct({_cube_coordinates_sql(width, shifts)} AS cube, {not shifted_axes} AS is_host, sqrt({squared_distance}) AS gap)"
        )
    cubes = points.selectExpr("*", f"inline(array({', '.join(candidates)}))").filter(
        f"gap <= 1 / {_CUBE_WIDTH_CHORDS}"
    )

    magnitudes = "transform(cube, place -> abs(2 * place + 1))"
    dominant_axis = f"array_position({magnitudes}, array_max({magnitudes})) - 1"
    cell_coords = f"transform(cube, (place, axis) -> IF(axis = {dominant_axis}, IF(place < 0, -1, 1) * {_FAR}, place))"
    clique_coords = _cube_coordinates_sql(
        chord * (1 - _ROUNDING_TOLERANCE) / math.sqrt(3), {}
    )
    return cubes.groupBy(
        *points.columns,
        _encode_cube_id(clique_coords).alias("clique"),
        _encode_cube_id(cell_coords).alias("cell"),
    ).agg(F.expr("bool_or(is_host) AS is_host"))


def _cube_coordinates_sql(width: float, shifts: dict[str, str]) -> str:
    """Build SQL for the grid coordinates of a point's cube, offset along each axis by `shifts`."""
    return f"array({', '.join(f'floor({axis} / {width}D) + {shifts.get(axis, 0)}' for axis in _AXES)})"


def _encode_cube_id(coords: str) -> Column:
    return F.expr(
        f"aggregate({coords}, 0L, (number, place) -> number * {2 * _FAR + 1} + place)"
    )
