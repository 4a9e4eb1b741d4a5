"""Spatiotemporal proximity join that works anywhere on the globe.

Rows are equi-joined on a grid of latitude bands, longitude columns and time slots, so only rows in
neighbouring cells are compared. Bands have fewer columns towards the poles and columns wrap at the
antimeridian, so no pair is missed in either place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from roadlake.functions.clock import elapsed_micros, time_bucket
from roadlake.functions.geo import EARTH_RADIUS_KM, position, unit_vector
from roadlake.operators.frames import broadcast_if_small
from roadlake.sources.scratch import materialize

GRID_CELL_COLUMNS = ["_band", "_column", "_slot"]
ROWS_PER_SHARD = 2_000
# Pads the search radius so that rounding errors cannot drop a pair exactly on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Grid:
    """A spatiotemporal grid whose cells are `side_km` high, at most as wide, and span `duration`."""

    side_km: float
    duration: int

    @property
    def _height(self) -> float:
        return math.degrees(self.side_km / EARTH_RADIUS_KM)

    def _band(self, latitude: Column) -> Column:
        return floor(latitude / self._height)

    def _columns_in(self, band: Column) -> Column:
        widest_latitude = least(F.abs(band), F.abs(band + 1)) * self._height
        return greatest(
            ceil(cos(radians(widest_latitude)) * (360 / self._height)), lit(1)
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Add `GRID_CELL_COLUMNS` for the cell containing each row's `timestamp`, `latitude` and `longitude`."""
        band = self._band(col("latitude"))
        num_columns = self._columns_in(band)
        column = pmod(floor(col("longitude") / 360 * num_columns), num_columns)
        return rows.withColumns(
            dict(
                zip(
                    GRID_CELL_COLUMNS,
                    (band, column, time_bucket("timestamp", self.duration)),
                )
            )
        )

    def reach(self, rows: DataFrame, radius_km: float) -> DataFrame:
        """Replicate each row to every cell that could hold a match within `radius_km` and up to `duration` later."""
        angle = radius_km / EARTH_RADIUS_KM * _TOLERANCE_FACTOR
        latitude = col("latitude")
        longitude = col("longitude")
        bands = sequence(
            self._band(latitude - math.degrees(angle)),
            self._band(latitude + math.degrees(angle)),
        )
        banded = rows.withColumn("_span", _longitude_span(latitude, angle)).withColumn(
            "_band", explode(bands)
        )
        count, span = col("_count"), col("_span")
        west = floor((longitude - span) / 360 * count)
        east = floor((longitude + span) / 360 * count)
        slot = time_bucket("timestamp", self.duration)
        return (
            banded.withColumn("_count", self._columns_in(col("_band")))
            .withColumn(
                "_column", explode(sequence(west, least(east, west + count - 1)))
            )
            .withColumns(
                {
                    "_column": pmod("_column", count),
                    "_slot": explode(array(slot, slot + 1)),
                }
            )
            .drop("_span", "_count")
        )


def _longitude_span(latitude: Column, angle: float) -> Column:
    """Return how many degrees east or west a circle of `angle` radians extends, or 180 if it contains a pole."""
    excludes_pole = F.abs(latitude) + math.degrees(angle) < 90
    sin_span = least(math.sin(angle) / cos(radians(latitude)), lit(1.0))
    return when(excludes_pole, degrees(asin(sin_span))).otherwise(180.0)


def find_nearby_pairs(
    earlier: DataFrame,
    later: DataFrame,
    radius_km: float,
    horizon: int,
    same: Sequence[str] = (),
    different: str | None = None,
) -> DataFrame:
    """Join each row `a` of `earlier` to every row `b` of `later` within `radius_km` and 0 to `horizon` after it.

    Both inputs need `timestamp`, `latitude` and `longitude`. Pairs must match on the `same` columns
    and differ on the `different` column. `later` is scanned twice, so it should be materialized.
    Each pair is returned once, with a `chord` length that increases with distance. Use
    `chord_to_arc_km` to convert it to kilometres.
    """
    grid = Grid(2 * radius_km, horizon)
    keys = [*same, *GRID_CELL_COLUMNS]
    vector = dict(zip(("_x", "_y", "_z"), unit_vector(position())))

    # Candidate pairs far outnumber input rows, so filter them with simple arithmetic on flat columns.
    def prefix_columns(df: DataFrame, side: str, columns: list[str]) -> DataFrame:
        return df.select(
            *keys, *(col(name).alias(f"{side}_{name}") for name in (*columns, *vector))
        )

    def to_struct(side: str, columns: list[str]) -> Column:
        return struct(*(col(f"{side}_{name}").alias(name) for name in columns)).alias(
            side
        )

    left = prefix_columns(
        grid.reach(earlier.withColumns(vector), radius_km), "a", earlier.columns
    )
    right = prefix_columns(grid.place(later.withColumns(vector)), "b", later.columns)
    entity_ids = (col(f"a_{different}"), col(f"b_{different}")) if different else None
    x, y, z = (col(f"a_{axis}") - col(f"b_{axis}") for axis in vector)
    chord = sqrt(x * x + y * y + z * z)
    within_horizon = elapsed_micros("a_timestamp", "b_timestamp").between(0, horizon)
    is_nearby = within_horizon & (
        chord <= 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    )
    pairs = sharded_join(left, right, keys, is_nearby, entity_ids)
    return pairs.select(
        to_struct("a", earlier.columns),
        to_struct("b", later.columns),
        chord.alias("chord"),
    )


def sharded_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    condition: Column,
    entity_ids: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Inner join on `keys` and `condition`, salting hot keys into shards of about `ROWS_PER_SHARD` right rows.

    The cost of a hot key is quadratic in its row count, which adaptive query execution cannot detect
    from input sizes. Its right rows are split into shards and its left rows are replicated to each.
    With `entity_ids`, one non-null column per side, only rows of different entities are joined.
    A key's most frequent entity then gets dedicated shards that its own left rows skip, so a device
    id that dominates a grid cell is not compared with itself.
    """
    left_id, right_id = entity_ids or (lit("probe"), lit("placed"))
    is_match = condition & (left_id != right_id)
    hot_keys = broadcast_if_small(
        materialize(_find_hot_keys(right.select(*keys, right_id.alias("_owner")), keys))
    )
    if hot_keys.isEmpty():
        return left.join(right.hint("merge"), keys).filter(is_match)

    top_id = col("_busiest")
    num_dedicated = col("_own_shards")
    num_shared = coalesce("_common_shards", lit(1))
    row_hash = xxhash64(*right.columns)
    salt = when(
        right_id == top_id, num_shared + pmod(row_hash, num_dedicated)
    ).otherwise(pmod(row_hash, num_shared))
    num_replicas = when(left_id != top_id, num_shared + num_dedicated).otherwise(
        num_shared
    )
    salted_right = right.join(hot_keys, keys, "left").select(
        *right.columns, salt.alias("_shard")
    )
    shards = explode(sequence(lit(0), num_replicas - 1)).alias("_shard")
    replicated_left = (
        left.join(hot_keys, keys, "left")
        .filter(num_replicas > 0)
        .select(*left.columns, shards)
    )
    return (
        replicated_left.join(salted_right.hint("merge"), [*keys, "_shard"])
        .filter(is_match)
        .drop("_shard")
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys exceeding `ROWS_PER_SHARD`, with the top entity and the shard counts for it and for the rest."""
    total_rows = F.sum("count")
    top = F.max(struct("count", "_owner"))
    key_counts = (
        df.groupBy(*keys, "_owner")
        .count()
        .groupBy(keys)
        .agg(total_rows.alias("rows"), top.alias("top"))
    )
    return key_counts.filter(col("rows") > ROWS_PER_SHARD).select(
        *keys,
        col("top._owner").alias("_busiest"),
        ceil(col("top.count") / ROWS_PER_SHARD).alias("_own_shards"),
        ceil((col("rows") - col("top.count")) / ROWS_PER_SHARD).alias("_common_shards"),
    )
