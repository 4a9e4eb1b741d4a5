"""Douglas-Peucker line simplification over a table of many lines."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hypot,
    max_by,
    row_number,
    sequence,
    struct,
    try_divide,
)

from roadlake.functions.columns import clamp, floor_div
from roadlake.operators.frames import union_by_name
from roadlake.sources.scratch import materialize

# The task code travels with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VERTEX_COLUMNS = ("place", "latitude", "longitude")
# Past this depth a stretch is cut in the middle, since a spiral would lose only one vertex to each cut.
_MAX_EXACT_SPLIT_DEPTH = 24


def simplify_lines(
    vertices: DataFrame, line: Sequence[str], tolerance: float, piece_size: int = 50_000
) -> DataFrame:
    """The vertices that Douglas-Peucker keeps of each line, with degrees taken as plane coordinates.

    `place` numbers a line's vertices from 0. A task gets at most `piece_size` of one line. A longer
    line first takes the method's own steps as aggregations: it is cut at its farthest vertex until
    every piece fits or is straight.
    """
    vertices = materialize(vertices.withColumn("_lot", floor_div("place", piece_size)))
    if vertices.filter("_lot > 0").isEmpty():
        return _simplify_pieces(vertices.drop("_lot"), line, tolerance)

    def within(stretches: DataFrame) -> DataFrame:
        lots = sequence(
            floor_div("_a.place", piece_size), floor_div("_b.place", piece_size)
        )
        inside = vertices.join(
            stretches.withColumn("_lot", explode(lots)), [*line, "_lot"]
        )
        return inside.filter(col("place").between(col("_a.place"), col("_b.place")))

    vertex = struct(*_VERTEX_COLUMNS)
    is_long = col("_b.place") - col("_a.place") >= piece_size
    off_centre = F.abs(2 * col("place") - col("_a.place") - col("_b.place"))
    stretches, pieces = (
        vertices.groupBy(*line).agg(
            F.min(vertex).alias("_a"), F.max(vertex).alias("_b")
        ),
        [],
    )
    for depth in count():
        pieces.append(stretches.filter(~is_long))
        if stretches.filter(is_long).isEmpty():
            break
        measured = within(stretches.filter(is_long)).withColumn(
            "_distance", _distance_from_chord()
        )
        merit = (
            struct("_distance", -off_centre)
            if depth < _MAX_EXACT_SPLIT_DEPTH
            else -off_centre
        )
        bent = (F.max("_distance") > tolerance).alias("bent")
        cuts = materialize(
            measured.groupBy(*line, "_a", "_b").agg(
                bent, max_by(vertex, merit).alias("cut")
            )
        )
        pieces.append(cuts.filter("NOT bent").drop("bent", "cut"))
        stretches = cuts.filter("bent").selectExpr(
            *line, "stack(2, _a, cut, cut, _b) AS (_a, _b)"
        )
    # A piece that is still long is straight, so only its ends are needed.
    needed = within(materialize(union_by_name(pieces))).filter(
        ~is_long | expr("place IN (_a.place, _b.place)")
    )
    columns = [name for name in vertices.columns if name != "_lot"]
    kept = _simplify_pieces(
        needed.select(*columns, col("_a.place").alias("_piece")),
        [*line, "_piece"],
        tolerance,
    )
    return kept.drop("_piece").distinct()


def _distance_from_chord() -> Column:
    """How far the row's vertex is from the segment between `_a` and `_b`."""
    y, x = (col(axis) - col(f"_a.{axis}") for axis in _VERTEX_COLUMNS[1:])
    rise, run = (col(f"_b.{axis}") - col(f"_a.{axis}") for axis in _VERTEX_COLUMNS[1:])
    along = clamp(try_divide(x * run + y * rise, run * run + rise * rise), 0, 1)
    return hypot(x - along * run, y - along * rise)


def _simplify_pieces(
    vertices: DataFrame, piece: Sequence[str], tolerance: float
) -> DataFrame:
    opens = row_number().over(Window.partitionBy(*piece).orderBy("place")) == 1
    marked = vertices.withColumn("_opens", opens).sortWithinPartitions(*piece, "place")
    return marked.mapInArrow(
        partial(_simplify_batches, tolerance=tolerance), marked.schema
    ).drop("_opens")


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify the complete lines of each batch and hold back the last, which may go on in the next."""
    unfinished = None
    for batch in batches:
        if unfinished is not None:
            batch = pa.concat_batches([unfinished, batch])
        cut = np.flatnonzero(batch["_opens"].to_numpy(zero_copy_only=False))[-1]
        unfinished = batch.slice(cut)
        if cut:
            yield _simplify(batch.slice(0, cut), tolerance)
    if unfinished is not None:
        yield _simplify(unfinished, tolerance)


def _simplify(lines: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    """Split all open stretches of all lines at their farthest vertex at once, until none is too far."""
    points = lines["longitude"].to_numpy() + 1j * lines["latitude"].to_numpy()
    opens = lines["_opens"].to_numpy(zero_copy_only=False)
    keep = opens | np.append(opens[1:], True)
    undecided = np.flatnonzero(~keep)
    while undecided.size:
        kept = np.flatnonzero(keep)
        after = np.searchsorted(kept, undecided)
        distance = _segment_distance(
            points[undecided], points[kept[after - 1]], points[kept[after]]
        )
        _, starts, stretch = np.unique(after, return_index=True, return_inverse=True)
        worst = np.maximum.reduceat(distance, starts)[stretch]
        farthest = np.flatnonzero((distance == worst) & (worst > tolerance))
        keep[
            undecided[farthest[np.unique(stretch[farthest], return_index=True)[1]]]
        ] = True
        undecided = undecided[(worst > tolerance) & ~keep[undecided]]
    return lines.filter(keep)


def _segment_distance(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Distances to segments in the complex plane; a segment may have no length."""
    offset, direction = point - start, end - start
    along = np.divide(
        offset, direction, out=np.zeros_like(offset), where=direction != 0
    ).real
    return np.abs(offset - np.clip(along, 0, 1) * direction)
