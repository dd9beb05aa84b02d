"""Rewrite range predicates as equi-joins on segment tree nodes, so they can be pre-aggregated.

The distinct bounds of all ranges split the number line into elementary intervals (*slots*), which are the
leaves of a segment tree. A range decomposes into a few disjoint nodes, its *cover*; a value has one node per
level, its leaf-to-root *path*. A value is in a range if and only if the path and the cover share a node, and
they never share more than one. Per-node aggregates therefore sum to exact totals without a range join.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from studyfacts.functions import sql
from studyfacts.functions.sql import literal
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import join_evenly
from studyfacts.scratch import checkpoint

# Tie-break order: a value sorts after an equal lower bound and before an equal upper bound.
_FLOOR, _VALUE, _CEILING = -1, 0, 1


class _AxisColumn(NamedTuple):
    """A numeric column with its axis and its role: lower bound, value or upper bound."""

    axis: str
    column: str
    side: int

    @property
    def number(self) -> str:
        return f"nanvl(double({self.column}), NULL)"


class AxisColumns(NamedTuple):
    """Column names for one axis: the inclusive range bounds (null means unbounded) and the point value."""

    low: str
    high: str
    value: str


class Grid:
    """A range index with one ``Axis`` per named ``AxisColumns``.

    ``spans`` is ``ranges`` with each pair of bounds replaced by ``<axis>_span``, a struct of its ``first`` and
    ``last`` slot. Slots are assigned by a single distributed sort of the distinct values of all axes, including
    those of ``points`` if provided. ``row_id`` identifies the rows of a table and is used to salt joins on
    heavily skewed values.
    """

    def __init__(
        self,
        ranges: DataFrame,
        row_id: str,
        points: DataFrame | None = None,
        **axis_columns: AxisColumns,
    ):
        self._values = {
            f"{axis}_slot": _AxisColumn(axis, cols.value, _VALUE)
            for axis, cols in axis_columns.items()
        }
        bound_cols = {
            f"{column}_slot": _AxisColumn(axis, column, side)
            for axis, cols in axis_columns.items()
            for column, side in [(cols.low, _FLOOR), (cols.high, _CEILING)]
        }
        values_df = _unpivot_axis_values(ranges, bound_cols)
        if points is not None:
            values_df = values_df.union(_unpivot_axis_values(points, self._values))
        self._points = points
        self._slots = _assign_slots(values_df)

        bound_count_exprs = (
            f"count_if(axis = {literal(axis)} AND side != {_VALUE})"
            for axis in axis_columns
        )
        self._size, *bound_counts = self._slots.selectExpr(
            "count(*)", *bound_count_exprs
        ).first()
        self.axes = {
            axis: Axis(count) for axis, count in zip(axis_columns, bound_counts)
        }
        span_exprs = (
            f"{self.axes[axis].span(f'{cols.low}_slot', f'{cols.high}_slot')} AS {axis}_span"
            for axis, cols in axis_columns.items()
        )
        slotted_df = _join_slots(ranges, bound_cols, self._slots, row_id, self._size)
        self.spans = slotted_df.selectExpr("*", *span_exprs).drop(
            *bound_cols, *(col.column for col in bound_cols.values())
        )

    def with_slots(self, points: DataFrame, row_id: str) -> DataFrame:
        """Add ``<axis>_slot`` for each axis. Points not passed to the constructor need another sort with the bounds."""
        if points is self._points:
            return _join_slots(points, self._values, self._slots, row_id, self._size)
        slots_df = _assign_slots(
            _unpivot_axis_values(points, self._values).union(
                self._slots.filter(f"side != {_VALUE}").drop("slot")
            )
        )
        return _join_slots(points, self._values, slots_df, row_id, slots_df.count())


def _unpivot_axis_values(
    df: DataFrame, axis_cols: Mapping[str, _AxisColumn]
) -> DataFrame:
    structs = (
        sql.struct(axis=literal(col.axis), at=col.number, side=literal(col.side))
        for col in axis_cols.values()
    )
    return df.selectExpr(sql.rows(structs)).filter("at IS NOT NULL")


def _assign_slots(values_df: DataFrame) -> DataFrame:
    ranked_df = with_exclusive_running_sum(
        values_df.distinct(), "passed", "abs(side)", ["at", "side"], keys=["axis"]
    )
    return checkpoint(
        ranked_df.selectExpr(
            *values_df.columns, f"1 + passed + int(side = {_FLOOR}) AS slot"
        )
    )


def _join_slots(
    df: DataFrame,
    axis_cols: Mapping[str, _AxisColumn],
    slots_df: DataFrame,
    row_id: str,
    row_count: int,
) -> DataFrame:
    for name, col in axis_cols.items():
        lookup_df = slots_df.filter(
            f"axis = {literal(col.axis)} AND side = {col.side}"
        ).select("at", "slot")
        joined_df = join_evenly(
            df.selectExpr("*", f"{col.number} AS at"),
            lookup_df,
            ["at"],
            row_id,
            rows=row_count,
        )
        df = joined_df.selectExpr("* EXCEPT (at, slot)", f"coalesce(slot, 0) AS {name}")
    return df


class Axis:
    """A segment tree over the slots defined by ``num_bounds`` bounds.

    Slot 0 is reserved for null and NaN values, and only fully unbounded ranges include it.
    """

    def __init__(self, num_bounds: int):
        self._levels = (num_bounds + 1).bit_length()
        self._leaves = 2**self._levels

    @property
    def everything(self) -> str:
        """The span of a fully unbounded range."""
        return sql.struct(first="0L", last=f"{self._leaves - 1}L")

    def span(self, low_slot: str, high_slot: str) -> str:
        return sql.struct(
            first=f"if({high_slot} = 0, {low_slot}, greatest({low_slot}, 1))",
            last=f"if({high_slot} = 0, {self._leaves - 1}, {high_slot})",
        )

    def path(self, slot: str) -> str:
        """Return the array of nodes from ``slot`` up to the root. The root is node 1; node n has children 2n, 2n + 1."""
        leaf = f"{slot} + {self._leaves}"
        return sql.array(
            f"shiftright({leaf}, {level})" for level in range(self._levels + 1)
        )

    def cover(self, span: str, skip: int = 0) -> str:
        """Return the array of maximal nodes within ``span``, excluding its first ``skip`` slots. At most two per level."""
        start = f"(shiftright({span}.first + {self._leaves - 1 + skip}, level) + 1)"
        end = f"shiftright({span}.last + {self._leaves + 1}, level)"
        boundary_nodes = sql.array(
            [
                f"if({start} < {end} AND {start} % 2 = 1, {start}, NULL)",
                f"if({start} < {end} AND {end} % 2 = 1, {end} - 1, NULL)",
            ]
        )
        levels = f"sequence(0, {self._levels})"
        return f"array_compact(flatten(transform({levels}, level -> {boundary_nodes})))"

    def meeting_points(self, span: str, is_asking: bool) -> str:
        """Return the array of join keys for an interval overlap join. Set ``is_asking`` for the query side.

        A non-empty query span and a non-empty target span share exactly one key if they overlap, and none
        otherwise. Either the target starts within the query, or the query starts within the target after its
        first slot. Node IDs for the second case are negated to keep the two cases distinct.
        """
        path = self.path(f"{span}.first")
        positive_nodes, negated_nodes = (
            (self.cover(span), path) if is_asking else (path, self.cover(span, skip=1))
        )
        return f"concat({positive_nodes}, transform({negated_nodes}, node -> -node))"
