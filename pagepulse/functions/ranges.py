"""Dyadic interval decomposition for rewriting range joins as equi-joins.

A block ``(level, index)`` contains the integers ``p`` with ``p >> level == index``. A point belongs to one
block per level, and any range is the disjoint union of at most two blocks per level. A point is
therefore in a range if and only if they share a block, in which case they share exactly one. The cost
of a range is logarithmic in its length, so even ranges that span centuries are cheap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _levels(num_levels: int) -> Column:
    return F.sequence(F.lit(0), F.lit(num_levels - 1))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _block_struct(level: Column, index: Column) -> Column:
    return F.struct(level.alias("level"), index.alias("index"))


def point_to_blocks(point: Column, num_levels: int) -> Column:
    """Return an array of the blocks containing the point, one per level."""
    return F.transform(
        _levels(num_levels),
        lambda level: _block_struct(level, _shift_right(point, level)),
    )


def range_to_blocks(start: Column, end: Column, num_levels: int) -> Column:
    """Decompose the inclusive range ``start..end`` into an array of blocks.

    The range must be shorter than ``2 ** num_levels``. The array is empty if the range is reversed or a bound is null.
    """

    def get_boundary_blocks(level: Column) -> Column:
        low = -_shift_right(-start, level)
        high = _shift_right(end + 1, level)
        return F.array(
            F.when((low < high) & (low.bitwiseAND(1) == 1), _block_struct(level, low)),
            F.when(
                (low < high) & (high.bitwiseAND(1) == 1), _block_struct(level, high - 1)
            ),
        )

    return F.array_compact(
        F.flatten(F.transform(_levels(num_levels), get_boundary_blocks))
    )
