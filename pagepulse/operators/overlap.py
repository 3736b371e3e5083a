"""Pairwise item co-occurrence counts, computed with a matrix product instead of a self-join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.session import register_module_by_value

register_module_by_value(__name__)

# Items per dimension of each dense matrix product. Bounds task memory regardless of the total item count.
TILE_SIZE = 512


def count_shared_owners(
    memberships: DataFrame, owner_col: str, item_col: str
) -> DataFrame:
    """Count the common owners of each pair ``item_a <= item_b`` as ``shared``. Items must be strings.

    An item paired with itself gives its total owner count. Owners with identical item sets are collapsed into one
    weighted row of an incidence matrix. Each task computes the Gram matrix of its rows and Spark sums the partial
    results, so per-owner pairs are never emitted. Best suited to data with far fewer items than owners.
    """
    item_sets = (
        memberships.dropna(subset=item_col)
        .groupBy(owner_col)
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
    )
    partial_counts = (
        item_sets.groupBy("items")
        .count()
        .mapInArrow(_count_cooccurrences, "item_a string, item_b string, shared long")
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("shared").alias("shared")
    )


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat_items = batch["items"].flatten()
        weights = batch["count"].to_numpy()
        items = pc.unique(flat_items).sort()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
        )
        tile_ids, offsets = np.divmod(
            pc.index_in(flat_items, items).to_numpy(), TILE_SIZE
        )
        tiles = [
            (row_indices[tile_ids == tile_id], offsets[tile_ids == tile_id])
            for tile_id in np.unique(tile_ids)
        ]
        for left, right in zip(*np.triu_indices(len(tiles))):
            common_rows = np.intersect1d(tiles[left][0], tiles[right][0])
            product = (
                _incidence_matrix(*tiles[left], common_rows).T * weights[common_rows]
            ) @ _incidence_matrix(*tiles[right], common_rows)
            a, b = np.nonzero(np.triu(product) if left == right else product)
            pairs = {
                "item_a": items.take(a + left * TILE_SIZE),
                "item_b": items.take(b + right * TILE_SIZE),
            }
            yield pa.record_batch({**pairs, "shared": product[a, b].astype(np.int64)})


def _incidence_matrix(
    row_indices: np.ndarray, offsets: np.ndarray, selected_rows: np.ndarray
) -> np.ndarray:
    """Build the dense binary incidence matrix for one tile, restricted to ``selected_rows``."""
    matrix = np.zeros((len(selected_rows), offsets.max() + 1))
    is_selected = np.isin(row_indices, selected_rows)
    matrix[
        np.searchsorted(selected_rows, row_indices[is_selected]), offsets[is_selected]
    ] = 1
    return matrix
