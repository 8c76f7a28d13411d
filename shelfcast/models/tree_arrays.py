"""Decision trees stored as NumPy arrays for vectorized batch scoring within a task.

A forest has thousands of branches, too many for Spark to compile into one expression. This module
has no intra-package imports so that it can be shipped to executors with a task.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BITS = 64
# Above these limits, leaf masks are slower or use more memory than tree traversal.
_MOST_MASK_WORDS_PER_TREE = 16
_MAX_MASK_BYTES = 16 << 20
# Chunk size in rows times trees, small enough to fit in the CPU cache.
_CHUNK_CELLS = 32_768
# Filtering out rows that have reached a leaf costs more than a traversal step, so batch the steps.
_STEPS_PER_BATCH = 5
# A step costs more for a run of rows than for one row, so short runs are traversed row by row.
_MIN_ROWS_PER_RUN = 8


class TreeArrays:
    """Flattened node arrays for a set of trees. Nodes deeper than ``max_depth`` are ignored."""

    def __init__(
        self,
        trees: pa.ListArray,
        feature_names: Sequence[str],
        max_depth: int | None = None,
    ) -> None:
        nodes = trees.flatten()
        sizes = trees.value_lengths().to_numpy()
        self.roots = np.cumsum(sizes) - sizes
        self.feature_count = len(feature_names)
        self.feature = _to_filled_numpy(
            pc.index_in(nodes.field("feature"), pa.array(feature_names)), -1
        )
        self.threshold = _to_filled_numpy(nodes.field("threshold"), 0.0)
        child_indices = [
            _to_filled_numpy(nodes.field(side), 0)
            for side in ("left_child", "right_child")
        ]
        self.children = (
            np.column_stack(child_indices) + np.repeat(self.roots, sizes)[:, None]
        )
        # The extra entry is for sentinel node -1, which means "no leaf".
        self.share = np.append(_to_filled_numpy(nodes.field("sale_share"), 0.0), 0.0)

        self.forks_by_depth, leaves, level_nodes = [], [], self.roots
        while len(level_nodes):
            if len(self.forks_by_depth) == max_depth:
                self.feature[level_nodes] = -1
            is_split = self.feature[level_nodes] >= 0
            leaves.append(level_nodes[~is_split])
            self.forks_by_depth.append(level_nodes[is_split])
            level_nodes = self.children[level_nodes[is_split]].ravel()
        leaves = np.sort(np.concatenate(leaves))
        # Leaves point to themselves so that extra traversal steps are no-ops.
        self.children[leaves] = leaves[:, None]
        self._masks = _LeafMasks.if_small(self, leaves)
        self._credits = None

    def share_sums(self, rows: np.ndarray) -> np.ndarray:
        """Sum the leaf sale probabilities across trees for each feature row."""
        return self.leaf_sums(rows, self.share)

    def leaf_sums(self, rows: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        """Sum ``node_values`` over the leaves that each feature row reaches."""

        def sum_in_chunks(
            rows: np.ndarray,
            find_leaves: Callable,
            values: np.ndarray,
            cells: int = _CHUNK_CELLS,
        ) -> np.ndarray:
            chunks = np.array_split(rows, len(rows) * len(self.roots) // cells + 1)
            return np.concatenate(
                [values[find_leaves(chunk)].sum(axis=1) for chunk in chunks]
            )

        if masks := self._masks:
            return sum_in_chunks(
                masks.intervals(rows), masks.leaves, node_values[masks.leaf_of_bit]
            )
        if len(_find_run_starts(rows)) * _MIN_ROWS_PER_RUN < len(rows):
            return sum_in_chunks(
                rows, self._walk_runs, node_values, _CHUNK_CELLS * _MIN_ROWS_PER_RUN
            )
        return sum_in_chunks(rows, self._walk, node_values)

    def path_credits(self) -> np.ndarray:
        """Return feature contributions to the sale probability along the path to each node."""
        if self._credits is None:
            self._credits = self._add_up_credits()
        return self._credits

    def _add_up_credits(self) -> np.ndarray:
        contributions = np.zeros((len(self.share), self.feature_count))
        for parents in self.forks_by_depth:
            for children in self.children[parents].T:
                contributions[children] = contributions[parents]
                contributions[children, self.feature[parents]] += (
                    self.share[children] - self.share[parents]
                )
        return contributions

    def _walk(self, rows: np.ndarray) -> np.ndarray:
        """Find each row's leaf in each tree using a vectorized, level-by-level traversal."""
        values = rows.ravel()
        row_offsets = np.tile(
            np.arange(0, len(values), self.feature_count), len(self.roots)
        )
        leaves = nodes = np.repeat(self.roots, len(rows))
        active = np.arange(len(leaves))
        while len(active):
            for _ in range(_STEPS_PER_BATCH):
                feature_values = values.take(row_offsets + self.feature.take(nodes))
                nodes = self.children.take(
                    2 * nodes + (feature_values > self.threshold.take(nodes))
                )
            leaves[active] = nodes
            non_leaf = np.flatnonzero(self.feature.take(nodes) >= 0)
            active = active[non_leaf]
            nodes = nodes[non_leaf]
            row_offsets = row_offsets[non_leaf]
        return np.ascontiguousarray(leaves.reshape(len(self.roots), len(rows)).T)

    def _walk_runs(self, rows: np.ndarray) -> np.ndarray:
        """Like ``_walk``, but traverse whole runs, splitting any run that spans a threshold."""
        values = rows.ravel()
        starts = _find_run_starts(rows)
        lengths = np.diff(starts, append=len(rows))
        ids, ranks = np.unique(rows[:, 0], return_inverse=True)
        run_keys = np.repeat(np.arange(len(starts)) * len(ids), lengths)
        row_keys = run_keys + ranks
        nodes = np.repeat(self.roots, len(starts))
        first, last = (
            np.tile(bounds, len(self.roots))
            for bounds in (starts, starts + lengths - 1)
        )
        for _ in self.forks_by_depth[1:]:
            feature = self.feature.take(nodes)
            threshold = self.threshold.take(nodes)
            goes_right = values.take(first * self.feature_count + feature) > threshold
            split_runs = np.flatnonzero(
                (feature == 0) & ~goes_right & (rows[last, 0] > threshold)
            )
            split_ranks = ids.searchsorted(threshold[split_runs], "right")
            right_starts = row_keys.searchsorted(
                run_keys[last[split_runs]] + split_ranks
            )
            nodes = self.children.take(
                np.append(2 * nodes + goes_right, 2 * nodes[split_runs] + 1)
            )
            first = np.append(first, right_starts)
            last = np.append(last, last[split_runs])
            last[split_runs] = right_starts - 1
        order = np.argsort(self.roots.searchsorted(nodes, "right") * len(rows) + first)
        leaves = np.repeat(nodes[order], (last - first + 1)[order])
        return np.ascontiguousarray(leaves.reshape(len(self.roots), len(rows)).T)


class _LeafMasks:
    """Branchless leaf lookup based on QuickScorer (Lucchese et al., SIGIR 2015).

    A feature's thresholds divide its range into intervals, each with a bitmask of reachable
    leaves. ANDing a row's masks yields one set bit per tree. A word holds up to 64 leaves from a
    single tree. Features with few intervals are grouped, and their combined masks are precomputed
    for every combination of intervals, so each row needs only one mask lookup per group.
    """

    @classmethod
    def if_small(cls, trees: TreeArrays, leaves: np.ndarray) -> "_LeafMasks | None":
        leaves_by_tree = np.split(leaves, np.searchsorted(leaves, trees.roots[1:]))
        padded = [
            np.pad(ids, (0, -len(ids) % _WORD_BITS), constant_values=-1)
            for ids in leaves_by_tree
        ]
        words = np.concatenate(padded).reshape(-1, _WORD_BITS)
        cuts = [
            np.unique(trees.threshold[trees.feature == f])
            for f in range(trees.feature_count)
        ]
        within_limits = (
            len(words) <= _MOST_MASK_WORDS_PER_TREE * len(trees.roots)
            and sum(map(len, cuts)) * len(words) * 8 <= _MAX_MASK_BYTES
        )
        return cls(trees, words, cuts) if within_limits else None

    def __init__(
        self, trees: TreeArrays, words: np.ndarray, cuts: list[np.ndarray]
    ) -> None:
        lower_bounds = np.full((len(trees.share), trees.feature_count), -np.inf)
        upper_bounds = lower_bounds.copy()
        upper_bounds[trees.roots] = np.inf
        for parents in trees.forks_by_depth:
            features = trees.feature[parents]
            thresholds = trees.threshold[parents]
            left, right = trees.children[parents].T
            lower_bounds[left] = lower_bounds[right] = lower_bounds[parents]
            upper_bounds[left] = upper_bounds[right] = upper_bounds[parents]
            upper_bounds[left, features] = np.minimum(
                upper_bounds[parents, features], thresholds
            )
            lower_bounds[right, features] = np.maximum(
                lower_bounds[parents, features], thresholds
            )

        tables = []
        for feature, feature_cuts in enumerate(cuts):
            ends = np.append(feature_cuts, np.inf)[:, None]
            low = lower_bounds[words.ravel(), feature]
            high = upper_bounds[words.ravel(), feature]
            reachable = np.packbits(
                (low < ends) & (ends <= high), axis=1, bitorder="little"
            )
            tables.append(reachable.view("<u8"))
        self._cuts = cuts
        self._groups = _groups_within(
            [len(table) for table in tables], _CHUNK_CELLS // len(words)
        )
        self._tables = [
            reduce(_intersect_mask_pairs, [tables[f] for f in group])
            for group in self._groups
        ]
        self.leaf_of_bit = np.pad(words, ((0, 0), (0, 1)), constant_values=-1).ravel()
        self._word_starts = np.arange(len(words)) * (_WORD_BITS + 1)

    def intervals(self, rows: np.ndarray) -> np.ndarray:
        """Return the combined interval index for each row and feature group."""
        indices = np.zeros((len(self._groups), len(rows)), dtype=np.intp)
        for group_indices, group in zip(indices, self._groups):
            for feature in group:
                group_indices *= len(self._cuts[feature]) + 1
                group_indices += np.searchsorted(self._cuts[feature], rows[:, feature])
        return indices.T

    def leaves(self, intervals: np.ndarray) -> np.ndarray:
        """Return each row's leaf in each word as an index into ``leaf_of_bit``.

        The index maps to sentinel node -1 if the leaf is in another word of the same tree.
        """
        masks = self._tables[0].take(intervals[:, 0], axis=0)
        for table, interval in zip(self._tables[1:], intervals.T[1:]):
            masks &= table.take(interval, axis=0)
        masks -= 1
        return self._word_starts + np.bitwise_count(masks)


def forecast_probabilities(
    trees: TreeArrays,
    starts: Sequence[pa.Array],
    horizon_days: int,
    lag_windows: Sequence[int],
    sale_threshold: float,
) -> np.ndarray:
    """Forecast sale probabilities recursively, feeding each prediction into the next day's lags.

    ``starts`` holds three arrays: product IDs, forecast origin dates and their sale bitmasks.
    """
    product_ids, days, bitmasks = map(np.asarray, starts)
    probabilities = np.empty((len(product_ids), horizon_days))
    origins, origin_indices = np.unique(days, return_inverse=True)
    for step in range(horizon_days):
        calendar = _calendar_features(origins + step + 1)[origin_indices]
        lags = [
            np.bitwise_count(bitmasks & ((1 << window) - 1)) for window in lag_windows
        ]
        rows = np.column_stack([product_ids.astype(float), calendar, *lags])
        run_order = np.lexsort([product_ids, *lags, origin_indices])
        probabilities[run_order, step] = trees.share_sums(rows[run_order]) / len(
            trees.roots
        )
        bitmasks = (bitmasks << 1) | (probabilities[:, step] > sale_threshold)
    return probabilities


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _groups_within(interval_counts: Sequence[int], limit: int) -> list[list[int]]:
    """Greedily group features, allowing at most ``limit`` interval combinations per group.

    A feature that exceeds the limit by itself gets its own group.
    """
    groups = []
    for feature in np.argsort(interval_counts)[::-1]:
        for group in groups:
            if math.prod(interval_counts[f] for f in (*group, feature)) <= limit:
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups


def _intersect_mask_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the bitwise AND of every pair of masks from ``first`` and ``second``."""
    return (first[:, None] & second).reshape(-1, first.shape[1])


def _find_run_starts(rows: np.ndarray) -> np.ndarray:
    """Return the start index of each run.

    A *run* is a sequence of consecutive rows that differ only in a non-decreasing first feature.
    """
    continues_run = np.zeros(len(rows), dtype=bool)
    continues_run[1:] = (rows[1:, 0] >= rows[:-1, 0]) & (
        rows[1:, 1:] == rows[:-1, 1:]
    ).all(axis=1)
    return np.flatnonzero(~continues_run)


def _calendar_features(days: np.ndarray) -> np.ndarray:
    years = days.astype("datetime64[Y]")
    months = days.astype("datetime64[M]")
    weekday = (days - np.datetime64("1970-01-05")).astype(int) % 7
    day_of_year = (days - years).astype(int) + 1
    return np.column_stack(
        [
            years.astype(int) + 1970,
            months.astype(int) % 12 + 1,
            day_of_year,
            weekday,
            weekday >= 5,
        ]
    )


def _to_filled_numpy(values: pa.Array, default: float) -> np.ndarray:
    return values.fill_null(default).to_numpy(zero_copy_only=False, writable=True)
