"""Numeric kernels that run in Python workers on Arrow batches of bounded size.

This module is pickled by value with the tasks that use it, so executors need numpy and pandas but not this package.
It must therefore not import anything from the package.
"""

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One-pass sums lose precision, so results this close to a threshold are recomputed with a two-pass algorithm.
_RECHECK_TOLERANCE = 1e-7
_RECHECK_BATCH_SIZE = 4096

_ROW_BATCH_SIZE = 256

# Matrix products of identical series can differ by floating-point error, so values are rounded for ranking.
RANKING_DIGITS = 12


def exponential_smoothing(values: Column, span: int) -> Column:
    """Compute the exponential moving averages of a numeric array, seeded with its first element."""

    @F.pandas_udf("array<double>")
    def compute_ema(arrays: pd.Series) -> pd.Series:
        return arrays.map(
            lambda array: pd.Series(array)
            .ewm(span=span, adjust=False)
            .mean()
            .to_numpy()
        )

    return compute_ema(values)


def hyperplane_signatures(
    days: Column, returns: Column, num_tables: int, num_bits: int, seed: int
) -> Column:
    """Compute ``num_tables`` random-hyperplane LSH signatures of ``num_bits`` bits each for a sparse vector.

    Each day's hyperplane coordinates are seeded by that day and ``seed``, so all tasks use the same hyperplanes.
    """

    @F.pandas_udf("array<bigint>")
    def compute_signatures(days: pd.Series, returns: pd.Series) -> pd.Series:
        calendar = np.unique(np.concatenate(days.to_numpy()))
        rngs = (np.random.default_rng([seed, int(day) % 2**32]) for day in calendar)
        planes = np.stack([rng.standard_normal(num_tables * num_bits) for rng in rngs])
        projections = [
            values @ planes[np.searchsorted(calendar, row_days)]
            for row_days, values in zip(days, returns)
        ]
        sign_bits = np.reshape(projections, (len(days), num_tables, num_bits)) > 0
        return pd.Series(list(sign_bits @ (1 << np.arange(num_bits))))

    return compute_signatures(days, returns)


def iter_complete_tiles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one DataFrame per tile. A tile's rows must be contiguous but may span batch boundaries."""
    chunks = (
        chunk
        for batch in batches
        for chunk in batch.groupby(["low_block", "high_block"], sort=False)
    )
    for _, tile_chunks in itertools.groupby(chunks, lambda chunk: chunk[0]):
        yield pd.concat([rows for _, rows in tile_chunks], ignore_index=True)


def nearest_in_tile(tile: pd.DataFrame, k: int, min_similarity: float) -> pd.DataFrame:
    """Find each ticker's top ``k`` peers in a tile of unit vectors by cosine similarity, breaking ties by name.

    Only tickers whose ``signatures`` match in at least one hash table are compared.
    """
    tile = tile.sort_values("stock_name")
    names, values, _, left, right = _unpack_tile(tile)
    similarities = np.full((len(left), len(right)), -np.inf)
    for signatures in np.stack(tile["signatures"].to_numpy(), axis=1):
        for rows, columns in _shared_buckets(signatures[left], signatures[right]):
            similarities[rows[:, None], columns] = (
                values[left[rows]] @ values[right[columns]].T
            )
    directions = [(left, right, similarities)]
    if np.array_equal(left, right):
        np.fill_diagonal(similarities, -np.inf)
    else:
        directions.append((right, left, similarities.T))
    results = []
    for queries, candidates, matrix in directions:
        rows, columns = _top_k_per_row(matrix, k, min_similarity)
        pairs = {
            "stock_name": names[queries[rows]],
            "peer_name": names[candidates[columns]],
        }
        results.append(pd.DataFrame(pairs | {"similarity": matrix[rows, columns]}))
    return pd.concat(results, ignore_index=True)


def links_in_tile(
    tile: pd.DataFrame, min_days: int, min_correlation: float
) -> pd.DataFrame:
    """Return each linked ticker's link count and the smallest name in its connected component within a tile."""
    names, values, present, left, right = _unpack_tile(tile)
    is_linked = _correlation_mask(
        values[left],
        present[left],
        values[right],
        present[right],
        min_days,
        min_correlation,
    )
    rows, columns = np.nonzero(is_linked & _distinct_pair_mask(left, right))
    endpoints = left[rows], right[columns]
    link_count = np.bincount(np.concatenate(endpoints), minlength=len(names))
    labels = np.arange(len(names))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        min_labels = np.minimum(labels[endpoints[0]], labels[endpoints[1]])
        for nodes in endpoints:
            np.minimum.at(labels, nodes, min_labels)
        labels = labels[labels]
    return pd.DataFrame(
        {"stock_name": names, "first_name": names[labels], "link_count": link_count}
    )[link_count > 0]


def _unpack_tile(tile: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Return a tile's sorted ticker names, returns matrix, 0/1 presence mask, and the row indices of each block.

    Days with only one ticker contribute to no pair and are dropped, so one very long history cannot inflate the matrix.
    """
    tile = tile.sort_values("stock_name")
    days, returns = (
        np.concatenate(tile[column].to_numpy()) for column in ("days", "returns")
    )
    calendar, ticker_counts = np.unique(days, return_counts=True)
    calendar = calendar[ticker_counts > 1]
    is_shared = np.isin(days, calendar)
    rows = np.repeat(np.arange(len(tile)), tile["days"].map(len))
    cells = rows[is_shared], np.searchsorted(calendar, days[is_shared])
    values, present = np.zeros((2, len(tile), len(calendar)))
    values[cells], present[cells] = returns[is_shared], 1
    left, right = (
        np.flatnonzero(tile["block"] == tile[side])
        for side in ("low_block", "high_block")
    )
    return tile["stock_name"].to_numpy(), values, present, left, right


def _shared_buckets(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the left and right indices of each signature that occurs on both sides."""
    shared = np.intersect1d(left, right)

    def get_bucket_indices(signatures: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(signatures, kind="stable")
        starts, ends = (
            np.searchsorted(signatures[order], shared, side)
            for side in ("left", "right")
        )
        return [order[start:end] for start, end in zip(starts, ends)]

    return zip(get_bucket_indices(left), get_bucket_indices(right))


def _top_k_per_row(
    similarities: np.ndarray, k: int, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` values at or above ``min_similarity``.

    Ties are broken by the lowest column index.
    """
    top_columns = np.full((len(similarities), k), -1)
    for start in range(0, len(similarities), _ROW_BATCH_SIZE):
        batch = np.ascontiguousarray(similarities[start : start + _ROW_BATCH_SIZE])
        scores = np.where(batch >= min_similarity, batch.round(RANKING_DIGITS), -np.inf)
        rows = np.arange(len(batch))
        for rank in range(k):
            columns = scores.argmax(axis=1)
            top_columns[start + rows, rank] = np.where(
                scores[rows, columns] > -np.inf, columns, -1
            )
            scores[rows, columns] = -np.inf
    return np.nonzero(top_columns >= 0)[0], top_columns[top_columns >= 0]


def _distinct_pair_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray | bool:
    """Mask out self-pairs and symmetric duplicates when a block is compared with itself."""
    return left[:, None] < right if np.array_equal(left, right) else True


def _distinct_calendars(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a presence mask and the inverse index mapping each input row to one of them."""
    packed = np.array(
        [row.tobytes() for row in np.packbits(present > 0, axis=1)], object
    )
    _, first_indices, inverse = np.unique(
        packed, return_index=True, return_inverse=True
    )
    return present[first_indices], inverse


def _correlation_mask(
    x: np.ndarray,
    has_x: np.ndarray,
    y: np.ndarray,
    has_y: np.ndarray,
    min_days: int,
    threshold: float,
) -> np.ndarray:
    """Flag the row pairs of ``x`` and ``y`` whose Pearson correlation on common days is at least ``threshold``.

    Five of the six sums need only the calendar from at least one side, so they are computed per distinct calendar.
    """
    (calendars_x, inverse_x), (calendars_y, inverse_y) = _distinct_calendars(
        has_x
    ), _distinct_calendars(has_y)
    with np.errstate(all="ignore"):
        num_days = (calendars_x @ calendars_y.T)[inverse_x][:, inverse_y]
        sum_x = (x @ calendars_y.T)[:, inverse_y]
        sum_y = (calendars_x @ y.T)[inverse_x]
        sum_sq_x = ((x * x) @ calendars_y.T)[:, inverse_y]
        sum_sq_y = (calendars_x @ (y * y).T)[inverse_x]
        sq_dev_x = sum_sq_x - sum_x * sum_x / num_days
        sq_dev_y = sum_sq_y - sum_y * sum_y / num_days
        correlation = (
            (x @ y.T - sum_x * sum_y / num_days) / np.sqrt(sq_dev_x) / np.sqrt(sq_dev_y)
        )
        is_reliable = (sq_dev_x > _RECHECK_TOLERANCE * sum_sq_x) & (
            sq_dev_y > _RECHECK_TOLERANCE * sum_sq_y
        )
        is_reliable &= np.abs(correlation - threshold) > _RECHECK_TOLERANCE
        is_eligible = (num_days >= min_days) & (sum_sq_x != 0) & (sum_sq_y != 0)
        rows, columns = np.nonzero(is_eligible & ~is_reliable)
        for start in range(0, len(rows), _RECHECK_BATCH_SIZE):
            i, j = (
                rows[start : start + _RECHECK_BATCH_SIZE],
                columns[start : start + _RECHECK_BATCH_SIZE],
            )
            overlap = has_x[i] * has_y[j] > 0
            correlation[i, j] = (
                _center_and_normalize(x[i], overlap)
                * _center_and_normalize(y[j], overlap)
            ).sum(axis=1)
        return is_eligible & (correlation >= threshold)


def _center_and_normalize(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-center and L2-normalize each row's values selected by ``mask``, returning NaN if they are all equal."""
    shifted = np.where(
        mask, values - values.min(axis=1, where=mask, initial=np.inf, keepdims=True), 0
    )
    shifted /= shifted.max(axis=1, keepdims=True)
    deviations = np.where(
        mask, shifted - shifted.mean(axis=1, where=mask, keepdims=True), 0
    )
    return deviations / np.linalg.norm(deviations, axis=1, keepdims=True)
