"""Recursive calculations over return series that Spark's window functions cannot express.

Each function runs inside ``mapInArrow`` on rows partitioned by symbol and sorted by date, with the
columns ``day_return``, ``position`` (1-based) and ``records``. A full series never has to fit in
memory: updates are vectorized across all series in a batch, one NumPy step per position, and the
state of the last series is carried over to the next batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

# Rows per chunk, sized so that the state of all series in a chunk fits in the CPU cache.
_CHUNK_ROWS = 8_192


def _run_recursion(
    batches: Batches,
    start: Callable[[pa.RecordBatch], np.ndarray],
    step: Callable[[np.ndarray, np.ndarray], np.ndarray | None],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Apply a recursive state update to every series.

    ``start(first_rows)`` returns the initial state, with one entry per series.
    ``step(state, returns)`` updates it in place and may return one value per series. For each
    chunk, yield its rows, the per-row outputs, the index of each series' last row, and the state
    after that row.
    """
    carryover_state = None
    chunks = (
        batch.slice(chunk_start, _CHUNK_ROWS)
        for batch in batches
        for chunk_start in range(0, len(batch), _CHUNK_ROWS)
    )
    for chunk in chunks:
        returns = chunk["day_return"].to_numpy()
        positions = chunk["position"].to_numpy()
        start_indices = np.union1d([0], np.flatnonzero(positions == 1))
        lengths = np.diff(start_indices, append=len(chunk))
        # Sort by descending length so the active series always form a contiguous prefix.
        order = np.argsort(-lengths)
        start_indices = start_indices[order]
        lengths = lengths[order]
        state = start(chunk.take(start_indices))
        if positions[0] > 1:
            state[start_indices.argmin()] = carryover_state
        outputs = np.empty(len(chunk))
        for offset, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            row_indices = start_indices[:num_active] + offset
            if (values := step(state[:num_active], returns[row_indices])) is not None:
                outputs[row_indices] = values
        carryover_state = state[start_indices.argmax()].copy()
        yield chunk, outputs, start_indices + lengths - 1, state


def _select_best_candidates(
    batches: Batches,
    start: Callable[[pa.RecordBatch], np.ndarray],
    step: Callable[[np.ndarray, np.ndarray], None],
    param_grid: dict[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Select the candidate parameters with the lowest mean loss for each series.

    Yield each series' last row with those parameters, their mean ``loss`` and their next forecast
    (``outlook``). For each series and candidate, the first two state entries must be the
    cumulative loss and the current forecast.
    """
    for chunk, _, end_indices, state in _run_recursion(batches, start, step):
        counts = chunk["records"].to_numpy()[end_indices]
        completed = np.flatnonzero(chunk["position"].to_numpy()[end_indices] == counts)
        best = state[completed, 0].argmin(axis=1)
        columns = {name: values[best] for name, values in param_grid.items()}
        columns |= {
            "loss": state[completed, 0, best] / counts[completed],
            "outlook": state[completed, 1, best],
        }
        result = chunk.take(end_indices[completed])
        for name, values in columns.items():
            result = result.append_column(name, pa.array(values))
        yield result


def smooth_returns(batches: Batches, weight: float) -> Iterator[pa.RecordBatch]:
    """Add ``smoothed_return``, an exponential moving average initialized to the first return."""

    def init_state(first_rows: pa.RecordBatch) -> np.ndarray:
        return first_rows["day_return"].to_numpy().copy()

    def update_state(level: np.ndarray, returns: np.ndarray) -> np.ndarray:
        level += weight * (returns - level)
        return level

    for chunk, levels, _, _ in _run_recursion(batches, init_state, update_state):
        yield chunk.append_column("smoothed_return", pa.array(levels))


def grid_search_smoothing(
    batches: Batches, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Find the weight minimizing one-step-ahead squared error per series; forecasts start at 0."""

    def init_state(first_rows: pa.RecordBatch) -> np.ndarray:
        return np.zeros((len(first_rows), 2, len(weights)))

    def update_state(state: np.ndarray, returns: np.ndarray) -> None:
        error = returns[:, None] - state[:, 1]
        state[:, 0] += error * error
        state[:, 1] += weights * error

    return _select_best_candidates(
        batches, init_state, update_state, {"weight": weights}
    )


def grid_search_garch(
    batches: Batches, alpha: np.ndarray, beta: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Find the GARCH(1,1) pair minimizing Gaussian loss per series, given ``long_run_variance``."""

    def init_state(first_rows: pa.RecordBatch) -> np.ndarray:
        long_run_var = first_rows["long_run_variance"].to_numpy()[:, None] * np.ones(
            len(alpha)
        )
        return np.stack(
            [
                np.zeros_like(long_run_var),
                long_run_var,
                long_run_var * (1 - alpha - beta),
            ],
            axis=1,
        )

    def update_state(state: np.ndarray, returns: np.ndarray) -> None:
        loss = state[:, 0]
        variance = state[:, 1]
        omega = state[:, 2]
        squared_returns = np.square(returns)[:, None]
        loss += np.log(variance) + squared_returns / variance
        variance *= beta
        variance += omega + alpha * squared_returns

    return _select_best_candidates(
        batches, init_state, update_state, {"alpha": alpha, "beta": beta}
    )
