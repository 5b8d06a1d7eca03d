"""Exchange clustering of bigram counts (Kneser and Ney, 1993), distributed as in Uszkoreit and Brants (2008).

The clustered items are called *units* and have integer ids. A unit's contexts are its left and right neighbours with
their counts, keyed by `(unit * 2 + side) * n_units + neighbour` so that sorting groups them by unit.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import to_list_array, run_offsets, sum_counts_by_key
from tillcast.llm.tasks import Batches
from tillcast.sources.workspace import materialize, release_materialized

CONTEXTS_SCHEMA = "shard long, keys array<long>, counts array<long>"
SHARD_CONTEXTS = 2_000_000
MAX_BUFFERED_BIGRAMS = 1_000_000
SEED_UNITS = 512
SEED_SWEEPS = 8


@dataclass(frozen=True)
class Clustering:
    """Each unit's class assignment and the matrix of class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def information(self) -> float:
        """The mutual information of adjacent classes in nats, which the exchange algorithm maximises."""
        total = max(self.transitions.sum(), 1.0)
        marginal_terms = (
            _entropy_term(self.transitions.sum(axis=0)).sum()
            + _entropy_term(self.transitions.sum(axis=1)).sum()
        )
        return (
            _entropy_term(self.transitions).sum() - marginal_terms
        ) / total + np.log(total)


def shard_bigram_counts(
    bigrams: Iterable[tuple[np.ndarray, np.ndarray]], n_units: int, n_shards: int
) -> Batches:
    """Pre-aggregate bigram counts within a task, and route each count to the shards of both of its units."""
    partial_counts = (
        np.unique(first * n_units + second, return_counts=True)
        for first, second in bigrams
    )
    for pairs, counts in sum_counts_by_key(partial_counts, MAX_BUFFERED_BIGRAMS):
        first, second = np.divmod(pairs, n_units)
        for side, (unit, neighbour) in enumerate([(first, second), (second, first)]):
            keys = (unit * 2 + side) * n_units + neighbour
            shard = unit % n_shards
            order = np.argsort(shard * 2 * n_units * n_units + keys)
            bounds = run_offsets(shard[order])
            yield pa.record_batch(
                [
                    shard[order[bounds[:-1]]],
                    to_list_array(keys[order], bounds),
                    to_list_array(counts[order], bounds),
                ],
                ["shard", "keys", "counts"],
            )


def fit_clustering(
    partial_counts: DataFrame, n_units: int, n_classes: int, tolerance: float
) -> Clustering:
    """Exchange units between classes until a full sweep gains no more than `tolerance` nats per token.

    The lowest-numbered units, which should be the most frequent, are clustered first as a seed. In each sweep, tasks
    reassign a shard's units one at a time, using the assignments from the start of the sweep for all other units.
    """

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in sum_counts_by_key(_iter_count_arrays(batches, "keys")):
            offsets = np.array([0, len(keys)])
            yield pa.record_batch(
                [
                    to_list_array(np.diff(keys, prepend=0), offsets),
                    to_list_array(counts, offsets),
                ],
                ["steps", "counts"],
            )

    # Write one shard per file, so that a task loads one at a time. Keys are delta-encoded to save space.
    shards_df = partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "steps array<long>, counts array<long>"
    )
    shards_df = materialize(shards_df, max_file_rows=1)
    best = _build_clustering(
        shards_df, _initialise_classes(shards_df, n_units, n_classes), n_classes
    )
    while True:
        moves = shards_df.mapInArrow(
            partial(_propose_moves, best), "unit long, class long"
        ).toArrow()
        classes = best.classes.copy()
        classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
        candidate = _build_clustering(shards_df, classes, n_classes)
        gain = candidate.information - best.information
        if gain <= tolerance:
            release_materialized(shards_df)
            return candidate if gain > 0 else best
        best = candidate


def run_exchange_sweep(
    keys: np.ndarray, counts: np.ndarray, start: Clustering
) -> Clustering:
    """Greedily reassign each unit with contexts in `keys` to the class that maximises the corpus likelihood."""
    classes = start.classes.copy()
    transitions = start.transitions.copy()
    n_classes = len(transitions)
    unit_sides, neighbours = np.divmod(keys, len(classes))
    bounds = run_offsets(unit_sides >> 1)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        unit = unit_sides[begin] >> 1
        unit_neighbours = neighbours[begin:end]
        weights = counts[begin:end]
        current_class, self_loops = (
            classes[unit],
            weights[unit_neighbours == unit].sum() / 2,
        )
        outgoing, incoming = np.bincount(
            (unit_sides[begin:end] & 1) * n_classes + classes[unit_neighbours],
            weights,
            2 * n_classes,
        ).reshape(2, n_classes)
        outgoing[current_class] -= self_loops
        incoming[current_class] -= self_loops

        def update_transitions(target: int, sign: int) -> None:
            transitions[target] += sign * outgoing
            transitions[:, target] += sign * incoming
            transitions[target, target] += sign * self_loops

        update_transitions(current_class, -1)
        diagonal = transitions.diagonal()
        gains = (
            _entropy_delta(transitions[:, outgoing > 0], outgoing[outgoing > 0]).sum(
                axis=1
            )
            + _entropy_delta(
                transitions[incoming > 0], incoming[incoming > 0, None]
            ).sum(axis=0)
            + _entropy_delta(diagonal + outgoing, incoming + self_loops)
            - _entropy_delta(diagonal, incoming)
            - _entropy_delta(
                transitions.sum(axis=1) + incoming, outgoing.sum() + self_loops
            )
            - _entropy_delta(
                transitions.sum(axis=0) + outgoing, incoming.sum() + self_loops
            )
        )
        classes[unit] = (
            gains.argmax()
            if gains.max() > gains[current_class] + 1e-6
            else current_class
        )
        update_transitions(classes[unit], 1)
    return Clustering(classes, transitions)


def class_transitions(
    keys: np.ndarray, counts: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    unit_sides, neighbours = np.divmod(keys, len(classes))
    cells = np.bincount(
        classes[unit_sides >> 1] * n_classes + classes[neighbours],
        counts * (unit_sides & 1 == 0),
        n_classes * n_classes,
    )
    return cells.astype(float).reshape(n_classes, n_classes)


def _initialise_classes(
    shards_df: DataFrame, n_units: int, n_classes: int
) -> np.ndarray:
    """Cluster the first `SEED_UNITS` units from the bounded set of bigrams among them. Put the rest in the last class."""

    def filter_seed_contexts(batches: Batches) -> Batches:
        for keys, counts in _decode_shards(batches):
            is_seed = (keys // n_units < 2 * SEED_UNITS) & (keys % n_units < SEED_UNITS)
            yield pa.record_batch({"key": keys[is_seed], "count": counts[is_seed]})

    contexts = (
        shards_df.mapInArrow(filter_seed_contexts, "key long, count long")
        .toArrow()
        .sort_by("key")
    )
    keys = contexts["key"].to_numpy()
    counts = contexts["count"].to_numpy()
    classes = np.arange(n_units) % (n_classes - 1)
    seed = Clustering(classes, class_transitions(keys, counts, classes, n_classes - 1))
    for _ in range(SEED_SWEEPS):
        seed = run_exchange_sweep(keys, counts, seed)
    return np.where(np.arange(n_units) < SEED_UNITS, seed.classes, n_classes - 1)


def _build_clustering(
    shards_df: DataFrame, classes: np.ndarray, n_classes: int
) -> Clustering:
    def count_transitions(batches: Batches) -> Batches:
        for keys, counts in _decode_shards(batches):
            cells = class_transitions(keys, counts, classes, n_classes).ravel()
            yield pa.record_batch(
                {"cell": np.flatnonzero(cells), "count": cells[cells > 0]}
            )

    cells = shards_df.mapInArrow(count_transitions, "cell long, count double").toArrow()
    transitions = np.bincount(
        cells["cell"].to_numpy(), cells["count"].to_numpy(), n_classes * n_classes
    )
    return Clustering(classes, transitions.astype(float).reshape(n_classes, n_classes))


def _propose_moves(start: Clustering, batches: Batches) -> Batches:
    for keys, counts in _decode_shards(batches):
        classes = run_exchange_sweep(keys, counts, start).classes
        moved_units = np.flatnonzero(classes != start.classes)
        yield pa.record_batch({"unit": moved_units, "class": classes[moved_units]})


def _iter_count_arrays(
    batches: Batches, keys: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in zip(batch[keys], batch["counts"]):
            yield tuple(column.values.to_numpy() for column in row)


def _decode_shards(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        (np.cumsum(deltas), counts)
        for deltas, counts in _iter_count_arrays(batches, "steps")
    )


def _entropy_term(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _entropy_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _entropy_term(counts + increments) - _entropy_term(counts)
