"""Learn a vector space partitioning from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small classifier then
generalises them to the whole space, predicting how likely each partition is to contain a vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from rainshed.llm.fitting import dot_product, minimise_lbfgs, softmax

_NUM_NEIGHBOURS = 12
_GRAPH_BLOCK_SIZE = 256
_POWER_ITERATIONS = 30
_REFINEMENT_PASSES = 8
_MAX_FIT_ITERATIONS = 50
_L2_PENALTY = 1e-6


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps L2-normalised vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int) -> "Router":
        """Train on soft labels covering each vector's partition and its neighbours', since search must probe both."""
        points = _l2_normalise(sample)
        graph = build_knn_graph(points)
        targets = _count_neighbours_per_part(
            *_symmetric_edges(graph),
            partition_graph(graph, num_partitions, seed),
            num_partitions
        )
        targets /= targets.sum(axis=1, keepdims=True)

        def cross_entropy(
            weights: np.ndarray, bias: np.ndarray
        ) -> tuple[float, list[np.ndarray]]:
            probs = softmax(points @ weights + bias, axis=1)
            logit_grads = (probs - targets) / len(points)
            loss = -dot_product(targets, np.log(probs + 1e-30)) / len(
                points
            ) + _L2_PENALTY * dot_product(weights, weights)
            return loss, [
                points.T @ logit_grads + 2 * _L2_PENALTY * weights,
                logit_grads.sum(axis=0),
            ]

        initial_params = [
            np.zeros((points.shape[1], num_partitions)),
            np.zeros(num_partitions),
        ]
        return cls(*minimise_lbfgs(cross_entropy, initial_params, _MAX_FIT_ITERATIONS))

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return _l2_normalise(vectors) @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, usually including the vector itself."""
    points_f32 = points.astype(np.float32)
    k = min(_NUM_NEIGHBOURS + 1, len(points))
    blocks = (
        points_f32[i : i + _GRAPH_BLOCK_SIZE] @ points_f32.T
        for i in range(0, len(points_f32), _GRAPH_BLOCK_SIZE)
    )
    return np.concatenate(
        [np.argpartition(block, -k, axis=1)[:, -k:].copy() for block in blocks]
    )


def partition_graph(graph: np.ndarray, num_partitions: int, seed: int) -> np.ndarray:
    """Return each node's partition label, using recursive spectral bisection refined by size-preserving swaps."""
    rng, (src, dst) = np.random.default_rng(seed), _symmetric_edges(graph)
    labels = np.zeros(len(graph), np.intp)
    stack = [(0, num_partitions)]
    while stack:
        first_label, num_labels = stack.pop()
        if num_labels > 1:
            members = np.flatnonzero(labels == first_label)
            half = num_labels // 2
            is_internal = (labels[src] == first_label) & (labels[dst] == first_label)
            local_edges = np.searchsorted(members, [src[is_internal], dst[is_internal]])
            order = np.argsort(
                _approximate_fiedler_vector(
                    *local_edges, rng.normal(size=len(members))
                ),
                kind="stable",
            )
            labels[members[order[len(members) * half // num_labels :]]] = (
                first_label + half
            )
            stack += [(first_label, half), (first_label + half, num_labels - half)]
    for _ in range(_REFINEMENT_PASSES):
        _refine_by_swaps(
            labels, _count_neighbours_per_part(src, dst, labels, num_partitions), rng
        )
    return labels


def _symmetric_edges(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return source and destination arrays containing every edge in both directions."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    return np.concatenate([src, dst]), np.concatenate([dst, src])


def _count_neighbours_per_part(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count each node's neighbours in each partition."""
    return (
        np.bincount(
            src * num_partitions + labels[dst], minlength=len(labels) * num_partitions
        )
        .reshape(-1, num_partitions)
        .astype(float)
    )


def _approximate_fiedler_vector(
    src: np.ndarray, dst: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Approximate the Fiedler vector by power iteration. Sorting by it groups densely connected nodes."""
    degree = np.bincount(src, minlength=len(vector)) + 1
    for _ in range(_POWER_ITERATIONS):
        vector = (vector + np.bincount(src, vector[dst], len(vector))) / degree
        vector -= np.average(vector, weights=degree)
        vector /= np.linalg.norm(vector) or 1
    return vector


def _refine_by_swaps(
    labels: np.ndarray, neighbour_counts: np.ndarray, rng: np.random.Generator
) -> None:
    """Swap the highest-gain nodes between partition pairs in place, skipping a random half to prevent oscillation."""
    num_partitions = neighbour_counts.shape[1]
    preferred = neighbour_counts.argmax(axis=1)
    gain = (
        neighbour_counts.max(axis=1) - neighbour_counts[np.arange(len(labels)), labels]
    )
    candidates = np.flatnonzero((gain > 0) & (rng.random(len(labels)) < 0.5))
    candidates = candidates[
        np.lexsort((-gain[candidates], preferred[candidates], labels[candidates]))
    ]
    move_keys = labels[candidates] * num_partitions + preferred[candidates]
    reverse_counts = np.bincount(move_keys, minlength=num_partitions * num_partitions)[
        preferred[candidates] * num_partitions + labels[candidates]
    ]
    selected = candidates[
        np.arange(len(candidates)) - np.searchsorted(move_keys, move_keys)
        < reverse_counts
    ]
    labels[selected] = preferred[selected]
