"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear chain between adjacent tokens, skip edges connect distant mentions of the
same word. All edges of one type share a potential table. Skip edges create cycles, so training and
prediction both use loopy belief propagation for marginals. One graph batches many documents.
"""

from typing import NamedTuple

import numpy as np

from ultralake.llm import arrays

_MAX_SWEEPS = 30
_CONVERGENCE_TOLERANCE = 1e-3


class Graph(NamedTuple):
    """Feature ids per node, and (earlier, later) node indices per edge type.

    A node has at most one earlier and one later neighbour per edge type.
    """

    features: np.ndarray  # (slots, nodes)
    edges: list[tuple[np.ndarray, np.ndarray]]


class Potentials(NamedTuple):
    """Log potentials for features and edges."""

    of_features: np.ndarray  # (labels, features)
    of_edges: np.ndarray  # (edge types, earlier label, later label)


class Beliefs(NamedTuple):
    """Node log beliefs and the log messages they include, per edge type."""

    nodes: np.ndarray  # (labels, nodes)
    forward: list[np.ndarray]  # (labels, edges), sent to the later node
    backward: list[np.ndarray]


def propagate(graph: Graph, potentials: Potentials) -> Beliefs:
    """Run sum-product message passing, resending only from nodes whose belief changed."""
    belief = sum(potentials.of_features[:, slot] for slot in graph.features)
    forward = [np.zeros((len(belief), len(earlier))) for earlier, _ in graph.edges]
    backward = [messages.copy() for messages in forward]
    active = np.ones(belief.shape[1], bool)
    for _ in range(_MAX_SWEEPS):
        changed = np.zeros_like(active)
        for edge_type, (earlier, later) in enumerate(graph.edges):
            edge_potentials = np.exp(potentials.of_edges[edge_type])
            for senders, receivers, sent, received, weights in (
                (
                    earlier,
                    later,
                    forward[edge_type],
                    backward[edge_type],
                    edge_potentials.T,
                ),
                (
                    later,
                    earlier,
                    backward[edge_type],
                    forward[edge_type],
                    edge_potentials,
                ),
            ):
                pending = np.flatnonzero(active[senders])
                cavity = belief[:, senders[pending]] - received[:, pending]
                message = np.log(weights @ arrays.softmax(cavity, axis=0))
                delta = message - sent[:, pending]
                sent[:, pending] = message
                belief[:, receivers[pending]] += delta
                changed[receivers[pending]] |= (
                    np.ptp(delta, axis=0) > _CONVERGENCE_TOLERANCE
                )
        if not (active := changed).any():
            break
    return Beliefs(belief, forward, backward)


def marginals(graph: Graph, potentials: Potentials) -> np.ndarray:
    """Return the marginal probability of each label (rows) at each node (columns)."""
    return arrays.softmax(propagate(graph, potentials).nodes, axis=0)


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    steps: int = 80,
    learning_rate: float = 0.2,
    l2_penalty: float = 0.05,
) -> Potentials:
    """Maximise the L2-regularised log-likelihood of the labels by gradient ascent with RMSProp.

    The learning rate decays because a small update can flip many labels along a long skip chain.
    """
    targets = np.eye(n_labels)[:, labels]
    shapes = (n_labels, n_features), (len(graph.edges), n_labels, n_labels)
    potentials = Potentials(*map(np.zeros, shapes))
    mean_squares = [np.ones(shape) for shape in shapes]
    for step in range(steps):
        gradients = _gradients(graph, potentials, targets)
        for params, gradient, mean_square in zip(potentials, gradients, mean_squares):
            gradient -= l2_penalty * params
            mean_square += 0.2 * (gradient**2 - mean_square)
            params += (
                learning_rate
                * min(1, 2 - 2 * step / steps)
                * gradient
                / np.sqrt(mean_square)
            )
    return potentials


def _gradients(graph: Graph, potentials: Potentials, targets: np.ndarray) -> Potentials:
    """Compute log-likelihood gradients as observed minus expected counts for each potential."""
    beliefs = propagate(graph, potentials)
    gradients = Potentials(*map(np.zeros_like, potentials))
    for gradient, errors in zip(
        gradients.of_features, targets - arrays.softmax(beliefs.nodes, 0)
    ):
        for slot in graph.features:
            np.add.at(gradient, slot, errors)
    for edge_type, (earlier, later) in enumerate(graph.edges):
        weights = np.exp(potentials.of_edges[edge_type])
        left = arrays.softmax(
            beliefs.nodes[:, earlier] - beliefs.backward[edge_type], axis=0
        )
        right = arrays.softmax(
            beliefs.nodes[:, later] - beliefs.forward[edge_type], axis=0
        )
        expected = weights * ((left / (left * (weights @ right)).sum(axis=0)) @ right.T)
        gradients.of_edges[edge_type] = (
            targets[:, earlier] @ targets[:, later].T - expected
        )
    return gradients
