"""A skip-chain conditional random field over some tokens of many texts at once.

Nodes are tokens.  A node's label depends on its features, on the label of the token beside it
(chain links) and on those of equal or similar tokens elsewhere in its text (skip links), so one
clear mention settles the others.  Links make loops; loopy message passing gives each node's
probabilities.  All texts of a batch are one graph without links between texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Graph:
    """``features``: for each node, its features' names.  ``chain`` and ``skip``: pairs of nodes."""

    features: list[list[str]] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)


def _pairs(links: list[tuple[int, int]]) -> np.ndarray:
    return np.array(links, np.int64).reshape(-1, 2)


def _sums(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, the sum of the ``rows`` that belong there."""
    return np.stack([np.bincount(at, column, n) for column in rows.T], axis=1)


def _log_normal(scores: np.ndarray) -> np.ndarray:
    """``scores`` shifted so that the exponentials of each row sum to 1."""
    top = scores.max(1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))


@dataclass
class SkipChainField:
    """Weights of features (one row each), of chain links (left label, right label) and of skip links."""

    names: dict[str, int]
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def _columns(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Node and feature number of each known feature."""
        found = [(i, self.names[f]) for i, fs in enumerate(graph.features) for f in fs if f in self.names]
        at = _pairs(found)
        return at[:, 0], at[:, 1]

    def probabilities(self, graph: Graph, rounds: int = 50, tolerance: float = 1e-4) -> np.ndarray:
        """Each node's probability of each label, by loopy message passing; exact without loops."""
        labels = self.weights.shape[1]
        nodes = len(graph.features)
        node, feature = self._columns(graph)
        own = _sums(node, self.weights[feature], nodes)
        chain, skip = _pairs(graph.chain), _pairs(graph.skip)
        # Every link carries a message each way; the second half answers the first.
        source = np.concatenate([chain[:, 0], skip[:, 0], chain[:, 1], skip[:, 1]])
        target = np.concatenate([chain[:, 1], skip[:, 1], chain[:, 0], skip[:, 0]])
        links = len(source) // 2
        answer = np.concatenate([np.arange(links, 2 * links), np.arange(links)])
        blocks = [(self.chain, len(chain)), (self.skip, len(skip)), (self.chain.T, len(chain)), (self.skip, len(skip))]
        bounds = np.cumsum([0, *(n for _, n in blocks)])
        messages = np.zeros((2 * links, labels))
        for _ in range(rounds if links else 0):
            belief = own + _sums(target, messages, nodes)
            told = belief[source] - messages[answer]
            new = np.empty_like(messages)
            for (table, _), first, last in zip(blocks, bounds, bounds[1:]):
                new[first:last] = np.logaddexp.reduce(told[first:last, :, None] + table[None], axis=1)
            new = _log_normal(new) * 0.5 + messages * 0.5 if len(skip) else _log_normal(new)
            moved = np.abs(new - messages).max()
            messages = new
            if moved < tolerance:
                break
        return np.exp(_log_normal(own + _sums(target, messages, nodes)))


def fit(graph: Graph, labels: np.ndarray, n_labels: int, least: int = 3, steps: int = 200, decay: float = 5e-5) -> SkipChainField:
    """Weights under which each node's label is likeliest given its neighbours' (pseudo-likelihood).

    Features of fewer than ``least`` nodes are left out; ``decay`` draws all weights towards 0.
    """
    counts: dict[str, int] = {}
    for fs in graph.features:
        for f in fs:
            counts[f] = counts.get(f, 0) + 1
    names = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= least))}
    # One vector of weights: features, then chain links, then skip links.
    f, sizes = len(names), (len(names), n_labels, n_labels)
    params = np.zeros((sum(sizes), n_labels))
    model = SkipChainField(names, params[:f], params[f : f + n_labels], params[f + n_labels :])
    node, feature = model._columns(graph)
    chain, skip = _pairs(graph.chain), _pairs(graph.skip)
    truth = np.eye(n_labels)[labels]
    total = max(len(labels), 1)
    left, right = labels[chain[:, 0]], labels[chain[:, 1]]
    one, other = labels[skip[:, 0]], labels[skip[:, 1]]
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        scores = _sums(node, model.weights[feature], len(labels))
        scores += _sums(chain[:, 1], model.chain[left], len(labels)) + _sums(chain[:, 0], model.chain.T[right], len(labels))
        scores += _sums(skip[:, 1], model.skip[one], len(labels)) + _sums(skip[:, 0], model.skip[other], len(labels))
        error = truth - np.exp(_log_normal(scores))
        between = _sums(left, error[chain[:, 1]], n_labels) + _sums(right, error[chain[:, 0]], n_labels).T
        alike = _sums(one, error[skip[:, 1]], n_labels) + _sums(other, error[skip[:, 0]], n_labels)
        slope = np.concatenate([_sums(feature, error[node], f), between, (alike + alike.T) / 2]) / total - decay * params
        # Adam: steps of even size whatever a feature's frequency.
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        params += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model
