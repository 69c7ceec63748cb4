"""A small network that predicts a hidden word from the words on both sides of it.

The neighbours' embeddings are concatenated and pass through one tanh layer. The output is a softmax in levels (Goodman,
"Classes for Fast Maximum Entropy Training", 2001), which costs a root of a full softmax and is as exactly normalised.
The first three levels choose a group of classes, a class of symbols and a symbol. A frequent word is a symbol of its
own. The others share symbols, and the *tail* levels tell those apart: the words of a symbol lie in a square, as large
as the vocabulary needs, of which one softmax chooses the row and another the column.

A word is given as its *token*: its symbol, plus the number of symbols times its place in that symbol's square.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

Weights = dict[str, np.ndarray]

# Scores are kept within this bound, so that their exponentials and ratios fit single precision.
_MAX_SCORE = 40.0

_SCORING_BATCH_SIZE = 4_096


def shared_symbols(n_symbols: int) -> range:
    """The symbols that stand for several listed words each. The one after them stands for all unlisted words."""
    return range(n_symbols // 2, n_symbols - 1)


@dataclass(frozen=True)
class NetworkConfig:
    """The network has ``classes ** 2`` symbols; the one after those stands for the edge of a text."""

    reach: int = 3  # neighbours on each side
    embedding: int = 12
    hidden: int = 32
    classes: int = 64
    narrow: int = 8  # weights of each word in the tail

    @property
    def symbols(self) -> int:
        return self.classes**2

    @property
    def groups(self) -> int:
        return max(
            groups
            for groups in range(1, math.isqrt(self.classes) + 1)
            if self.classes % groups == 0
        )


def init_weights(
    shape: NetworkConfig,
    frequencies: np.ndarray,
    seed: int,
    shares: np.ndarray | None = None,
) -> Weights:
    """Weights that predict the symbols' positive ``frequencies`` in any context: a unigram model to start from.

    ``shares`` has a row for each shared symbol, with the share of each of its words. By default it has a single word.
    """

    def predicting(counts: np.ndarray) -> np.ndarray:
        biases = np.log(counts / counts.sum(axis=-1, keepdims=True))
        return (
            biases[..., None, :]
            * (np.arange(shape.hidden + 1) == shape.hidden)[:, None]
        )

    random = np.random.default_rng(seed)
    inputs = 2 * shape.reach * shape.embedding
    by_class = frequencies.reshape(shape.classes, shape.classes)
    by_group = by_class.sum(axis=1).reshape(shape.groups, -1)
    shares = (
        np.ones((len(shared_symbols(shape.symbols)), 1)) if shares is None else shares
    )
    side = math.isqrt(shares.shape[1] - 1) + 1
    squares = np.pad(shares, [(0, 0), (0, side**2 - shares.shape[1])]).reshape(
        -1, side, side
    )
    # Each shared symbol has one softmax, or node, for every row of its square, and then the one that chooses the row.
    nodes = np.concatenate([squares, squares.sum(axis=2)[:, None]], axis=1).reshape(
        -1, side
    ) + math.exp(-_MAX_SCORE)
    weights = {
        "embedding": random.normal(0, 0.3, (shape.symbols + 1, shape.embedding)),
        "hidden": random.normal(0, inputs**-0.5, (inputs, shape.hidden)),
        "group": predicting(by_group.sum(axis=1)),
        "class": predicting(by_group),
        "member": predicting(by_class),
        "narrow": random.normal(0, shape.hidden**-0.5, (shape.hidden, shape.narrow)),
        "tail": np.zeros((len(nodes), shape.narrow, side)),
        "tail_bias": np.log(nodes / nodes.sum(axis=1, keepdims=True)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def context_windows(
    tokens: np.ndarray, counts: np.ndarray, shape: NetworkConfig
) -> np.ndarray:
    """For each token of some texts that lie end to end, the symbols on both sides. It is not among them itself."""
    symbols = (tokens % shape.symbols).astype(np.min_scalar_type(shape.symbols))
    spaced = np.insert(
        symbols, np.repeat(np.append(0, np.cumsum(counts)), shape.reach), shape.symbols
    )
    is_token = spaced != shape.symbols
    steps = range(-shape.reach, shape.reach + 1)
    return np.column_stack([np.roll(spaced, -step)[is_token] for step in steps if step])


class _SegmentedSoftmax:
    """For each row of scores, softmaxes of given ``widths`` side by side, each with a ``wanted`` column.

    The scores are overwritten.
    """

    def __init__(
        self, scores: np.ndarray, widths: Sequence[int], wanted: Sequence[np.ndarray]
    ) -> None:
        self._odds = np.exp(
            scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores
        )
        self._columns = np.repeat(np.eye(len(widths), dtype=np.float32), widths, axis=1)
        self._totals = self._odds @ self._columns.T.copy()
        rows = np.arange(0, scores.size, sum(widths))
        firsts = accumulate(widths, initial=0)
        self._wanted = np.array(
            [rows + (column + first) for column, first in zip(wanted, firsts)]
        )

    def log_probabilities(self) -> np.ndarray:
        """The log-probability of each row's wanted columns together."""
        return np.log(self._odds.ravel()[self._wanted] / self._totals.T.copy()).sum(
            axis=0
        )

    def errors(self) -> np.ndarray:
        """The gradient of the negative log-probabilities with respect to the scores."""
        errors = (1 / self._totals) @ self._columns
        errors *= self._odds
        errors.ravel()[self._wanted] -= 1
        return errors


class ForwardPass:
    """One forward pass over a batch, which is sorted by class so that each class is one matrix product."""

    def __init__(
        self, weights: Weights, contexts: np.ndarray, tokens: np.ndarray
    ) -> None:
        self._widths = _, per_group, n_classes = [
            weights[level].shape[-1] for level in ("group", "class", "member")
        ]
        self._weights = weights
        self._order = _argsort_by_symbol(tokens, n_classes**2)
        self._contexts = contexts.take(self._order, axis=0).astype(np.intp)
        places, symbols = np.divmod(tokens[self._order], n_classes**2)
        classes, members = np.divmod(symbols, n_classes)
        bounds = np.searchsorted(classes, np.arange(n_classes + 1))
        self._classes = np.flatnonzero(np.diff(bounds))
        self._rows = [
            slice(start, stop)
            for start, stop in pairwise(bounds.tolist())
            if stop > start
        ]

        self._inputs = (
            weights["embedding"].take(self._contexts, axis=0).reshape(len(tokens), -1)
        )
        self._hidden = np.tanh(self._inputs @ weights["hidden"])
        # A further unit that is always 1 brings in the biases, which are the last row of each output matrix.
        self._with_one = np.concatenate(
            [self._hidden, np.ones((len(tokens), 1), np.float32)], axis=1
        )
        of_groups = np.broadcast_to(
            weights["group"], (len(self._classes), *weights["group"].shape)
        )
        levels = (
            of_groups,
            weights["class"][self._classes // per_group],
            weights["member"][self._classes],
        )
        self._outputs, scores = np.concatenate(levels, axis=2), np.empty(
            (len(tokens), sum(self._widths)), np.float32
        )
        for outputs, rows in zip(self._outputs, self._rows, strict=True):
            np.matmul(self._with_one[rows], outputs, out=scores[rows])
        self._head = _SegmentedSoftmax(
            scores, self._widths, [*np.divmod(classes, per_group), members]
        )

        shared = shared_symbols(n_classes**2)
        side = weights["tail"].shape[2]
        self._sharing = slice(*np.searchsorted(symbols, [shared.start, shared.stop]))
        first_node = (symbols[self._sharing] - shared.start) * (side + 1)
        row, column = np.divmod(places[self._sharing], side)
        self.nodes = np.column_stack([first_node + side, first_node + row])
        self.node_weights = weights["tail"].take(self.nodes, axis=0)
        narrow = weights["narrow"]
        # With its input twice along a diagonal, a word needs one small product for both of its nodes.
        twice = np.hstack([narrow, 0 * narrow, 0 * narrow, narrow])
        self._narrow = (self._hidden[self._sharing] @ twice).reshape(
            -1, 2, 2 * narrow.shape[1]
        )
        scores = self._narrow @ self.node_weights.reshape(-1, 2 * narrow.shape[1], side)
        scores += weights["tail_bias"].take(self.nodes, axis=0)
        self._tail = _SegmentedSoftmax(
            scores.reshape(-1, 2 * side), [side, side], [row, column]
        )

    def log_probabilities(self) -> np.ndarray:
        """The log-probability of each token given its context, in the order given."""
        result = np.empty(len(self._order))
        result[self._order] = self._head.log_probabilities()
        result[self._order[self._sharing]] += self._tail.log_probabilities()
        return result

    def gradients(self) -> Weights:
        """The gradient of the summed negative log-probabilities; for the ``tail``, an entry for each of ``nodes``.

        The tail's biases are the counted shares, and are not learned.
        """
        weights, hidden, (n_groups, per_group, n_classes) = (
            self._weights,
            self._hidden,
            self._widths,
        )
        head_error = self._head.errors()
        hidden_error = np.empty_like(hidden)
        by_class = np.zeros((n_classes, *self._outputs.shape[1:]), np.float32)
        for label, outputs, rows in zip(
            self._classes.tolist(), self._outputs[:, :-1], self._rows, strict=True
        ):
            np.matmul(self._with_one[rows].T, head_error[rows], out=by_class[label])
            np.matmul(head_error[rows], outputs.T, out=hidden_error[rows])
        of_groups, of_classes, of_members = np.split(
            by_class, [n_groups, n_groups + per_group], axis=2
        )

        tail_error = self._tail.errors().reshape(-1, 2, self.node_weights.shape[-1])
        narrow_error = np.add(
            *np.einsum("nkij,nkj->nki", self.node_weights, tail_error).swapaxes(0, 1)
        )
        hidden_error[self._sharing] += narrow_error @ weights["narrow"].T

        hidden_error *= 1 - hidden * hidden
        by_axis = (
            weights["hidden"]
            .reshape(self._contexts.shape[1], -1, hidden.shape[1])
            .swapaxes(0, 1)
        )
        neighbours = self._contexts.T.ravel()
        input_error = by_axis.reshape(weights["hidden"].shape) @ hidden_error.T
        along_axes = input_error.reshape(len(by_axis), -1)
        of_embedding = [
            np.bincount(neighbours, errors, len(weights["embedding"]))
            for errors in along_axes
        ]
        return {
            "embedding": np.stack(of_embedding, axis=1, dtype=np.float32),
            "hidden": self._inputs.T @ hidden_error,
            "group": of_groups.sum(axis=0),
            "class": of_classes.reshape(n_groups, per_group, -1, per_group).sum(axis=1),
            "member": of_members.copy(),
            "narrow": hidden[self._sharing].T @ narrow_error,
            "tail": (self._narrow.swapaxes(1, 2) @ tail_error).reshape(
                self.node_weights.shape
            ),
        }


def _argsort_by_symbol(tokens: np.ndarray, n_symbols: int) -> np.ndarray:
    return np.argsort(
        (tokens % n_symbols).astype(np.min_scalar_type(n_symbols)), kind="stable"
    )


def log_probabilities(
    weights: Weights, contexts: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """``Prediction`` for any number of tokens. They are taken symbol by symbol, so that a batch needs few weights."""
    by_symbol = _argsort_by_symbol(tokens, len(weights["member"]) ** 2)
    result = np.empty(len(tokens))
    for start in range(0, len(tokens), _SCORING_BATCH_SIZE):
        batch = by_symbol[start : start + _SCORING_BATCH_SIZE]
        result[batch] = ForwardPass(
            weights, contexts.take(batch, axis=0), tokens[batch]
        ).log_probabilities()
    return result


class Trainer:
    """AdaGrad on a private copy of the weights, going on from the summed ``squares`` of earlier gradients.

    A batch meets few of the tail's nodes, so those take plain steps, and each takes one however often it is met. A text
    that repeats a rare word without end then cannot throw it far.
    """

    def __init__(self, weights: Weights, squares: Weights, rate: float) -> None:
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        self.squares = {name: values.copy() for name, values in squares.items()}
        self._rate = rate

    def step(self, contexts: np.ndarray, tokens: np.ndarray) -> None:
        prediction = ForwardPass(self.weights, contexts, tokens)
        gradients = prediction.gradients()
        moved = gradients.pop("tail")
        moved *= -self._rate
        moved += prediction.node_weights
        self.weights["tail"][prediction.nodes] = moved
        for name, gradient in gradients.items():
            if name not in self.squares:
                self.squares[name] = np.ones_like(gradient)
            self.squares[name] += gradient * gradient
            gradient /= np.sqrt(self.squares[name])
            gradient *= self._rate
            self.weights[name] -= gradient
