"""A network that predicts a masked word from its context window, for any vocabulary size.

The output layer is the hierarchical softmax of Morin and Bengio, "Hierarchical probabilistic neural
network language model" (2005). A softmax predicts the word's class, then a binary tree selects the
word within it. Every word has a unique path, and every node is conditioned on the context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stopwise.llm.batches import ranges

_BATCH_SIZE = 2048


class Layers(NamedTuple):
    """Per-layer views of the parameters, which are stored in one matrix to simplify averaging."""

    embeddings: np.ndarray
    branches: np.ndarray
    mixing: np.ndarray
    classes: np.ndarray


class _ForwardPass(NamedTuple):
    """Intermediate values for a batch. Fields from ``tokens`` on have an entry per node visit."""

    inputs: np.ndarray
    places: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    targets: np.ndarray
    chances: np.ndarray
    tokens: np.ndarray
    branches: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    signs: np.ndarray
    odds_against: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Words are identified by rank; class ``c`` starts at ``starts[c]``.

    The embeddings of ``reach`` words on each side are projected to a hidden layer, whose first unit
    is a bias fixed at 1. The first ``own_rows`` ranks have dedicated embedding and branch rows.
    Later ranks share another ``own_rows`` rows by modulo hashing, which bounds the parameter count.
    """

    starts: np.ndarray
    own_rows: int
    reach: int = 2
    hidden: int = 8

    def initial(self, class_priors: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialise parameters to predict ``class_priors``, uniformly within each class."""
        num_rows = (
            4 * self.own_rows + 1 + 2 * self.reach * self.hidden + len(class_priors)
        )
        parameters = np.zeros((num_rows, self.hidden), np.float32)
        rng = np.random.default_rng(seed)
        layers = self.layers(parameters)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.mixing[:] = rng.normal(0, self.hidden**-0.5, layers.mixing.shape)
        layers.classes[:, 0] = np.log(class_priors)
        return parameters

    def layers(self, parameters: np.ndarray) -> Layers:
        """Split ``parameters`` into per-layer views. The last embedding is the padding token's."""
        sizes = [2 * self.own_rows + 1, 2 * self.own_rows, 2 * self.reach * self.hidden]
        return Layers(*np.split(parameters, np.cumsum(sizes)))

    def row_of(self, ranks: np.ndarray) -> np.ndarray:
        """Map each rank to its embedding row, or the branch splitting it from the previous rank."""
        return ranks - self.own_rows * np.maximum(ranks // self.own_rows - 1, 0)

    def log_probabilities(
        self, parameters: np.ndarray, ranks: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each word's log-probability given its context. ``text_offsets`` delimits texts."""
        layers = self.layers(parameters)
        log_probs = [np.zeros(0)]
        for batch in self._batches(ranks, text_offsets):
            fwd = self._forward(layers, *batch)
            class_log_probs = np.log(
                fwd.chances[fwd.targets, np.arange(len(fwd.targets))]
            )
            path_nll = np.bincount(
                fwd.tokens, np.log(1 + fwd.odds_against), len(fwd.targets)
            )
            log_probs.append(class_log_probs - path_nll)
        return np.concatenate(log_probs)

    def train(
        self,
        parameters: np.ndarray,
        grad_sq_sums: np.ndarray,
        ranks: np.ndarray,
        text_offsets: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run one Adagrad pass, updating ``parameters`` and per-row ``grad_sq_sums`` in place."""
        layers = self.layers(parameters)
        accumulators = self.layers(grad_sq_sums)
        for batch in self._batches(ranks, text_offsets):
            fwd = self._forward(layers, *batch)
            class_grads = fwd.chances
            class_grads[fwd.targets, np.arange(len(fwd.targets))] -= 1
            branch_grads = -fwd.signs * fwd.odds_against / (1 + fwd.odds_against)
            hidden_grads = class_grads.T @ layers.classes
            _scatter_add_rows(
                hidden_grads, fwd.tokens, _scale_rows(fwd.weights, branch_grads)
            )
            hidden_grads *= 1 - fwd.hidden**2

            padded_grads, input_grads = np.zeros(
                (2, len(fwd.inputs), self.hidden), np.float32
            )
            padded_grads[fwd.places] = hidden_grads
            padded_grads = padded_grads[self.reach : -self.reach]
            for offset, projection in zip(
                self._offsets(), np.split(layers.mixing, 2 * self.reach)
            ):
                input_grads[self.reach + offset :][: len(padded_grads)] += (
                    padded_grads @ projection.T
                )
            step_sizes = _step_sizes(
                accumulators.embeddings,
                fwd.inputs,
                _row_mean_squares(input_grads),
                learning_rate,
            )
            _scatter_add_rows(
                layers.embeddings, fwd.inputs, _scale_rows(input_grads, step_sizes)
            )

            squared_grads = _row_mean_squares(fwd.hidden)[fwd.tokens] * branch_grads**2
            step_sizes = _step_sizes(
                accumulators.branches, fwd.branches, squared_grads, learning_rate / 4
            )
            _scatter_add_rows(
                layers.branches,
                fwd.branches,
                _scale_rows(fwd.seen, step_sizes * branch_grads),
            )
            for layer, accumulator, gradient in [
                (layers.mixing, accumulators.mixing, fwd.context.T @ hidden_grads),
                (layers.classes, accumulators.classes, class_grads @ fwd.hidden),
            ]:
                accumulator += _row_mean_squares(gradient)
                layer -= _scale_rows(gradient, learning_rate / np.sqrt(accumulator))

    def _offsets(self) -> list[int]:
        return [offset for offset in range(-self.reach, self.reach + 1) if offset]

    def _batches(
        self, ranks: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield mini-batches of target ranks, padded inputs and the targets' input positions."""
        pad_positions = np.repeat(np.unique(text_offsets), self.reach)
        inputs = np.insert(self.row_of(ranks), pad_positions, 2 * self.own_rows)
        positions = np.flatnonzero(inputs < 2 * self.own_rows)
        for batch_start in range(0, len(ranks), _BATCH_SIZE):
            batch_positions = positions[batch_start : batch_start + _BATCH_SIZE]
            start = batch_positions[0] - self.reach
            end = batch_positions[-1] + self.reach + 1
            yield ranks[batch_start : batch_start + _BATCH_SIZE], inputs[
                start:end
            ], batch_positions - start

    def _forward(
        self,
        layers: Layers,
        ranks: np.ndarray,
        inputs: np.ndarray,
        positions: np.ndarray,
    ) -> _ForwardPass:
        context_ids = np.column_stack(
            [inputs[positions + offset] for offset in self._offsets()]
        )
        context = layers.embeddings.take(context_ids, axis=0).reshape(len(ranks), -1)
        hidden = np.tanh(context @ layers.mixing)
        hidden[:, 0] = 1
        class_probs = np.exp((layers.classes @ hidden.T).clip(-40, 40))
        class_probs /= class_probs.sum(axis=0)

        # Each bit of a word's index in its class picks the left or (possibly partial) right subtree.
        targets = np.searchsorted(self.starts, ranks, side="right") - 1
        class_start = self.starts[targets]
        class_size = np.diff(self.starts)[targets]
        depths = np.frexp(class_size - 1.0)[1]
        tokens = np.repeat(np.arange(len(ranks)), depths)
        subtree_size = 1 << ranges(np.zeros_like(depths), depths)
        leaf_index = (ranks - class_start)[tokens]
        split_index = leaf_index & -subtree_size | subtree_size
        branches = self.row_of(class_start[tokens] + split_index)
        branch_inputs = hidden.take(tokens, axis=0)
        weights = layers.branches.take(branches, axis=0)
        # Use the ratio of subtree sizes as prior odds, so leaves beyond the class get no probability.
        prior_odds = np.divide(
            class_size[tokens] - split_index, subtree_size, dtype=np.float32
        ).clip(1e-20, 1)
        logits = np.einsum("ij,ij->i", branch_inputs, weights).clip(-20, 20) + np.log(
            prior_odds
        )
        signs = 2 * (leaf_index & subtree_size > 0).astype(np.float32) - 1
        odds_against = np.exp(-signs * logits)
        path_fields = tokens, branches, branch_inputs, weights, signs, odds_against
        return _ForwardPass(
            inputs, positions, context, hidden, targets, class_probs, *path_fields
        )


def _row_mean_squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows) / rows.shape[1]


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,i->ij", rows, factors)


def _step_sizes(
    grad_sq_sums: np.ndarray,
    indices: np.ndarray,
    squared_grads: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    np.add.at(grad_sq_sums, indices, squared_grads)
    return -learning_rate / np.sqrt(grad_sq_sums[indices])


def _scatter_add_rows(
    matrix: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add rows, allowing duplicate indices. Complex views update two columns per step."""
    for column_pair, pair_updates in zip(
        matrix.view(np.complex64).T, updates.view(np.complex64).T
    ):
        np.add.at(column_pair, indices, pair_updates)
