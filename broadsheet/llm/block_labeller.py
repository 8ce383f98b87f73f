"""A bidirectional LSTM in NumPy that classifies each block of a page as main content or boilerplate."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from broadsheet.llm.arrays import sizes_to_offsets, sigmoid, segment_sum
from broadsheet.llm.html_blocks import (
    PATH_FEATURES,
    SHAPE_FEATURES,
    WORD_FEATURES,
    FeatureBags,
    Blocks,
)

PATH_WIDTH, WORD_WIDTH, STATE_WIDTH = 24, 8, 32

_INPUT_WIDTH = PATH_WIDTH + WORD_WIDTH + SHAPE_FEATURES + 1
# Added to a block's word count when averaging its word embeddings, so a single word cannot dominate the prediction.
_WORD_DAMPING = 4
_LEARNING_RATE = 0.012


@dataclass(frozen=True)
class BlockLabeller:
    """Embedding tables for hashed path features and words, plus LSTM and output weights for each direction."""

    paths: np.ndarray
    words: np.ndarray
    gates: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> "BlockLabeller":
        """Initialize a model. Embeddings start at zero so that features unseen in training have no effect."""
        rng = np.random.default_rng(seed)
        gate_weights = rng.normal(
            0, 0.15, (2, _INPUT_WIDTH + STATE_WIDTH, 4 * STATE_WIDTH)
        )
        # The last input is always 1, so its weights are the biases. Initialize the forget gate biases to 1.
        gate_weights[:, _INPUT_WIDTH - 1, :STATE_WIDTH] = 1
        embeddings = np.zeros((PATH_FEATURES, PATH_WIDTH)), np.zeros(
            (WORD_FEATURES, WORD_WIDTH)
        )
        return cls(
            *(
                np.float32(array)
                for array in (
                    *embeddings,
                    gate_weights,
                    rng.normal(0, 0.15, (2, STATE_WIDTH, 1)),
                )
            )
        )

    def logits(self, blocks: Blocks) -> np.ndarray:
        """Return the log-odds that each block is main content."""
        return self._read(self._inputs(blocks), blocks.page_lengths)

    def _inputs(self, blocks: Blocks) -> np.ndarray:
        path_vectors = np.tanh(
            segment_sum(
                self.paths.take(blocks.paths.features, axis=0), blocks.paths.counts
            )
        )
        word_vectors = segment_sum(
            self.words.take(blocks.words.features, axis=0), blocks.words.counts
        )
        word_vectors /= blocks.words.counts[:, None] + _WORD_DAMPING
        return np.hstack(
            [
                path_vectors[blocks.path_of_block],
                word_vectors,
                blocks.shapes,
                np.ones_like(word_vectors[:, :1]),
            ]
        )

    def _read(
        self, inputs: np.ndarray, page_lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run both LSTM directions over all pages at once, sorted longest first so finished pages can be sliced off."""
        order = np.argsort(-page_lengths, stable=True)
        lengths = page_lengths[order]
        starts = sizes_to_offsets(page_lengths)[order]
        positions = np.stack([starts, starts + lengths - 1])
        strides = np.array([[1], [-1]])
        hidden = cell = np.zeros((2, len(order), STATE_WIDTH), inputs.dtype)
        direction_logits = np.zeros((2, len(inputs)), inputs.dtype)
        for num_active in np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))):
            positions = positions[:, :num_active]
            prev_cell = cell[:, :num_active]
            step_inputs = np.concatenate(
                [inputs[positions], hidden[:, :num_active]], axis=2
            )
            preactivations = step_inputs @ self.gates
            gates, candidate = sigmoid(preactivations[..., :-STATE_WIDTH]), np.tanh(
                preactivations[..., -STATE_WIDTH:]
            )
            forget_gate, input_gate, output_gate = (
                gates[..., i * STATE_WIDTH : (i + 1) * STATE_WIDTH] for i in range(3)
            )
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden = output_gate * cell_tanh
            np.put_along_axis(
                direction_logits, positions, (hidden @ self.output)[..., 0], axis=1
            )
            if tape is not None:
                tape.append(
                    (
                        positions,
                        step_inputs,
                        prev_cell,
                        gates,
                        forget_gate,
                        input_gate,
                        output_gate,
                        candidate,
                        cell_tanh,
                    )
                )
            positions = positions + strides
        return direction_logits.sum(axis=0)

    def gradient(self, blocks: Blocks, labels: np.ndarray) -> "BlockLabeller":
        """Compute the gradient of the mean log loss for every weight using backpropagation through time."""
        inputs, tape = self._inputs(blocks), []
        d_logits = (
            sigmoid(self._read(inputs, blocks.page_lengths, tape)) - labels
        ) / len(labels)
        gradients = BlockLabeller(*map(np.zeros_like, vars(self).values()))
        d_inputs = np.zeros((2, *inputs.shape), inputs.dtype)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(blocks.page_lengths), STATE_WIDTH), inputs.dtype
        )
        for (
            positions,
            step_inputs,
            prev_cell,
            gates,
            forget_gate,
            input_gate,
            output_gate,
            candidate,
            cell_tanh,
        ) in reversed(tape):
            active = slice(positions.shape[1])
            d_step_logits = d_logits[positions][..., None]
            d_hidden = d_hidden_next[:, active] + d_step_logits * self.output.mT
            d_cell = d_cell_next[:, active] + d_hidden * output_gate * (
                1 - cell_tanh**2
            )
            d_gates = np.concatenate(
                [d_cell * prev_cell, d_cell * candidate, d_hidden * cell_tanh], axis=2
            )
            d_preactivations = np.concatenate(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            gradients.output[:] += (output_gate * cell_tanh).mT @ d_step_logits
            gradients.gates[:] += step_inputs.mT @ d_preactivations
            d_step_inputs = d_preactivations @ self.gates.mT
            d_inputs[[[0], [1]], positions] = d_step_inputs[..., :_INPUT_WIDTH]
            d_hidden_next[:, active], d_cell_next[:, active] = (
                d_step_inputs[..., _INPUT_WIDTH:],
                d_cell * forget_gate,
            )
        d_paths, d_words, _ = np.split(
            d_inputs.sum(axis=0), [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH], axis=1
        )
        d_path_bags = np.zeros((len(blocks.paths.counts), PATH_WIDTH), inputs.dtype)
        np.add.at(
            d_path_bags,
            blocks.path_of_block,
            d_paths * (1 - inputs[:, :PATH_WIDTH] ** 2),
        )
        _scatter_bag_gradients(gradients.paths, blocks.paths, d_path_bags)
        _scatter_bag_gradients(
            gradients.words,
            blocks.words,
            d_words / (blocks.words.counts[:, None] + _WORD_DAMPING),
        )
        return gradients


def _scatter_bag_gradients(
    d_embeddings: np.ndarray, bags: FeatureBags, d_bags: np.ndarray
) -> None:
    for dim in range(d_embeddings.shape[1]):
        d_embeddings[:, dim] = np.bincount(
            bags.features, np.repeat(d_bags[:, dim], bags.counts), len(d_embeddings)
        )


def train_labeller(
    batches: Sequence[tuple[Blocks, np.ndarray]], num_steps: int, seed: int = 0
) -> BlockLabeller:
    """Train with Adam for ``num_steps`` steps, cycling through the batches and decaying the learning rate to zero."""
    labeller = BlockLabeller.untrained(seed)
    weights = list(vars(labeller).values())
    first_moments = [*map(np.zeros_like, weights)]
    second_moments = [*map(np.zeros_like, weights)]
    for step in range(1, num_steps + 1):
        gradients = vars(labeller.gradient(*batches[step % len(batches)])).values()
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - step / (num_steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            rows = np.flatnonzero(gradient.reshape(len(gradient), -1).any(axis=1))
            first_moment[rows] = 0.9 * first_moment[rows] + 0.1 * gradient[rows]
            second_moment[rows] = (
                0.99 * second_moment[rows] + 0.01 * gradient[rows] ** 2
            )
            weight[rows] -= (
                step_size * first_moment[rows] / (np.sqrt(second_moment[rows]) + 1e-5)
            )
    return labeller
