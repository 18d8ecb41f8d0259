"""A NumPy bidirectional LSTM that scores each item in a sequence, trained with backpropagation."""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges

_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05
_BATCH_SIZE = 32


class _PackedSequences:
    """Variable-length sequences packed in time-major order without padding, longest first within each time step."""

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        seq_ids = longest_first[concat_ranges(0, batch_sizes)]
        steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        starts = lengths_to_offsets(lengths)
        # The input index at each packed position, for each direction.
        self.items = np.stack(
            [starts[seq_ids] + steps, starts[seq_ids + 1] - 1 - steps]
        )
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        self.places = [
            slice(start, end) for start, end in zip(step_offsets, step_offsets[1:])
        ]


class BiLSTM:
    """A bidirectional LSTM that stacks both directions' weights along the first axis and computes them together."""

    def __init__(self, num_features: int, units: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {
            "input": (2, num_features, 4 * units),
            "recurrent": (2, units, 4 * units),
            "output": (2, units, 1),
        }
        self.units = units
        self.weights = {
            name: rng.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        self.weights |= {
            "gate_bias": np.zeros((2, 1, 4 * units), np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit for each item. `inputs` holds the concatenated sequences."""
        return self._forward(inputs, _PackedSequences(lengths))[0]

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        epochs: int,
        seed: int = 0,
    ) -> None:
        """Minimize the cross-entropy with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        num_batches = -(-len(sequences) // _BATCH_SIZE)
        batches = [
            batch
            for _ in range(epochs)
            for batch in np.array_split(rng.permutation(len(sequences)), num_batches)
        ]
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            inputs, targets = (
                np.concatenate([arrays[index] for index in batch])
                for arrays in (sequences, labels)
            )
            learning_rate = _LEARNING_RATE * (1 - step / (len(batches) + 1))
            lengths = np.array([len(labels[index]) for index in batch])
            for name, gradient in self.gradients(inputs, lengths, targets).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-5)
                )
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy with respect to the weights."""
        packed = _PackedSequences(lengths)
        logits, gates, cells, hidden = self._forward(inputs, packed)
        logit_grads = ((_sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)[
            packed.items
        ][..., None]
        hidden_grads = logit_grads * self.weights["output"].mT
        cell_grads = np.zeros_like(cells)
        gate_grads = np.empty_like(gates)
        prev_hidden = np.zeros_like(hidden)
        for step, curr in reversed(list(enumerate(packed.places))):
            prev = _active_sequence_slice(packed.places[step - 1], curr)
            input_gate, forget_gate, output_gate, candidate = self._split(
                gates[:, curr]
            )
            cell_tanh = np.tanh(cells[:, curr])
            hidden_grad = hidden_grads[:, curr]
            cell_grad = cell_grads[:, curr] + hidden_grad * output_gate * (
                1 - cell_tanh**2
            )
            step_grads = [
                cell_grad * candidate * input_gate * (1 - input_gate),
                cell_grad
                * (cells[:, prev] if step else 0)
                * forget_gate
                * (1 - forget_gate),
                hidden_grad * cell_tanh * output_gate * (1 - output_gate),
                cell_grad * input_gate * (1 - candidate**2),
            ]
            gate_grads[:, curr] = np.concatenate(step_grads, axis=2)
            if step:
                prev_hidden[:, curr] = hidden[:, prev]
                cell_grads[:, prev] = cell_grad * forget_gate
                hidden_grads[:, prev] += (
                    gate_grads[:, curr] @ self.weights["recurrent"].mT
                )
        return {
            "input": inputs[packed.items].mT @ gate_grads,
            "recurrent": prev_hidden.mT @ gate_grads,
            "gate_bias": gate_grads.sum(axis=1, keepdims=True),
            "output": hidden.mT @ logit_grads,
            "bias": logit_grads[0].sum(axis=0),
        }

    def _forward(
        self, inputs: np.ndarray, packed: _PackedSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        gates = inputs[packed.items] @ self.weights["input"] + self.weights["gate_bias"]
        cells, hidden = np.empty((2, 2, len(inputs), self.units), gates.dtype)
        for step, curr in enumerate(packed.places):
            prev = _active_sequence_slice(packed.places[step - 1], curr)
            step_gates = gates[:, curr]
            if step:
                step_gates += hidden[:, prev] @ self.weights["recurrent"]
            step_gates[..., : -self.units] = _sigmoid(step_gates[..., : -self.units])
            step_gates[..., -self.units :] = np.tanh(step_gates[..., -self.units :])
            input_gate, forget_gate, output_gate, candidate = self._split(step_gates)
            cells[:, curr] = input_gate * candidate + (
                forget_gate * cells[:, prev] if step else 0
            )
            hidden[:, curr] = output_gate * np.tanh(cells[:, curr])
        scores = hidden @ self.weights["output"]
        return (
            np.bincount(packed.items.ravel(), scores.ravel()) + self.weights["bias"],
            gates,
            cells,
            hidden,
        )

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[..., start : start + self.units]
            for start in range(0, 4 * self.units, self.units)
        ]


def _active_sequence_slice(prev: slice, curr: slice) -> slice:
    """Return the slice of the previous time step that covers the sequences still active in the current one."""
    return slice(prev.start, prev.start + curr.stop - curr.start)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
