"""Per-task training and scoring for the recurrent language model: a GRU with a class-factored softmax.

Token ids are grouped into classes of consecutive ids, and a token's probability is
P(class) * P(token | class). Within a time step, hidden states are stored as ``width x batch_size``
so that each gate is one contiguous block.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from reelrank.operators.vectors import Tensors

_TOKENS_PER_CHUNK = 16_384
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.99
_EPSILON = 1e-5
_MAX_GRADIENT_NORM = 1.0


def _softmax_columns(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


@dataclass(frozen=True)
class GruNetwork:
    """A GRU defined by its ``weights``, the token id boundaries of its ``classes`` and the end-of-document id ``end``.

    ``end`` is also the input that precedes a document's first token. The last column of each output
    layer is its bias.
    """

    weights: Tensors
    classes: np.ndarray
    end: int

    @classmethod
    def start(
        cls, freqs: np.ndarray, eos_id: int, width: int, n_classes: int, seed: int
    ) -> GruNetwork:
        """Initialize a network that predicts the unigram distribution of ``freqs``, given in descending order.

        Classes get equal shares of the square-root frequencies, which balances the cost of the two softmaxes.
        """
        cum_sqrt = np.cumsum(np.sqrt(freqs))
        classes = np.unique(
            [
                *np.searchsorted(
                    cum_sqrt, cum_sqrt[-1] * np.arange(n_classes) / n_classes
                ),
                len(freqs),
            ]
        )
        class_freqs = np.add.reduceat(freqs, classes[:-1])
        rng = np.random.default_rng(seed)

        def init_output_layer(priors: np.ndarray) -> np.ndarray:
            return np.hstack([np.zeros((len(priors), width)), np.log(priors)[:, None]])

        weights = {
            "embedding": rng.normal(0, 0.3, (len(freqs), width)),
            "input": rng.normal(0, width**-0.5, (3 * width, width)),
            "recurrent": rng.normal(0, 0.5 * width**-0.5, (3 * width, width)),
            # Vary the initial update gate biases so that units cover both long and short time scales.
            "bias": np.r_[np.zeros(width), np.linspace(-1, 3, width), np.zeros(width)][
                :, None
            ],
            "class": init_output_layer(class_freqs / freqs.sum()),
            "word": init_output_layer(freqs / np.repeat(class_freqs, np.diff(classes))),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()},
            classes,
            eos_id,
        )

    @property
    def width(self) -> int:
        return self.weights["recurrent"].shape[1]

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.width, batch_size), self.weights["recurrent"].dtype)

    def _recur(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run the forward pass on ``steps x batch_size`` ids. Return all states, embeddings and the backprop cache."""
        width = self.width
        embedded = self.weights["embedding"].take(inputs, axis=0)
        input_proj = self.weights["input"] @ embedded.transpose(0, 2, 1)
        input_proj += self.weights["bias"]
        states = np.empty((len(inputs), *state.shape), state.dtype)
        cache = []
        for gates, state_mask, new_state in zip(
            input_proj, (inputs != self.end).astype(state.dtype), states
        ):
            prev_state = state * state_mask
            hidden_proj = self.weights["recurrent"] @ prev_state
            sigmoid_gates = gates[: 2 * width]
            candidate = gates[2 * width :]
            sigmoid_gates += hidden_proj[: 2 * width]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            reset_term = sigmoid_gates[:width] * hidden_proj[2 * width :]
            candidate += reset_term
            np.tanh(candidate, out=candidate)
            update_term = (prev_state - candidate) * sigmoid_gates[width:]
            state = np.add(candidate, update_term, out=new_state)
            cache.append((gates, prev_state, reset_term, update_term, state_mask))
        return states, embedded, cache

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradients: Tensors | None = None
    ) -> tuple:
        """Return the natural log probability of each target given its row of ``states``.

        If ``gradients`` is passed, store the summed loss's gradients for both output layers in it,
        and also return the gradient with respect to the states.
        """
        order = np.argsort(targets, kind="stable")
        ids = targets[order]
        columns = np.arange(len(order))
        features = np.ones((len(order), self.width + 1), states.dtype)
        features[:, :-1] = states.take(order, axis=0)
        offsets = np.searchsorted(ids, self.classes)
        class_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

        probs = _softmax_columns(self.weights["class"] @ features.T)
        class_probs = probs[class_ids, columns]
        word_probs = np.empty(len(order), states.dtype)
        if gradients is not None:
            probs[class_ids, columns] = class_probs - 1
            gradients["class"], gradients["word"] = probs @ features, np.zeros_like(
                self.weights["word"]
            )
            d_states = probs.T @ self.weights["class"][:, :-1]

        # Index of each target in the flattened ``words x tokens`` matrix of its class.
        flat_indices = (
            (ids - self.classes[class_ids]) * np.diff(offsets)[class_ids]
            + columns
            - offsets[class_ids]
        )
        for (start_id, stop_id), (low, high) in zip(
            pairwise(self.classes.tolist()), pairwise(offsets.tolist())
        ):
            if low < high:
                layer = self.weights["word"][start_id:stop_id]
                rows = features[low:high]
                probs = _softmax_columns(layer @ rows.T)
                word_probs[low:high] = target_probs = probs.take(flat_indices[low:high])
                if gradients is not None:
                    probs.put(flat_indices[low:high], target_probs - 1)
                    np.matmul(probs, rows, out=gradients["word"][start_id:stop_id])
                    d_states[low:high] += probs.T @ layer[:, :-1]

        inverse_order = np.empty_like(order)
        inverse_order[order] = columns
        log_probs = np.log(
            np.maximum(class_probs * word_probs, np.finfo(states.dtype).tiny)
        )[inverse_order]
        return log_probs, (
            None if gradients is None else d_states.take(inverse_order, axis=0)
        )

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Tensors, np.ndarray]:
        """Backpropagate through ``steps x batch_size`` ids. Return the summed loss, gradients and final state."""
        width, gradients = self.width, {}
        states, embedded, cache = self._recur(inputs, state)
        log_probs, d_outputs = self._predict(
            states.transpose(0, 2, 1).reshape(-1, width), targets.ravel(), gradients
        )
        d_outputs = d_outputs.reshape(*inputs.shape, width)

        d_gates = np.empty((len(inputs), 3 * width, inputs.shape[1]), state.dtype)
        gradients["recurrent"], d_state = np.zeros_like(
            self.weights["recurrent"]
        ), np.zeros_like(state)
        for (
            (gates, prev_state, reset_term, update_term, state_mask),
            d_output,
            out,
        ) in zip(cache[::-1], d_outputs[::-1], d_gates[::-1]):
            reset = gates[:width]
            update = gates[width : 2 * width]
            candidate = gates[2 * width :]
            d_state += d_output.T
            d_carry = d_state * update
            d_state -= d_carry
            d_candidate = np.multiply(
                d_state, 1 - candidate * candidate, out=out[2 * width :]
            )
            np.multiply(d_state, update_term, out=out[width : 2 * width])
            d_candidate_proj = d_candidate * reset
            np.multiply(d_candidate - d_candidate_proj, reset_term, out=out[:width])
            d_hidden_proj = np.concatenate([out[: 2 * width], d_candidate_proj])
            gradients["recurrent"] += d_hidden_proj @ prev_state.T
            d_state = (
                d_carry + self.weights["recurrent"].T @ d_hidden_proj
            ) * state_mask

        gradients["bias"] = d_gates.sum(axis=0).sum(axis=1, keepdims=True)
        gradients["input"] = (d_gates @ embedded).sum(axis=0)
        d_embedded = self.weights["input"].T @ d_gates
        input_ids = inputs.ravel().astype(np.intp)
        unit_grads = [
            np.bincount(input_ids, d_embedded[:, unit].ravel(), self.classes[-1])
            for unit in range(width)
        ]
        gradients["embedding"] = np.array(unit_grads, state.dtype).T.copy()
        return -log_probs.sum(dtype=np.float64), gradients, states[-1]

    def trained_on(
        self,
        tokens: np.ndarray,
        batch_size: int,
        window: int,
        learning_rate: float,
        moments: Tensors,
    ) -> tuple[GruNetwork, Tensors]:
        """Train a copy for one pass over concatenated documents, using truncated backpropagation and Adam.

        The stream is split into ``batch_size`` parallel sequences, with ``window`` steps per update.
        Hidden states carry over between windows but gradients do not. The last sequence is padded
        from the start of the stream. Adam resumes from ``moments`` (empty on the first call), and
        the updated moments are returned with the network.
        """
        trained = GruNetwork(
            {name: values.copy() for name, values in self.weights.items()},
            self.classes,
            self.end,
        )
        zeros = {
            f"{kind}/{name}": 0 * values
            for name, values in self.weights.items()
            for kind in ("mean", "square")
        }
        moments = {
            name: np.array(values)
            for name, values in (zeros | {"steps": 0.0} | moments).items()
        }
        shape = batch_size, -(-len(tokens) // batch_size)
        inputs, targets = (
            np.resize(stream, shape).T.copy() for stream in (np.roll(tokens, 1), tokens)
        )
        state = self.blank_state(batch_size)
        for i in range(0, len(inputs), window):
            _, gradients, state = trained.gradients(
                inputs[i : i + window], targets[i : i + window], state
            )
            norm = (
                sum(float(np.vdot(values, values)) for values in gradients.values())
                ** 0.5
            )
            scale = 1 / max(batch_size * window, norm / _MAX_GRADIENT_NORM)
            moments["steps"] += 1
            step = float(moments["steps"])
            step_size = (
                learning_rate
                * (1 - _SQUARE_MOMENTUM**step) ** 0.5
                / (1 - _MOMENTUM**step)
            )
            for name, gradient in gradients.items():
                mean = moments[f"mean/{name}"]
                mean_square = moments[f"square/{name}"]
                gradient *= scale
                mean += (1 - _MOMENTUM) * (gradient - mean)
                mean_square += (1 - _SQUARE_MOMENTUM) * (
                    gradient * gradient - mean_square
                )
                trained.weights[name] -= (
                    step_size * mean / (np.sqrt(mean_square) + _EPSILON)
                )
        return trained, moments

    def log_likelihoods(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        chunk_size: int = _TOKENS_PER_CHUNK,
    ) -> np.ndarray:
        """Return the natural log probability of each document concatenated in ``tokens``.

        Each document is one sequence in the batch, and its state carries across windows until it ends.
        Windows grow as sequences finish, so that each holds about ``chunk_size`` tokens.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        sizes = lengths[order]
        totals = np.zeros(len(lengths))
        state = self.blank_state(len(lengths))
        offset = 0
        while n_active := np.count_nonzero(sizes > offset):
            steps = np.arange(
                offset,
                min(offset + max(chunk_size // n_active, 1), sizes[n_active // 2]),
            )[:, None]
            positions = starts[:n_active] + steps
            mask = steps < sizes[:n_active]
            states, _, _ = self._recur(
                tokens.take(positions - 1, mode="wrap"), state[:, :n_active]
            )
            flat_states = states.transpose(0, 2, 1).reshape(-1, self.width)
            log_probs, _ = self._predict(
                flat_states, tokens.take(positions.ravel(), mode="wrap")
            )
            totals[order[:n_active]] += (log_probs.reshape(mask.shape) * mask).sum(
                axis=0, dtype=np.float64
            )
            state, offset = states[-1], offset + len(steps)
        return totals
