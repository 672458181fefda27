"""The arithmetic of the 132-32-16-1 scoring network, for use on batches inside tasks.

Its input is a user embedding, an article embedding and the article's content vector, so another
size of vocabulary changes its width. It has a few thousand parameters whatever the size of the
data, so every task can be handed a copy.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from broadsheet.settings import EMBEDDING_SIZE, VOCABULARY_SIZE

INPUT_SIZE = 2 * EMBEDDING_SIZE + VOCABULARY_SIZE

# The shape of each layer's weights. Every layer also has one bias per output.
LAYERS = {
    "dense_1": (INPUT_SIZE, 32),
    "norm_1": (32,),
    "dense_2": (32, 16),
    "norm_2": (16,),
    "dense_3": (16, 1),
}
NORM_EPSILON = 0.001

N_PARAMETERS = sum(math.prod(weights) + weights[-1] for weights in LAYERS.values())
_FIRST_LAYER_WIDTH = LAYERS["dense_1"][1]


def layer_shapes(n_inputs: int) -> dict[str, tuple[int, ...]]:
    """`LAYERS` for a network with another number of inputs."""
    return LAYERS | {"dense_1": (n_inputs, _FIRST_LAYER_WIDTH)}


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss_sum(logits: np.ndarray, labels: np.ndarray) -> float:
    """The total unclipped log loss of a batch."""
    return float((np.logaddexp(0, logits) - labels * logits).sum())


def _unflatten_parameters(values: np.ndarray) -> list[np.ndarray]:
    """Views of a flat parameter vector: weights, then bias, of each layer in turn."""
    layers = layer_shapes(
        INPUT_SIZE + (len(values) - N_PARAMETERS) // _FIRST_LAYER_WIDTH
    )
    shapes = [shape for weights in layers.values() for shape in (weights, weights[-1:])]
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(values, ends[:-1]), shapes)
    ]


def _relu_layer_norm(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rectify each row and bring it to mean 0 and variance 1; also returns the divisors."""
    active = np.maximum(sums, 0)
    active -= active.mean(axis=1, keepdims=True)
    spread = np.sqrt((active * active).mean(axis=1, keepdims=True) + NORM_EPSILON)
    return active / spread, spread


@dataclass(frozen=True)
class Network:
    """All weights and biases as one flat vector, which is easy to add up and average."""

    values: np.ndarray

    @classmethod
    def untrained(cls, seed: int, vocabulary_size: int = VOCABULARY_SIZE) -> "Network":
        """Glorot-uniform weights, unit gains and zero biases."""
        n_parameters = (
            N_PARAMETERS + (vocabulary_size - VOCABULARY_SIZE) * _FIRST_LAYER_WIDTH
        )
        random = np.random.default_rng(seed)
        network = cls(np.zeros(n_parameters))
        for weights, _ in network.layers.values():
            limit = math.sqrt(6 / sum(weights.shape))
            weights[...] = (
                random.uniform(-limit, limit, weights.shape) if weights.ndim == 2 else 1
            )
        return network

    @cached_property
    def layers(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """The weights and bias of each layer by name."""
        tensors = _unflatten_parameters(self.values)
        return dict(zip(LAYERS, zip(tensors[::2], tensors[1::2])))

    @property
    def n_inputs(self) -> int:
        """The width of the input: both embeddings and the content vector."""
        return len(self.layers["dense_1"][0])

    @property
    def vocabulary_size(self) -> int:
        """The length of the content vectors that this network takes."""
        return self.n_inputs - 2 * EMBEDDING_SIZE

    def first_sums(self, inputs: np.ndarray) -> np.ndarray:
        """The first layer's sums: user part plus article part."""
        weights, bias = self.layers["dense_1"]
        return inputs @ weights + bias

    def user_part(self, embeddings: np.ndarray) -> np.ndarray:
        """The users' share of the first layer's sums, which is the same for every article."""
        return embeddings @ self.layers["dense_1"][0][:EMBEDDING_SIZE]

    def article_part(self, embeddings_and_content: np.ndarray) -> np.ndarray:
        """The articles' share of the first layer's sums, which is the same for every user."""
        weights, bias = self.layers["dense_1"]
        return embeddings_and_content @ weights[EMBEDDING_SIZE:] + bias

    def features(self, first_sums: np.ndarray) -> np.ndarray:
        """The inputs of the last layer."""
        weights, bias = self._folded("norm_1", "dense_2")
        gain, shift = self.layers["norm_2"]
        return (
            _relu_layer_norm(_relu_layer_norm(first_sums)[0] @ weights + bias)[0] * gain
            + shift
        )

    def scores(self, first_sums: np.ndarray) -> np.ndarray:
        """The chance of a read for each row of first-layer sums."""
        sums = first_sums.T
        for projection, bias in self._scoring_steps:
            active = np.maximum(sums, 0)
            projected = projection @ active
            variance = (
                np.einsum("ij,ij->j", active, active) / len(active) - projected[-1] ** 2
            )
            sums = projected[:-1]
            sums *= 1 / np.sqrt(variance + NORM_EPSILON)
            sums += bias
        return sigmoid(sums[0])

    def highest_score(self) -> float:
        """A score that no input exceeds: n standardised values have length at most sqrt(n)."""
        weights, bias = self._folded("norm_2", "dense_3")
        return float(
            sigmoid(math.sqrt(len(weights)) * np.linalg.norm(weights) + bias[0])
        )

    def _folded(self, norm: str, dense: str) -> tuple[np.ndarray, np.ndarray]:
        """One dense layer that also does the centring, gain and shift of the norm before it."""
        (gain, shift), (weights, bias) = self.layers[norm], self.layers[dense]
        scaled = gain[:, None] * weights
        return scaled - scaled.mean(axis=0), shift @ weights + bias

    @cached_property
    def _scoring_steps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The folded layers, each with one more output that yields the mean of its inputs."""
        folded = [self._folded("norm_1", "dense_2"), self._folded("norm_2", "dense_3")]
        return [
            (np.vstack([w.T, np.full(len(w), 1 / len(w))]), b[:, None])
            for w, b in folded
        ]

    def gradients(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        dropout: float = 0.0,
        random: np.random.Generator | None = None,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """A batch's total log loss, and its gradients by the parameters and both embeddings."""
        blocks, signal = [], inputs
        for dense, norm in (("dense_1", "norm_1"), ("dense_2", "norm_2")):
            (weights, bias), (gain, shift) = self.layers[dense], self.layers[norm]
            sums = signal @ weights + bias
            unit, spread = _relu_layer_norm(sums)
            kept = (
                (random.random(unit.shape) >= dropout) / (1 - dropout)
                if dropout
                else 1.0
            )
            blocks.append((signal, sums > 0, unit, spread, kept, gain, weights))
            signal = (unit * gain + shift) * kept

        weights, bias = self.layers["dense_3"]
        logits = (signal @ weights + bias)[:, 0]
        error = (sigmoid(logits) - labels)[:, None]
        parts = [signal.T @ error, error.sum(axis=0)]
        for signal, active, unit, spread, kept, gain, own_weights in reversed(blocks):
            by_output = error @ weights.T * kept
            by_unit = by_output * gain
            by_unit -= by_unit.mean(axis=1, keepdims=True)
            by_unit -= unit * (by_unit * unit).mean(axis=1, keepdims=True)
            error = by_unit / spread * active
            weights = own_weights
            by_norm = [(by_output * unit).sum(axis=0), by_output.sum(axis=0)]
            parts = [signal.T @ error, error.sum(axis=0), *by_norm, *parts]
        by_parameters = np.concatenate([part.ravel() for part in parts])
        return (
            log_loss_sum(logits, labels),
            by_parameters,
            error @ weights[: 2 * EMBEDDING_SIZE].T,
        )

    def penalised(self) -> np.ndarray:
        """The parameter vector with all but the weights of the two hidden layers set to 0."""
        kept = Network(np.zeros_like(self.values))
        for name in ("dense_1", "dense_2"):
            kept.layers[name][0][...] = self.layers[name][0]
        return kept.values


def clip_by_norm(gradient: np.ndarray) -> np.ndarray:
    """`gradient` scaled down to length 1 if it is longer."""
    return gradient / max(1.0, np.linalg.norm(gradient))


def clip_by_norm_per_tensor(gradient: np.ndarray) -> np.ndarray:
    """A flat gradient in which each weights or bias list is clipped on its own."""
    return np.concatenate(
        [clip_by_norm(part).ravel() for part in _unflatten_parameters(gradient)]
    )


@dataclass
class Adam:
    """The state of the Adam optimiser (Kingma and Ba, 2015) for one array of parameters."""

    mean: np.ndarray
    square: np.ndarray
    n_steps: float = 0

    @classmethod
    def at_rest(cls, parameters: np.ndarray) -> "Adam":
        """The state before the first step."""
        return cls(np.zeros_like(parameters), np.zeros_like(parameters))

    def step(self, gradient: np.ndarray, rate: float) -> np.ndarray:
        """Take in a gradient and return what to add to the parameters."""
        self.n_steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        unbiased_mean = self.mean / (1 - 0.9**self.n_steps)
        return (
            -rate
            * unbiased_mean
            / (np.sqrt(self.square / (1 - 0.999**self.n_steps)) + 1e-7)
        )
