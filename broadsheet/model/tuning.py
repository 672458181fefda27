"""Fine-tune a saved network on new feedback, with embeddings and content vectors frozen.

Training is full-batch: tasks sum their gradients, and only the total is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.matrices import to_list_array, to_matrix
from broadsheet.model.network import (
    Adam,
    Network,
    clip_by_norm_per_tensor,
    log_loss_sum,
    sigmoid,
)
from broadsheet.model.scoring import INPUT_COLUMNS, build_input_matrix
from broadsheet.operators.blocks import sum_over_partitions
from broadsheet.session import materialise

L2_PENALTY = 0.01
ADAM_LEARNING_RATE = 0.001

_MAX_NEWTON_PASSES = 100


@dataclass(frozen=True)
class Progress:
    """The state needed to resume training: weights, optimiser state and loss history.

    `losses` holds the mean log loss and the objective of each step, starting at step 0.
    `gradient` is the gradient of the objective at `network`, used by the next step.
    """

    network: Network
    adam: Adam
    gradient: np.ndarray
    losses: list[tuple[float, float]]

    @classmethod
    def start(cls, examples: DataFrame, network: Network) -> "Progress":
        """Build the step 0 state by evaluating `network` on labelled examples with their inputs."""
        return cls._measured(examples, network, Adam.at_rest(network.values), [])

    def advanced(self, examples: DataFrame) -> "Progress":
        """Return the state after one more Adam step with gradient clipping."""
        adam = replace(self.adam)
        update = adam.step(clip_by_norm_per_tensor(self.gradient), ADAM_LEARNING_RATE)
        return self._measured(
            examples, Network(self.network.values + update), adam, self.losses
        )

    @classmethod
    def _measured(
        cls, examples: DataFrame, network: Network, adam: Adam, loss_history: list
    ):
        def compute_batch_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                inputs = build_input_matrix(
                    network, *batch.select(INPUT_COLUMNS).columns
                )
                loss, gradient, _ = network.gradients(
                    inputs, np.asarray(batch["label"])
                )
                yield np.append(gradient, [loss, batch.num_rows])

        sums = sum_over_partitions(
            examples, compute_batch_sums, len(network.values) + 2
        )
        means = sums / sums[-1]
        penalised = network.penalised()
        losses = (
            float(means[-2]),
            float(means[-2] + L2_PENALTY * penalised @ penalised),
        )
        return cls(
            network,
            adam,
            means[:-2] + 2 * L2_PENALTY * penalised,
            [*loss_history, losses],
        )

    def to_document(self) -> dict:
        """Serialise the state to JSON values, preserving full double precision."""
        arrays = {
            "weights": self.network.values,
            "mean": self.adam.mean,
            "square": self.adam.square,
            "gradient": self.gradient,
        }
        return {name: values.tolist() for name, values in arrays.items()} | {
            "losses": self.losses
        }

    @classmethod
    def from_document(cls, state: dict) -> "Progress | None":
        """Restore the state serialised by `to_document`, or return None if a key is missing."""
        if not {"weights", "mean", "square", "gradient", "losses"} <= state.keys():
            return None
        adam = Adam(
            np.array(state["mean"]), np.array(state["square"]), len(state["losses"]) - 1
        )
        losses = [tuple(step) for step in state["losses"]]
        return cls(
            Network(np.array(state["weights"])),
            adam,
            np.array(state["gradient"]),
            losses,
        )


@dataclass(frozen=True)
class Recalibration:
    """A network with a refitted last layer, and its final objective value."""

    network: Network
    objective: float
    n_examples: int


def refit_last_layer(
    examples: DataFrame, network: Network, tolerance: float = 1e-6
) -> Recalibration:
    """Minimise mean log loss plus L2 over the last layer, bias included, by Newton's method.

    The penalty makes the objective strongly convex, so a gradient norm below 2 * L2 * `tolerance`
    guarantees that every parameter is within `tolerance` of the optimum.
    """

    @F.arrow_udf("array<double>")
    def extract_features(*inputs: pa.Array) -> pa.Array:
        hidden = network.features(
            network.first_sums(build_input_matrix(network, *inputs))
        )
        return to_list_array(np.column_stack([hidden, np.ones(len(hidden))]))

    features_df = examples.withColumn("features", extract_features(*INPUT_COLUMNS))
    train_df = materialise(features_df.select("label", "features"))
    parameters = np.zeros(len(network.layers["dense_3"][0]) + 1)
    step = np.zeros_like(parameters)
    best_objective = np.inf
    for _ in range(_MAX_NEWTON_PASSES):
        n_examples, objective, gradient, hessian = _evaluate_objective(
            train_df, parameters + step
        )
        if np.linalg.norm(gradient) < 2 * L2_PENALTY * tolerance:
            refitted = np.concatenate(
                [network.values[: -len(parameters)], parameters + step]
            )
            return Recalibration(Network(refitted), objective, n_examples)
        if objective > best_objective:
            step = step / 2
        else:
            parameters = parameters + step
            best_objective = objective
            step = -np.linalg.solve(hessian, gradient)
    raise ArithmeticError("The last layer did not converge.")


def _evaluate_objective(
    train_df: DataFrame, parameters: np.ndarray
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Return the row count and the penalised objective, gradient and Hessian at `parameters`."""
    size = len(parameters)

    def compute_batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            features = to_matrix(batch["features"])
            labels = np.asarray(batch["label"])
            logits = features @ parameters
            probs = sigmoid(logits)
            hessian = features.T * (probs * (1 - probs)) @ features
            totals = [batch.num_rows, log_loss_sum(logits, labels)]
            yield np.concatenate([totals, (probs - labels) @ features, hessian.ravel()])

    sums = sum_over_partitions(train_df, compute_batch_sums, 2 + size + size * size)
    loss, gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + size])
    return (
        int(sums[0]),
        float(loss[0] + L2_PENALTY * parameters @ parameters),
        gradient + 2 * L2_PENALTY * parameters,
        hessian.reshape(size, size) + 2 * L2_PENALTY * np.eye(size),
    )
