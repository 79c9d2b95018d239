"""Forward pass, backpropagation and optimiser step for a single tower on one batch."""

from collections.abc import Callable

import numpy as np

from recfunnel.kernels.arrays import sum_by_row

Layers = dict[str, np.ndarray]

LAYER_NORM_EPSILON = 1e-5
NORM_EPSILON = 1e-12
ADAM_BETAS = (0.9, 0.999)
OPTIMISER_EPSILON = 1e-8


def forward(
    layers: Layers,
    id_vectors: np.ndarray,
    inputs: np.ndarray,
    dropout_mask: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, Callable[[np.ndarray], Layers]]:
    """Return L2-normalised embeddings and a backward function that maps their gradient to per-layer gradients.

    The inputs go through two dense layers and are concatenated with the id vector, followed by a third dense layer,
    layer normalisation (Ba et al., 2016) and a fourth dense layer. The ``id`` gradient has one row per batch row.
    """
    hidden = np.maximum(inputs @ layers["w1"].T + layers["b1"], 0)
    concatenated = np.hstack([id_vectors, hidden @ layers["w2"].T + layers["b2"]])
    pre_norm = concatenated @ layers["w3"].T + layers["b3"]
    pre_norm -= _row_mean(pre_norm)
    std = np.sqrt(_row_mean(pre_norm * pre_norm) + LAYER_NORM_EPSILON)
    normed = pre_norm / std
    activations = (
        np.maximum(normed * layers["norm_scale"] + layers["norm_shift"], 0)
        * dropout_mask
    )
    output = activations @ layers["w4"].T + layers["b4"]
    l2_norm = np.maximum(np.linalg.norm(output, axis=1, keepdims=True), NORM_EPSILON)
    embeddings = output / l2_norm

    def backward(grad_embeddings: np.ndarray) -> Layers:
        gradients = {}

        def backprop_dense(
            layer_no: int, layer_input: np.ndarray, grad_output: np.ndarray
        ) -> np.ndarray:
            gradients[f"w{layer_no}"], gradients[f"b{layer_no}"] = (
                grad_output.T @ layer_input,
                grad_output.sum(axis=0),
            )
            return grad_output @ layers[f"w{layer_no}"]

        projection = (grad_embeddings * embeddings).sum(axis=1, keepdims=True)
        grad_activations = backprop_dense(
            4, activations, (grad_embeddings - projection * embeddings) / l2_norm
        )
        grad_scaled = grad_activations * (activations > 0) * dropout_mask
        gradients["norm_scale"], gradients["norm_shift"] = (grad_scaled * normed).sum(
            axis=0
        ), grad_scaled.sum(axis=0)
        grad_normed = grad_scaled * layers["norm_scale"]
        grad_pre_norm = (
            grad_normed
            - _row_mean(grad_normed)
            - normed * _row_mean(grad_normed * normed)
        ) / std
        gradients["id"], grad_features = np.hsplit(
            backprop_dense(3, concatenated, grad_pre_norm), 2
        )
        backprop_dense(
            1, inputs, backprop_dense(2, hidden, grad_features) * (hidden > 0)
        )
        return gradients

    return embeddings, backward


def contrastive_loss(
    users: np.ndarray, items: np.ndarray, temperature: float
) -> tuple[float, np.ndarray]:
    """Return the mean InfoNCE loss of a batch and its gradient with respect to ``users @ items.T``.

    Row i of both inputs is a positive pair, and all other items are in-batch negatives (van den Oord et al., 2018).
    """
    logits = users @ items.T / temperature
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits)
    exp_sums = probs.sum(axis=1)
    probs /= exp_sums[:, None]
    probs[np.diag_indices(len(users))] -= 1
    return float(np.mean(np.log(exp_sums) - np.diagonal(logits))), probs / (
        temperature * len(users)
    )


def with_optimiser_state(layers: Layers) -> Layers:
    """Return the layers plus the initial Adam state, stored as extra matrices whose keys contain a colon."""
    dense_names = [name for name in layers if name != "id"]
    moments = {
        f"{name}:{moment}": np.zeros_like(layers[name])
        for name in dense_names
        for moment in ("mean", "square")
    }
    return layers | moments | {":steps": np.zeros((1, 1), np.float32)}


class TowerTrainer:
    """Trains a task-local tower replica, using Adam for the dense layers and sparse Adagrad for the id rows.

    ``start`` includes the Adam state, so training resumes from the average of the previous replicas.
    """

    def __init__(self, start: Layers, learning_rate: float, id_learning_rate: float):
        self.start = start
        self.learning_rate = learning_rate
        self.id_learning_rate = id_learning_rate
        self.dense = {
            name: layer.copy() for name, layer in start.items() if name != "id"
        }
        self.id_changes = np.zeros(start["id"].shape, start["id"].dtype)
        self.id_squares = np.zeros((len(start["id"]), 1), start["id"].dtype)

    def embed(
        self, buckets: np.ndarray, inputs: np.ndarray, dropout_mask: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
        """Return the embeddings and a callback that applies one optimiser step given their loss gradient."""
        id_vectors = self.start["id"][buckets] + self.id_changes[buckets]
        embeddings, backward = forward(self.dense, id_vectors, inputs, dropout_mask)
        return embeddings, lambda grad_embeddings: self._step(
            buckets, backward(grad_embeddings)
        )

    def changes(self) -> Layers:
        """Return each layer's delta from its initial value."""
        return {"id": self.id_changes} | {
            name: layer - self.start[name] for name, layer in self.dense.items()
        }

    def _step(self, buckets: np.ndarray, gradients: Layers) -> None:
        rows, grad_rows = sum_by_row(buckets, gradients.pop("id"))
        self.id_squares[rows] += _row_mean(grad_rows * grad_rows)
        self.id_changes[rows] -= (
            self.id_learning_rate
            * grad_rows
            / (np.sqrt(self.id_squares[rows]) + OPTIMISER_EPSILON)
        )

        self.dense[":steps"] += 1
        (beta1, beta2), steps = ADAM_BETAS, self.dense[":steps"].item()
        step_size = self.learning_rate * (1 - beta2**steps) ** 0.5 / (1 - beta1**steps)
        for name, gradient in gradients.items():
            first_moment = self.dense[f"{name}:mean"]
            second_moment = self.dense[f"{name}:square"]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            self.dense[name] -= (
                step_size
                * first_moment
                / (np.sqrt(np.abs(second_moment)) + OPTIMISER_EPSILON)
            )


def _row_mean(matrix: np.ndarray) -> np.ndarray:
    return matrix.mean(axis=1, keepdims=True)
