"""A two-layer softmax network and its optimizer. Input matrices have one column per example."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Perceptron(NamedTuple):
    """A ReLU hidden layer followed by a linear output layer with one logit per class."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        input_size: int,
        hidden_size: int,
        class_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> "Perceptron":
        """Initialize a network that predicts the normalized `class_weights` for any input. They must be positive."""
        params = (
            rng.normal(0, np.sqrt(2 / input_size), (hidden_size, input_size)),
            np.zeros((hidden_size, 1)),
            np.zeros((len(class_weights), hidden_size)),
            np.log(class_weights / class_weights.sum())[:, None],
        )
        return cls(*(param.astype(np.float32) for param in params))

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logits, with each example's maximum logit subtracted."""
        hidden = self.hidden_weights @ inputs
        hidden += self.hidden_bias
        hidden *= hidden > 0
        logits = self.output_weights @ hidden
        logits += self.output_bias
        logits -= logits.max(axis=0)
        return hidden, logits

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the predicted log-probability of each example's target class."""
        _, logits = self.forward(inputs)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the four parameter arrays and the inputs."""
        hidden, logits = self.forward(inputs)
        logit_grads = np.exp(logits, out=logits)
        logit_grads *= 1 / (logit_grads.sum(axis=0) * len(targets))
        logit_grads[targets, np.arange(len(targets))] -= 1 / len(targets)
        hidden_grads = self.output_weights.T @ logit_grads
        hidden_grads *= hidden > 0
        ones = np.ones((len(targets), 1), logit_grads.dtype)
        param_grads = [
            hidden_grads @ inputs.T,
            hidden_grads @ ones,
            logit_grads @ hidden.T,
            logit_grads @ ones,
        ]
        return param_grads, self.hidden_weights.T @ hidden_grads


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the given parameters in place."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.999, 1e-8

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to each parameter."""
        self._steps += 1
        learning_rate *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (
                gradient * gradient - second_moment
            )
            param -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self.EPSILON)
            )
