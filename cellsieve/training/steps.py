"""Optimisers that update weights from the gradients computed by Spark tasks."""

from collections import deque
from collections.abc import Callable, Mapping

import numpy as np


class AdamW:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates weights in place."""

    def __init__(self, weights: dict[str, np.ndarray], decay: float, epsilon: float):
        self.weights = weights
        self.decay = decay
        self.epsilon = epsilon
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, tuple], lr: float) -> None:
        """Update each named weight from its (rows, gradient) pair; ``...`` selects all rows."""
        self._steps += 1
        m_correction = 1 - 0.9**self._steps
        v_correction = 1 - 0.999**self._steps
        for name, (rows, gradient) in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            weights = self.weights[name]
            m = exp_avg[rows] = 0.9 * exp_avg[rows] + 0.1 * gradient
            v = exp_avg_sq[rows] = 0.999 * exp_avg_sq[rows] + 0.001 * gradient**2
            update = m / (np.sqrt(v / v_correction) + self.epsilon)
            weights[rows] = (1 - lr * self.decay) * weights[
                rows
            ] - lr / m_correction * update


class LBFGS:
    """L-BFGS with an ask-and-tell interface, so that several fits can share each data pass.

    The caller evaluates ``trial`` and reports the result to ``tell``. ``point``, ``value`` and
    ``gradient`` describe the best iterate so far.
    """

    def __init__(self, initial_point: np.ndarray, history_size: int = 10):
        self.point = self.trial = initial_point
        self.value = np.inf
        self.gradient = np.zeros_like(initial_point)
        self._history = deque(maxlen=history_size)

    def tell(
        self,
        value: float,
        gradient: np.ndarray,
        precondition: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        """Accept ``trial`` and propose the next one, or backtrack if the Armijo condition fails."""
        s = self.trial - self.point
        y = gradient - self.gradient
        if value > self.value + 1e-4 * self.gradient @ s:
            self.trial = self.point + 0.3 * s
            return
        if s @ y > 0:
            self._history.append((s, y, s @ y))
        self.point, self.value, self.gradient = self.trial, value, gradient
        self.trial = self.point - self._step(precondition)

    def _step(self, precondition: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        step, alphas = self.gradient.copy(), []
        for s, y, sy in reversed(self._history):
            alphas.append(s @ step / sy)
            step -= alphas[-1] * y
        step = precondition(step)
        if self._history:
            _, y, sy = self._history[-1]
            step *= sy / (y @ precondition(y))
        for (s, y, sy), alpha in zip(self._history, reversed(alphas)):
            step += (alpha - y @ step / sy) * s
        return step
