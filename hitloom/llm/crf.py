"""A linear-chain conditional random field with binary labels: bad (0) and good (1).

Sequences are concatenated into one array, with ``offsets`` marking their boundaries. An item's
unary potential is linear in its own features and those of the previous and next items (Lafferty,
McCallum and Pereira, 2001).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 50.0
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: ``weights`` (previous, current and next item columns) and 2x2 ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its whole sequence."""
        pair_marginals, _ = forward_backward(
            self.potentials(features, offsets), self.transitions, offsets
        )
        return np.clip(pair_marginals[0, 1] + pair_marginals[1, 1], 0, 1)

    def potentials(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's log odds of being good, from its own and its neighbours' features."""
        prev_scores, scores, next_scores = self.weights.T @ features.T
        has_prev = _has_predecessor(offsets)[1:]
        scores[1:] += prev_scores[:-1] * has_prev
        scores[:-1] += next_scores[1:] * has_prev
        return np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return marginals indexed by (previous label, label, item) and the total log partition.

    Both passes are prefix products of 2x2 matrices computed by recursive doubling, so a sequence of
    a million items takes twenty vectorised steps. The first matrix of each sequence has identical
    rows, which makes it independent of the preceding sequences.
    """
    factors = np.exp(transitions[:, :, None] * _has_predecessor(offsets))
    factors[:, 1] *= np.exp(potentials)
    max_length = int(np.diff(offsets).max())
    uniform = np.full((2, 1), 0.5)
    forward = _prefix_products(factors, max_length).sum(axis=0)
    backward = _prefix_products(factors.transpose(1, 0, 2)[:, :, ::-1], max_length).sum(
        axis=0
    )
    alpha = np.hstack([uniform, forward[:, :-1]])
    beta = np.hstack([backward[:, -2::-1], uniform])
    forward_pairs = alpha[:, None] * factors
    pair_scores = forward_pairs * beta
    return pair_scores / pair_scores.sum(axis=(0, 1)), float(
        np.log(forward_pairs.sum(axis=(0, 1))).sum()
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    steps: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood of ``labels`` with an L2 ``penalty``."""
    has_prev = _has_predecessor(offsets)[1:]
    observed = np.bincount(
        (2 * labels[:-1] + labels[1:])[has_prev], minlength=4
    ).reshape(2, 2)

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[4:].reshape(-1, 3), params[:4].reshape(2, 2))

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        potentials = model.potentials(features, offsets)
        pair_marginals, log_partition = forward_backward(
            potentials, model.transitions, offsets
        )
        errors = np.zeros((3, len(labels)))
        errors[1] = pair_marginals[:, 1].sum(axis=0) - labels
        errors[0, :-1], errors[2, 1:] = (
            errors[1, 1:] * has_prev,
            errors[1, :-1] * has_prev,
        )
        expected = pair_marginals[:, :, 1:] @ has_prev
        grad = np.concatenate(
            [(expected - observed).ravel(), (errors @ features).T.ravel()]
        )
        log_likelihood = (
            potentials @ labels + (model.transitions * observed).sum() - log_partition
        )
        return penalty * params @ params / 2 - log_likelihood, grad + penalty * params

    return unpack(
        _minimise_lbfgs(loss_and_grad, np.zeros(4 + 3 * features.shape[1]), steps)
    )


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the items that are not first in their sequence."""
    has_prev = np.ones(offsets[-1], bool)
    has_prev[offsets[:-1]] = False
    return has_prev


def _prefix_products(steps: np.ndarray, max_length: int) -> np.ndarray:
    products = steps / steps.sum(axis=(0, 1))
    stride = 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a loss using limited-memory BFGS with a backtracking line search (Nocedal, 1980)."""
    loss, grad = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        update = -_lbfgs_direction(grad, history)
        update /= max(1.0, np.abs(update).max())
        for _ in range(30):
            next_loss, next_grad = loss_and_grad(params + update)
            if next_loss <= loss + 1e-4 * grad @ update:
                break
            update /= 2
        if not loss - next_loss > 1e-6 * abs(loss):
            break
        if update @ (next_grad - grad) > 0:
            history.append((update, next_grad - grad))
        params = params + update
        loss = next_loss
        grad = next_grad
    return params


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = grad.copy(), []
    for update, grad_diff in reversed(history):
        alphas.append(update @ direction / (update @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        update, grad_diff = history[-1]
        direction *= update @ grad_diff / (grad_diff @ grad_diff)
    for update, grad_diff in history:
        direction += (
            alphas.pop() - grad_diff @ direction / (update @ grad_diff)
        ) * update
    return direction
