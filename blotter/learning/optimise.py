"""L-BFGS minimisation of smooth functions within a single task."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

type Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Maximum number of step sizes tried in one line search.
MAX_LINE_SEARCH_TRIALS = 20


class _LineSearchTrial(NamedTuple):
    """The loss, directional derivative and gradient at one trial step size."""

    length: float
    value: float
    slope: float
    gradient: np.ndarray


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a convex ``loss`` that returns (value, gradient), using L-BFGS with backtracking."""
    point, (value, gradient), history = start, loss(start), deque(maxlen=20)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        while (trial := loss(point + step))[0] > value + 1e-4 * gradient @ step + 1e-12:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 1e-12:
            history.append((step, grad_diff))
        improvement, point, (value, gradient) = value - trial[0], point + step, trial
        if improvement <= 1e-6 * max(abs(value), 1):
            break
    return point


def iterate_lbfgs(
    loss: Loss, start: np.ndarray, tolerance: float = 1e-6
) -> Iterator[np.ndarray]:
    """Yield each L-BFGS iterate until convergence, using a strong Wolfe line search.

    The settings match Spark ML's, so the same iteration limit produces the same model.
    """
    point, (value, gradient), history = start, loss(start), deque(maxlen=10)
    initial_value = value
    recent_values = deque([np.inf], maxlen=20)
    while np.linalg.norm(gradient) > max(tolerance * value, 1e-8):
        direction = -_newton_step(gradient, history) if history else -gradient
        step_size = 1 / np.linalg.norm(direction) if point is start else 1
        if (
            trial := _wolfe_line_search(
                loss, point, value, gradient, direction, step_size
            )
        ) is None:
            if not history:
                return
            history.clear()
            continue
        step = trial.length * direction
        history.append((step, trial.gradient - gradient))
        point = point + step
        value = trial.value
        gradient = trial.gradient
        yield point
        recent_values.append(value)
        if max(recent_values) - value <= tolerance * initial_value:
            return


def points_at_iterations(
    loss: Loss, start: np.ndarray, max_iters: Sequence[int]
) -> Iterator[np.ndarray]:
    """Run L-BFGS once and yield the iterate at each limit in ``max_iters`` (ascending)."""
    latest = deque([start], maxlen=1)
    iterates = iterate_lbfgs(loss, start)
    for prev_limit, limit in pairwise([0, *max_iters]):
        latest.extend(islice(iterates, limit - prev_limit))
        yield latest[0]


def max_loss_evaluations(max_iter: int) -> int:
    """Return an upper bound on loss calls in ``iterate_lbfgs``, at two line searches per step."""
    return 1 + 2 * MAX_LINE_SEARCH_TRIALS * max_iter


def _wolfe_line_search(
    loss: Loss,
    point: np.ndarray,
    value: float,
    gradient: np.ndarray,
    direction: np.ndarray,
    step_size: float,
) -> _LineSearchTrial | None:
    """Return a step that satisfies the strong Wolfe conditions, or ``None`` if none is found."""
    initial = _LineSearchTrial(0, value, gradient @ direction, gradient)
    best, bracket_end = initial, None
    for _ in range(MAX_LINE_SEARCH_TRIALS):
        value, gradient = loss(point + step_size * direction)
        trial = _LineSearchTrial(step_size, value, gradient @ direction, gradient)
        if (
            value > initial.value + 1e-4 * step_size * initial.slope
            or value >= best.value
        ):
            bracket_end = trial
        elif abs(trial.slope) <= 0.9 * abs(initial.slope):
            return trial
        else:
            best, bracket_end = trial, (
                best if trial.slope * (step_size - best.length) >= 0 else bracket_end
            )
        step_size = (
            1.5 * step_size
            if bracket_end is None
            else _cubic_interpolate(best, bracket_end)
        )
    return None


def _cubic_interpolate(*endpoints: _LineSearchTrial) -> float:
    """Return the step size minimising the cubic through two trials, clipped away from both."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * np.clip(fraction, 0.1, 0.9)


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
