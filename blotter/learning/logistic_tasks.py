"""Per-task loss and gradient computation for logistic regression."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of term counts multiplied at a time, chosen so that the products fit in the CPU cache.
CELLS_AT_A_TIME = 2_048
# Maximum number of (example, class) scores held in memory at once.
SCORES_AT_A_TIME = 1 << 20

# Applies a function to every batch of examples, local or distributed, and sums the results.
type AddUp = Callable[[Callable[[pa.RecordBatch], np.ndarray]], np.ndarray]


class SparseMatrix:
    """Sparse matrix for repeated products. Rows of similar length are grouped and zero-padded."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
    ):
        order = np.argsort(rows, kind="stable")
        columns = np.pad(columns[order], (0, 1))
        values = np.append(values[order], 0.0)
        lengths = np.bincount(rows, minlength=n_rows)
        starts = np.cumsum(lengths) - lengths
        remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        self.n_rows, self.parts = n_rows, []
        while len(remaining):
            width = lengths[remaining[0]]
            group = remaining[: CELLS_AT_A_TIME // width + 1]
            group = group[2 * lengths[group] > width]
            for start in range(0, width, CELLS_AT_A_TIME):
                offsets = np.arange(start, min(width, start + CELLS_AT_A_TIME))
                indices = np.where(
                    offsets < lengths[group, None], starts[group, None] + offsets, -1
                )
                self.parts.append((group, columns[indices], values[indices][:, None]))
            remaining = remaining[len(group) :]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.n_rows, dense.shape[1]))
        self.add_product(dense, product)
        return product

    def add_product(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Add ``self @ dense`` to ``out`` in place, skipping empty rows."""
        for rows, columns, values in self.parts:
            out[rows] += (values @ dense.take(columns, axis=0))[:, 0]


class Chunk(NamedTuple):
    """A batch of examples scored together, each weighted by its fraction of all reports."""

    by_row: SparseMatrix
    by_term: SparseMatrix
    labels: np.ndarray
    shares: np.ndarray


class Objective:
    """Weighted mean log loss with an L2 penalty on standardised features.

    A point (parameter vector) holds each term's slopes by class, followed by the intercepts. A
    feature's variance is its sum of squared deviations divided by the degrees of freedom, ``dof``.
    ``sizes`` holds the number of reports in each class.
    """

    def __init__(
        self,
        sum_over_batches: AddUp,
        sizes: np.ndarray,
        n_terms: int,
        penalty: float,
        dof: float,
    ):
        self.sizes = sizes
        self.penalty = penalty
        n = sizes.sum()

        def compute_partial_means(batch: pa.RecordBatch) -> np.ndarray:
            rows, terms, counts = _to_coo(batch["terms"], batch["counts"])
            return np.bincount(
                terms, batch["weight"].to_numpy()[rows] / n * counts, n_terms
            )

        def compute_variance_stats(batch: pa.RecordBatch) -> np.ndarray:
            rows, terms, counts = _to_coo(batch["terms"], batch["counts"])
            weights = batch["weight"].to_numpy()[rows]
            squares = weights * (counts - mean[terms]) ** 2
            return np.stack(
                [np.bincount(terms, stat, n_terms) for stat in (squares, weights)]
            )

        self.mean = mean = sum_over_batches(compute_partial_means)
        sum_squares, n_nonzero = sum_over_batches(compute_variance_stats)
        centred_norm = np.sqrt(sum_squares + (n - n_nonzero) * mean**2)
        has_variance = centred_norm > 1e-9 * mean * np.sqrt(n)
        self.scale = np.divide(
            np.sqrt(dof), centred_norm, out=np.zeros(n_terms), where=has_variance
        )

    def lay_out(self, examples: pa.RecordBatch) -> Iterator[Chunk]:
        """Convert a batch of examples into the chunks that ``loss`` expects."""
        for batch in _split_batch(examples, len(self.sizes)):
            rows, terms, counts = _to_coo(batch["terms"], batch["counts"])
            weights = batch["weight"].to_numpy() / self.sizes.sum()
            by_row = SparseMatrix(rows, terms, counts, len(batch))
            by_term = SparseMatrix(terms, rows, counts, len(self.mean))
            yield Chunk(by_row, by_term, batch["label_code"].to_numpy(), weights)

    def start(self) -> np.ndarray:
        """Return the initial point, which predicts from the class priors alone."""
        return np.append(
            np.zeros(len(self.mean) * len(self.sizes)), np.log1p(self.sizes)
        )

    def parameters(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slopes (by term and class) and intercepts on the original feature scale."""
        theta = point.reshape(-1, len(self.sizes))
        slopes = theta[:-1] * self.scale[:, None]
        return slopes, theta[-1] - self.mean @ slopes

    def loss(
        self, point: np.ndarray, chunks: Iterable[Chunk]
    ) -> tuple[float, np.ndarray]:
        """Return the value and gradient of the penalty plus the partial loss over ``chunks``."""
        slopes, intercepts = self.parameters(point)
        penalised = point[: slopes.size]
        value = self.penalty * (penalised @ penalised) / 2
        gradient = np.zeros_like(point)
        slope_grad = gradient[: slopes.size].reshape(slopes.shape)
        intercept_grad = gradient[slopes.size :]
        for by_row, by_term, labels, weights in chunks:
            logits = by_row @ slopes
            label_indices = (np.arange(len(labels)), labels)
            logits += intercepts
            logits -= logits.max(axis=1, keepdims=True)
            errors = np.exp(logits)
            sum_exp = errors.sum(axis=1)
            value += weights @ (np.log(sum_exp) - logits[label_indices])
            errors *= (weights / sum_exp)[:, None]
            errors[label_indices] -= weights
            by_term.add_product(errors, slope_grad)
            intercept_grad += errors.sum(axis=0)
        slope_grad -= np.outer(self.mean, intercept_grad)
        slope_grad *= self.scale[:, None]
        gradient[: slopes.size] += self.penalty * penalised
        return value, gradient


class LogisticLoss(Objective):
    """Callable objective for examples that are all held in a single task."""

    def __init__(
        self, examples: pa.RecordBatch, n_terms: int, penalty: float, dof: float
    ):
        sizes = np.bincount(
            examples["label_code"].to_numpy(), examples["weight"].to_numpy()
        )
        batches = _split_batch(examples, len(sizes))
        super().__init__(
            lambda func: sum(map(func, batches)), sizes, n_terms, penalty, dof
        )
        self.chunks = list(self.lay_out(examples))

    def __call__(self, point: np.ndarray) -> tuple[float, np.ndarray]:
        return self.loss(point, self.chunks)


def _split_batch(examples: pa.RecordBatch, n_classes: int) -> list[pa.RecordBatch]:
    batch_size = SCORES_AT_A_TIME // n_classes + 1
    return [
        examples.slice(offset, batch_size)
        for offset in range(0, len(examples), batch_size)
    ]


def _to_coo(terms: pa.ListArray, counts: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row indices, term indices and counts in coordinate (COO) format."""
    rows = np.arange(len(terms), dtype=np.int32).repeat(
        terms.value_lengths().to_numpy()
    )
    return rows, terms.flatten().to_numpy(), counts.flatten().to_numpy()
