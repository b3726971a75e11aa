"""A word-level SVM using a string subsequence kernel and the Nyström approximation.

The kernel measures similarity by shared subsequences, with a penalty for gaps (Lodhi et al., 2002),
so inserting or deleting a letter only slightly reduces similarity. The SVM is trained in the span
of a set of landmark words (Williams and Seeger, 2001). The weighted sum of the landmarks is then
collapsed into one weight per subsequence, which makes scoring time independent of the number of
landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tenure.llm.arrays import expand_ranges

MAX_LETTERS = 16
WORD_TYPE = f"U{MAX_LETTERS}"
MIN_MARGIN = -1.0

_SLOT_BITS = 20
_VALUE_BATCH_SIZE = 2**17
_WORD_BATCH_SIZE = 64
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity between words over subsequences of size `length`, feature-hashed into slots.

    Word boundaries count as letters. Each skipped letter multiplies a subsequence's weight by `decay`.
    """

    length: int = 3
    decay: float = 0.8

    def occurrences(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, subsequence hash slots, subsequence weights) per batch of equal-length words."""
        padded = np.strings.add(np.strings.add(" ", words), " ")
        sizes = np.strings.str_len(padded)
        code_points = padded.view(np.uint32).reshape(len(padded), padded.itemsize // 4)
        multipliers = (
            np.random.default_rng(0).integers(2**31, size=self.length, dtype=np.uint32)
            * 2
            + 1
        )
        for size in np.unique(sizes[sizes >= self.length]):
            positions = np.array(list(combinations(range(size), self.length)))
            weights = (
                self.decay ** (positions[:, -1] - positions[:, 0] + 1 - self.length)
            ).astype(np.float32)
            word_indices = np.flatnonzero(sizes == size)
            for batch in np.array_split(
                word_indices,
                1 + len(word_indices) * len(positions) // _VALUE_BATCH_SIZE,
            ):
                slots = np.zeros((len(positions), len(batch)), np.uint32)
                for multiplier, position in zip(multipliers, positions.T):
                    slots ^= (
                        code_points[batch, :size].T * multiplier >> (32 - _SLOT_BITS)
                    )[position]
                yield batch, slots, weights

    def features(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse features as (word indices, slots, values), sorted by word index."""
        keys = [np.empty(0, np.int64)]
        weights = [np.empty(0)]
        for batch, slots, batch_weights in self.occurrences(words):
            keys.append((batch << _SLOT_BITS | slots).ravel())
            weights.append(np.repeat(batch_weights, len(batch)))
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        rows = keys >> _SLOT_BITS
        values = np.bincount(inverse, np.concatenate(weights))
        return (
            rows,
            keys % 2**_SLOT_BITS,
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )

    def matrix(self, words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        columns, slots, values = self.features(landmarks)
        slot_order = np.argsort(slots)
        columns = columns[slot_order]
        slots = slots[slot_order]
        values = values[slot_order]
        kernel = np.zeros((len(words), len(landmarks)))
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            rows, row_slots, row_values = self.features(
                words[start : start + _WORD_BATCH_SIZE]
            )
            left, right = expand_ranges(
                np.searchsorted(slots, row_slots),
                np.searchsorted(slots, row_slots, "right"),
            )
            flat_indices = (start + rows[left]) * len(landmarks) + columns[right]
            np.add.at(kernel.ravel(), flat_indices, row_values[left] * values[right])
        return kernel


@dataclass(frozen=True)
class KernelSvm:
    """A fitted SVM whose weighted landmarks are stored as summed `weights` over subsequence hash `slots`."""

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: np.ndarray) -> np.ndarray:
        """Return the decision value of each word, clipped below at MIN_MARGIN."""
        dense_weights = np.zeros(2**_SLOT_BITS, np.float32)
        dense_weights[self.slots] = self.weights
        # A word's norm is smallest when no subsequence repeats. This bound prunes most words without the exact norm.
        upper_bounds = np.zeros(len(words))
        for batch, slots, weights in self.kernel.occurrences(words):
            upper_bounds[batch] = (
                weights @ dense_weights.take(slots) / np.linalg.norm(weights)
            )
        candidates = np.flatnonzero(
            np.maximum(upper_bounds, 0) + self.bias > MIN_MARGIN
        )
        margins = np.full(len(words), MIN_MARGIN)
        for batch in np.array_split(
            candidates, 1 + len(candidates) // (16 * _WORD_BATCH_SIZE)
        ):
            rows, slots, values = self.kernel.features(words[batch])
            margins[batch] = (
                np.bincount(rows, values * dense_weights[slots], len(batch)) + self.bias
            )
        return np.maximum(margins, MIN_MARGIN)


def fit_svm(
    kernel: SubsequenceKernel,
    words: np.ndarray,
    signs: np.ndarray,
    costs: np.ndarray,
    landmarks: np.ndarray,
) -> KernelSvm:
    """Fit an SVM by minimizing squared hinge loss, with labels `signs` (1 or -1) and sample weights `costs`."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = np.column_stack(
        [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
    )

    coef, active = None, np.ones(len(words), bool)
    for _ in range(_NEWTON_STEPS):
        weighted = features[active].T * costs[active]
        coef = np.linalg.solve(
            weighted @ features[active] + np.eye(features.shape[1]),
            weighted @ signs[active],
        )
        active, prev_active = signs * (features @ coef) < 1, active
        if np.array_equal(active, prev_active):
            break

    rows, slots, values = kernel.features(landmarks)
    slots, inverse = np.unique(slots, return_inverse=True)
    return KernelSvm(
        kernel,
        slots,
        np.bincount(inverse, values * (whitening @ coef[:-1])[rows]),
        coef[-1],
    )
