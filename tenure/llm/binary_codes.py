"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MIN_CODE_BITS = 64
_MAX_COMPONENTS = 128
_ITERATIONS = 30
_CALIBRATION_PAIRS = 4096

# Centring widens the angles between vectors near the centroid. With this cap, they at most double.
_MAX_CENTROID_NORM = 0.5


@dataclass(frozen=True)
class BinaryCodes:
    """A binary encoder whose codes are split into substrings of `key_bits` bits, one key per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int = 0
    """Maximum Hamming distance between the codes of a candidate pair."""

    @property
    def width(self) -> int:
        return len(self.centre)

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one integer key per table."""
        bits = (unit_vectors - self.centre) @ self.projection > 0
        return bits.reshape(-1, self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits, dtype=np.int32)
        )

    def distances(self, keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
        """Return the pairwise Hamming distances between the full codes in `keys` and `other_keys`."""
        return (
            self.projection.shape[1] - self._signs(keys) @ self._signs(other_keys).T
        ) / 2

    def _signs(self, keys: np.ndarray) -> np.ndarray:
        bits = keys[:, :, None] >> np.arange(self.key_bits, dtype=np.int32) & 1
        return (
            (2 * bits - 1)
            .reshape(len(keys), self.projection.shape[1])
            .astype(np.float32)
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codes(
    unit_vectors: np.ndarray, key_bits: int, cosine: float, recall: float
) -> BinaryCodes:
    """Fit binary codes that reach the target `recall` for pairs whose similarity is exactly `cosine`.

    Tables are added until that fraction of calibration pairs collide in at least one table. A
    rotation yields one bit per principal component, so longer codes concatenate rotations learned
    from different random initialisations.
    """
    rng = np.random.default_rng(0)
    centre = unit_vectors.mean(axis=0)
    centre /= max(1.0, np.linalg.norm(centre) / _MAX_CENTROID_NORM)
    centred = unit_vectors - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    anchors, neighbours = _generate_calibration_pairs(unit_vectors, cosine, rng)

    directions = np.empty((len(centre), 0))
    num_tables = math.ceil(_MIN_CODE_BITS / key_bits)
    while True:
        while directions.shape[1] < num_tables * key_bits:
            directions = np.hstack(
                [directions, components @ learn_rotation(centred @ components, rng)]
            )
        codes = BinaryCodes(centre, directions[:, : num_tables * key_bits], key_bits)
        diff_bits = codes.keys(anchors) ^ codes.keys(neighbours)
        radius = int(np.bitwise_count(diff_bits).sum(axis=1).max())
        if (diff_bits == 0).any(axis=1).mean() >= recall:
            return replace(codes, radius=radius)
        if num_tables >= _MIN_CODE_BITS + 4 * key_bits:
            return _shorten_keys(unit_vectors, codes, cosine, recall)
        num_tables += 1 + num_tables // 8


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation with orthogonal Procrustes updates."""
    dim = points.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dim, dim))).Q
    for _ in range(_ITERATIONS):
        signs = np.where(points @ rotation > 0, 1.0, -1.0)
        # Adding the current rotation preserves it in directions that a small sample does not span.
        u, _, vt = np.linalg.svd(points.T @ signs + rotation)
        rotation = u @ vt
    return rotation


def _shorten_keys(
    unit_vectors: np.ndarray, codes: BinaryCodes, cosine: float, recall: float
) -> BinaryCodes:
    """Refit with shorter keys for a low similarity threshold, falling back to one key for all vectors."""
    if codes.key_bits > 1:
        return fit_codes(unit_vectors, codes.key_bits * 3 // 4, cosine, recall)
    return BinaryCodes(codes.centre, np.zeros((codes.width, 1)), key_bits=1)


def _generate_calibration_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at `cosine` from perturbed sample vectors, since in-sample codes are unrealistically stable."""
    anchors = _rotate_randomly(
        unit_vectors[rng.integers(len(unit_vectors), size=_CALIBRATION_PAIRS)],
        math.sqrt(0.5),
        rng,
    )
    return anchors, _rotate_randomly(anchors, cosine, rng)


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
