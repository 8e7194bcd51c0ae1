"""Principal axes of a symmetric matrix by spectral divide and conquer.

The polar factor of a matrix less a multiple of the identity has eigenvalues 1
and -1, for the eigenvalues above and below that multiple. Half its sum with the
identity projects on the upper ones. So the space is cut in two, again and again,
until each part has one direction.
"""

from __future__ import annotations

import numpy as np

ROUNDING = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley steps on QR factors."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    least = max(np.linalg.svd(factor, compute_uv=False)[-1] / 2, ROUNDING / 16)  # below every singular value
    while True:
        root = np.cbrt(4 * (1 - least ** 2) / least ** 4)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))[0]
        new = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        moved, factor = np.linalg.norm(new - factor), new
        least = min(least * (a + b * least ** 2) / (1 + c * least ** 2), 1.0)
        if moved < np.cbrt(ROUNDING) and 1 - least < 10 * ROUNDING:
            return factor


def split_space(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the spaces with the upper and the lower eigenvalues of a symmetric matrix."""
    size = len(matrix)
    values = np.diag(matrix)
    spread = np.linalg.norm(matrix - values.mean() * np.eye(size)) / np.sqrt(size)
    directions = np.random.default_rng(0).standard_normal((size, size))
    for aside in (0, 0.1, -0.1, 0.03, -0.03, 0.17, -0.17):  # the mean of the eigenvalues may be one of them
        shifted = matrix - (values.mean() + aside * spread) * np.eye(size)
        upper = (polar_factor(shifted) + np.eye(size)) / 2
        upper = (upper + upper.T) / 2
        count = round(np.trace(upper))
        if 0 < count < size and np.linalg.norm(upper @ upper - upper) < 1e-10 * size:
            break
    else:
        raise np.linalg.LinAlgError("no multiple of the identity parts the eigenvalues")
    bases = []
    for projector, among in ((upper, directions[:, :count]), (np.eye(size) - upper, directions[:, count:])):
        basis = np.linalg.qr(projector @ among)[0]
        bases.append(np.linalg.qr(projector @ basis)[0])
    return bases[0], bases[1]


def principal_axes(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    negligible = ROUNDING * np.linalg.norm(matrix)

    def axes(part: np.ndarray, wanted: int) -> np.ndarray:
        size = len(part)
        if size == 1 or np.linalg.norm(part - np.trace(part) / size * np.eye(size)) <= size * negligible:
            return np.eye(size)  # equal eigenvalues: any axes will do
        upper, lower = split_space(part)
        found = upper @ axes(upper.T @ part @ upper, wanted)
        if found.shape[1] < wanted:
            found = np.hstack([found, lower @ axes(lower.T @ part @ lower, wanted - found.shape[1])])
        return found

    found = axes(matrix, wanted)
    values = np.einsum("ij,ik,kj->j", found, matrix, found)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], found[:, order]
