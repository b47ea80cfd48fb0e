"""Block Jacobi-Davidson eigensolver (Sleijpen and van der Vorst, 1996; Fokkema et al., 1998).

The solver is matrix-free: it accesses the matrix only through ``multiply``, and each call scans the full dataset. All
operations therefore work on blocks of columns. Only a few blocks are held in memory, regardless of the row count.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

# Refine extra eigenpairs to resolve an eigenvalue cluster that extends past the last requested pair.
OVERSAMPLING_PAIRS = 8
BLOCKS_BEFORE_RESTART = 6
BLOCKS_AFTER_RESTART = 3
MAX_INNER_STEPS = 24
MAX_SWEEPS = 500


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, unit eigenvectors as columns, and the residual norm of each pair."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def roundoff_tolerance(dimension: int) -> float:
    """Return the residual tolerance for double-precision round-off, relative to the largest eigenvalue."""
    return 8 * np.finfo(float).eps * np.sqrt(max(dimension, 16))


def leading_eigenpairs(
    multiply: Multiply, dimension: int, count: int, seed: int = 0
) -> Eigenpairs:
    """Compute the ``count`` largest eigenpairs of a positive semi-definite matrix to round-off tolerance.

    Each sweep computes the Ritz pairs of the search space, locks the leading converged pairs, and expands the
    space with an approximate solution to each remaining pair's correction equation.
    """
    count = min(count, dimension)
    block_size = min(count + OVERSAMPLING_PAIRS, dimension)
    locked = basis = images = np.zeros((dimension, 0))
    locked_values = locked_norms = np.zeros(0)
    corrections = np.random.default_rng(seed).standard_normal((dimension, block_size))
    for sweep in range(1, MAX_SWEEPS + 1):
        subspace = np.hstack([locked, basis])
        expansion = np.linalg.qr(np.hstack([subspace, corrections])).Q[
            :, subspace.shape[1] :
        ]
        values, basis, images = _rayleigh_ritz(
            np.hstack([basis, expansion]), np.hstack([images, multiply(expansion)])
        )
        residuals = _project_out(locked, images - basis * values)
        norms = np.linalg.norm(residuals, axis=0)

        spans_full_space = locked.shape[1] + basis.shape[1] == dimension
        converged = spans_full_space | (
            norms <= roundoff_tolerance(dimension) * max([values[0], *locked_values])
        )
        n_conv = int(np.logical_and.accumulate(converged).sum())
        locked = np.hstack([locked, basis[:, :n_conv]])
        locked_values = np.append(locked_values, values[:n_conv])
        locked_norms = np.append(locked_norms, norms[:n_conv])
        if len(locked_values) >= count:
            order = np.argsort(-locked_values, kind="stable")[:count]
            return Eigenpairs(
                locked_values[order], locked[:, order], locked_norms[order]
            )

        active = slice(n_conv, n_conv + block_size)
        # Shift each Ritz value up by its residual norm so that early corrections target the top of the spectrum.
        shifts = values[active] + norms[active]
        deflation_basis = np.hstack([locked, basis[:, active]])
        corrections = _solve_corrections(
            multiply, deflation_basis, shifts, residuals[:, active], sweep
        )
        needs_restart = basis.shape[1] >= BLOCKS_BEFORE_RESTART * block_size
        retained = slice(
            n_conv,
            n_conv + BLOCKS_AFTER_RESTART * block_size if needs_restart else None,
        )
        basis = basis[:, retained]
        images = images[:, retained]
    raise ArithmeticError(
        f"Only {len(locked_values)} of {count} eigenpairs converged in {MAX_SWEEPS} sweeps"
    )


def minres(
    multiply: Multiply, rhs: np.ndarray, rtol: float, max_steps: int
) -> np.ndarray:
    """Solve one symmetric, possibly indefinite, system for each column of ``rhs`` (Paige and Saunders, 1975).

    All systems share each ``multiply`` call. Iteration stops once every relative residual is at most ``rtol``.
    """
    residual = initial_norm = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, initial_norm)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine = prev_cosine = np.ones_like(initial_norm)
    sine = prev_sine = beta = np.zeros_like(initial_norm)
    for _ in range(max_steps):
        image = multiply(lanczos)
        alpha = (lanczos * image).sum(axis=0)
        next_lanczos = image - alpha * lanczos - beta * prev_lanczos
        next_beta = np.linalg.norm(next_lanczos, axis=0)

        # Apply the two previous Givens rotations and a new one to keep the Lanczos matrix triangular.
        rotated = cosine * alpha - prev_cosine * sine * beta
        superdiag = sine * alpha + prev_cosine * cosine * beta
        second_superdiag = prev_sine * beta
        pivot = np.hypot(rotated, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(rotated, pivot)
        sine = _safe_divide(next_beta, pivot)

        next_direction = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * prev_direction, pivot
        )
        solution = solution + cosine * residual * next_direction
        residual = -sine * residual
        if (np.abs(residual) <= rtol * initial_norm).all():
            break
        prev_direction = direction
        direction = next_direction
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, next_beta)
        beta = next_beta
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their images under the matrix."""
    projected = basis.T @ images
    # Reorthonormalize the basis: round-off gradually degrades orthogonality, which would stall the residuals.
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ basis)).T
    values, rotation = np.linalg.eigh(
        inv_cholesky.T @ (projected + projected.T) @ inv_cholesky / 2
    )
    rotation = inv_cholesky @ rotation[:, ::-1]
    return values[::-1], basis @ rotation, images @ rotation


def _solve_corrections(
    multiply: Multiply,
    basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    sweep: int,
) -> np.ndarray:
    """Solve P (A - shift) P t = -r, where P projects out ``basis``. The tolerance tightens with each sweep."""

    def apply_operator(block: np.ndarray) -> np.ndarray:
        projected = _project_out(basis, block)
        return _project_out(basis, multiply(projected) - projected * shifts)

    return minres(
        apply_operator,
        -_project_out(basis, residuals),
        0.5**sweep,
        min(sweep + 1, MAX_INNER_STEPS),
    )


def _project_out(orthonormal_basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    return block - orthonormal_basis @ (orthonormal_basis.T @ block)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning zero where the denominator is zero, as it is for an already solved system."""
    return numerator / np.where(denominator == 0, np.inf, denominator)
