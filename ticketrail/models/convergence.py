"""Convergence checks. Fits stop at a tolerance; the iteration limit is only a safeguard and warns when reached."""

import warnings

MAX_ITERATIONS = 1000


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    """Warn if a fit stopped at the iteration limit instead of converging."""
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"{model_name} has not converged after {iterations} iterations",
            stacklevel=2,
        )
