"""Raise an error when a Spark optimizer reaches its iteration limit, which Spark itself ignores silently."""

from __future__ import annotations

# Far more iterations than any fit here needs. The limit only stops a non-converging fit from running forever.
GIVE_UP_AFTER = 10_000


def require_convergence(model_name: str, iterations: int) -> None:
    if iterations >= GIVE_UP_AFTER:
        raise RuntimeError(
            f"{model_name} did not converge in {GIVE_UP_AFTER} iterations"
        )
