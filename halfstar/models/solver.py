"""Distributed least squares for systems with too many unknowns to fit on one machine."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.plans.scratch import save_scratch

# Iterations without a new best residual before the solver is considered stalled, whether from
# rounding error or an invalid system.
PATIENCE = 200


@dataclass(frozen=True)
class Solution:
    """The equations with their solution ``x``, the iteration count and the max scaled residual."""

    rows: DataFrame
    steps: int
    largest_gap: float


def conjugate_gradient(
    equations: DataFrame,
    key: str,
    multiply_off_diagonal: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> Solution:
    """Solve ``A x = target`` for a symmetric positive definite ``A`` without materializing ``A``.

    ``equations`` has one row per unknown, with its ``key``, the ``diagonal`` of ``A`` and the
    ``target``. ``multiply_off_diagonal`` receives those rows with a vector ``p`` and returns
    ``key`` and ``q``, the product of the off-diagonal part of ``A`` with ``p``. Iteration stops
    once solving for any single unknown would change it by at most ``tolerance``. The data check
    fails if the solver stalls.
    """
    checkpoint = save_scratch(equations)
    state = checkpoint.rows.selectExpr(
        "*", "0D AS x", "target AS r", "target / diagonal AS p"
    )
    sq_norm, max_residual = _residual(state)
    n_iter, best = 0, (sq_norm, 0)
    while not max_residual <= tolerance:
        check(
            n_iter - best[1] < PATIENCE,
            f"the fit stalled at a gap of {max_residual} in step {n_iter}",
        )
        product = state.join(multiply_off_diagonal(state), key).withColumn(
            "q", F.expr("q + diagonal * p")
        )
        prev_checkpoint = checkpoint
        checkpoint = save_scratch(product, curvature=F.expr("sum(p * q)"))
        prev_checkpoint.discard()
        step_size = sq_norm / checkpoint.measures["curvature"]
        state = checkpoint.rows.withColumns(
            {
                "x": F.col("x") + step_size * F.col("p"),
                "r": F.col("r") - step_size * F.col("q"),
            }
        )
        prev_sq_norm, (sq_norm, max_residual) = sq_norm, _residual(state)
        direction = F.expr("r / diagonal") + sq_norm / prev_sq_norm * F.col("p")
        state = state.withColumn("p", direction).drop("q")
        n_iter += 1
        best = min(best, (sq_norm, n_iter))
    return Solution(state.drop("r", "p"), n_iter, max_residual)


def _residual(state: DataFrame) -> tuple[float, float]:
    sq_norm, max_residual = state.selectExpr(
        "sum(r * r / diagonal)", "max(abs(r / diagonal))"
    ).first()
    return sq_norm or 0.0, max_residual or 0.0
