"""Metric weights of the allocation score."""

from __future__ import annotations

import math
from collections.abc import Mapping

# Default weights of the allocation score: task time dominates, with smaller
# parts for execution and compilation time.
DEFAULT_WEIGHTS: dict[str, float] = {
    "total_task_duration_ms": 0.80,
    "execution_duration_ms": 0.15,
    "compilation_duration_ms": 0.05,
}

WEIGHT_TOLERANCE = 1e-9


def validate_weights(weights: Mapping[str, float] | None) -> dict[str, float]:
    """Check a metric-to-weight map and return it as an ordered dict.

    The map must be non-empty, every weight a finite non-negative number and
    the weights must add up to 1 within 1e-9.
    """
    if weights is None:
        weights = DEFAULT_WEIGHTS
    if not isinstance(weights, Mapping) or len(weights) == 0:
        raise ValueError("the weight map must be a non-empty mapping of metric to weight")
    out: dict[str, float] = {}
    for metric, weight in weights.items():
        if not isinstance(metric, str) or not metric:
            raise ValueError(f"metric names must be non-empty strings, got {metric!r}")
        if isinstance(weight, bool) or not isinstance(weight, (int, float)):
            raise ValueError(f"weight of {metric} must be a number, got {weight!r}")
        w = float(weight)
        if not math.isfinite(w) or w < 0:
            raise ValueError(f"weight of {metric} must be finite and non-negative, got {weight!r}")
        out[metric] = w
    total = math.fsum(out.values())
    if abs(total - 1.0) > WEIGHT_TOLERANCE:
        raise ValueError(f"weights must total 1 within {WEIGHT_TOLERANCE}, got {total!r}")
    return out
