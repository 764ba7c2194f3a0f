"""Weighted PageRank with a guaranteed error bound.

With uniform teleportation and uniform redistribution from dangling nodes, PageRank is proportional
to the solution of ``mass = 1 + A mass``, where ``A`` is the damped transition matrix. The residual
is the difference between the two sides, and no node's relative error exceeds the maximum
residual. Each cycle pushes the residual along the edges several times in one Spark job, then takes
the linear combination of pushes that minimizes the residual (reduced rank extrapolation). This
needs far fewer passes over the edges than plain power iteration.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickmill.graphs.edges import Edges
from clickmill.scaling.joins import salted_join
from clickmill.session import materialize

_PUSHES_PER_CYCLE = 8
_TERMS = [f"push_{n}" for n in range(_PUSHES_PER_CYCLE + 1)]
_RESIDUAL = _TERMS[0]
_TERM_PAIRS = list(combinations_with_replacement(range(len(_TERMS)), 2))


def _damped_transition_edges(edges: DataFrame, damping: float) -> Edges:
    """Build the entries of ``A``, plus zero-weight self-loops that preserve each node's state."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = salted_join(edges, out_weights, ["source"]).select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    self_loops = nodes.withColumns({"target": F.col("source"), "share": F.lit(0.0)})
    return Edges(transitions.unionByName(self_loops))


def _push(
    transitions: Edges, state: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    is_loop = F.col("share") == 0
    state_cols = (
        F.max(F.when(is_loop, F.col(name))).alias(name) for name in state.columns[1:]
    )
    incoming_mass = F.sum(F.col("share") * F.col(input_col)).alias(output_col)
    return (
        transitions.carry(state)
        .groupBy(F.col("target").alias("node"))
        .agg(*state_cols, incoming_mass)
    )


def _compute_inner_products(state: DataFrame) -> Row:
    products = (F.sum(F.col(_TERMS[i]) * F.col(_TERMS[j])) for i, j in _TERM_PAIRS)
    return state.agg(F.array(*products).alias("products")).first()


def _solve_step_sizes(inner_products: list[float]) -> list[float]:
    """Solve for the per-push step sizes that minimize the squared residual."""
    gram = np.zeros((len(_TERMS), len(_TERMS)))
    for (i, j), product in zip(_TERM_PAIRS, inner_products):
        gram[i, j] = gram[j, i] = product
    # Adding push n to the mass subtracts push n from the residual and adds push n + 1.
    deltas = -np.diff(np.eye(len(_TERMS)), axis=0)
    normal_matrix = deltas @ gram @ deltas.T
    scale = np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1.0))
    scaled_steps, *_ = np.linalg.lstsq(
        normal_matrix / np.outer(scale, scale), deltas @ gram[0] / scale, 1e-14
    )
    return (scaled_steps / scale).tolist()


def _apply_steps(state: DataFrame, step_sizes: list[float]) -> DataFrame:
    terms = [F.col(name) for name in _TERMS]
    added_mass = sum(step * term for step, term in zip(step_sizes, terms))
    propagated_mass = sum(step * term for step, term in zip(step_sizes, terms[1:]))
    residual = (F.col(_RESIDUAL) - added_mass + propagated_mass).alias(_RESIDUAL)
    return state.select("node", (F.col("mass") + added_mass).alias("mass"), residual)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from distinct ``(source, target, weight)`` edges.

    Scores sum to 1, and each has a relative error of at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"The damping must lie between 0 and 1, not {damping}")
    transitions = _damped_transition_edges(edges, damping)
    state = transitions.table.filter(F.col("share") == 0).select(
        F.col("source").alias("node"),
        F.lit(0.0).alias("mass"),
        F.lit(1.0).alias(_RESIDUAL),
    )
    extrapolate, residual_bound = True, float("inf")
    while True:
        abs_residual = F.abs(_RESIDUAL)
        max_norm, l1_norm, total_mass = state.agg(
            F.max(abs_residual), F.sum(abs_residual), F.sum("mass")
        ).first()
        if max_norm is None or max_norm <= tolerance / 2:
            return state.select(
                "node", (F.col("mass") / (total_mass or 1.0)).alias("score")
            )
        # Power iteration always converges, so fall back to it if a cycle exceeds its residual bound.
        extrapolate = extrapolate and l1_norm <= residual_bound
        residual_bound = l1_norm * damping**_PUSHES_PER_CYCLE

        for input_col, output_col in zip(_TERMS, _TERMS[1:]):
            state = _push(transitions, state, input_col, output_col)
        state = materialize(state)
        unit_steps = [1.0] * _PUSHES_PER_CYCLE
        state = _apply_steps(
            state,
            (
                _solve_step_sizes(_compute_inner_products(state)["products"])
                if extrapolate
                else unit_steps
            ),
        )
