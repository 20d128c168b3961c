"""Fixed-point solver for `x = base + W x`, where the sparse matrix W is a weighted edge list.

A sweep is one join and one aggregation. Each cycle keeps a few iterates and combines them to
minimize the residual (reduced rank extrapolation; Smith, Ford and Sidi, 1987). This halves the
number of sweeps and handles loops caused by bot traffic, where plain iteration stalls.
Only the small Gram matrix of the residuals is collected to the driver.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain, combinations_with_replacement, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.plans.joins import skew_safe_join
from tillstream.plans.scratch import cached, materialize

_ITERATES = 6
# Sweeps between consecutive iterates, per cycle. Typical data converges within five cycles.
_STRIDES = (1, 1, 1, 1, 1, 2, 2, 4, 4, 8, 8, 16)
_RESIDUAL_REDUCTION_THRESHOLD = 0.1
_EDGES_PER_TASK = 50_000
# Each task emits one partial sum per distinct target, so larger tasks shuffle less.
_EDGES_PER_SHUFFLING_TASK = 3_000_000
_EDGES_PER_SALT = 2_000
_PAIRS = list(combinations_with_replacement(range(_ITERATES), 2))


def solve(
    nodes: DataFrame,
    edges: DataFrame,
    unknowns: Sequence[str],
    converged: Column,
    max_cycles: int = 100,
    broadcast_limit: int = 100_000,
) -> DataFrame:
    """Return `nodes`, one row per `node`, with the solved value of every unknown.

    For an unknown `x`, `nodes` holds the initial guess `x` and the constant term `x_base`. An edge
    adds `weight` times its `source` value to its `target`. `converged` is an aggregate condition on
    the columns `x` and `x_change`, the absolute difference between the last two iterates.
    """
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    links = materialize(_index_edges_with_self_loops(nodes, edges))
    salt_counts = links.groupBy("source").agg(
        F.ceil(F.count("*") / _EDGES_PER_SALT).alias("salts")
    )
    links, join_strategy = _arrange(links, salt_counts, broadcast_limit)
    run_cycle = _broadcast_cycle if join_strategy == "broadcast" else _shuffled_cycle
    static_cols = ["salts", *(f"{name}_base" for name in unknowns)]

    with cached(links):
        # Populate the cache so that the planner can rely on its partitioning.
        links.count()
        state = nodes.join(salt_counts.toDF("id", "salts"), "id")
        state = state.selectExpr(
            "id", *static_cols, *(f"{x} AS {x}_0" for x in unknowns)
        )
        for stride in islice(chain(_STRIDES, repeat(_STRIDES[-1])), max_cycles):
            state = run_cycle(state, links, unknowns, stride)
            latest = state.selectExpr(
                "*",
                *(f"{x}_{_ITERATES} AS {x}" for x in unknowns),
                *(
                    f"abs({x}_{_ITERATES} - {x}_{_ITERATES - 1}) AS {x}_change"
                    for x in unknowns
                ),
            )
            is_converged, *products = latest.agg(
                converged, *map(_inner_products, unknowns)
            ).first()
            if is_converged is not False:
                solved = nodes.drop(*unknowns).join(
                    latest.select("id", *unknowns), "id"
                )
                return materialize(solved.drop("id"))
            state = state.select(
                "id", *static_cols, *map(_extrapolate, unknowns, products)
            )
    raise ArithmeticError(f"No convergence within {max_cycles} cycles.")


def _index_edges_with_self_loops(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map edge endpoints to numeric node IDs, and add a null-weight self-loop to each node.

    The self-loop carries a node's existing columns forward, avoiding a second join in every sweep.
    """
    links = edges.select("source", "target", "weight")
    for endpoint in ("source", "target"):
        links = links.join(
            nodes.select("node", "id").toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    self_loops = nodes.selectExpr(
        "id AS source", "id AS target", "double(NULL) AS weight"
    )
    return self_loops.union(links.select("source_id", "target_id", "weight"))


def _arrange(
    links: DataFrame, salt_counts: DataFrame, broadcast_limit: int
) -> tuple[DataFrame, str]:
    """Partition the links so that sweeps never reshuffle them, and choose a join strategy.

    Each source's links are salted in proportion to its degree, and its state is replicated per
    salt. Up to `broadcast_limit` replicas, about 150 bytes each, are broadcast to links partitioned
    by target. Above that, they are shuffled to links partitioned by source and salt.
    """
    max_tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_nodes, num_edges = links.agg(
        F.count_if(F.isnull("weight")), F.count("weight")
    ).first()
    salt = F.pmod(F.hash("target"), "salts").alias("salt")
    links = skew_safe_join(links, salt_counts, "source").select(*links.columns, salt)
    if num_nodes + num_edges // _EDGES_PER_SALT <= broadcast_limit:
        return (
            links.repartition(
                min(max_tasks, num_edges // _EDGES_PER_TASK + 1), "target"
            ),
            "broadcast",
        )
    keys = ("source", "salt")
    num_tasks = max(2, math.ceil(num_edges / _EDGES_PER_SHUFFLING_TASK))
    return links.repartition(num_tasks, *keys).sortWithinPartitions(*keys), "merge"


def _broadcast_cycle(
    state: DataFrame, links: DataFrame, unknowns: Sequence[str], stride: int
) -> DataFrame:
    """Run one cycle with broadcast joins. With no shuffle, all iterates can stay in the state."""
    for sweep in range(_ITERATES * stride):
        read_idx = math.ceil(sweep / stride)
        write_idx = sweep // stride + 1
        state = _sweep(
            _replicate_per_salt(state).hint("broadcast"),
            links,
            unknowns,
            read_idx,
            write_idx,
        )
        if (sweep + 1) % _ITERATES == 0:
            state = materialize(state)
    return state


def _shuffled_cycle(
    state: DataFrame, links: DataFrame, unknowns: Sequence[str], stride: int
) -> DataFrame:
    """Run one cycle. Sweeps shuffle only the latest iterate; earlier ones stay checkpointed."""
    num_tasks = links.rdd.getNumPartitions()
    iterates = [state]
    for write_idx in range(1, _ITERATES + 1):
        for read_idx in (write_idx - 1, *repeat(write_idx, stride - 1)):
            replicas = (
                _replicate_per_salt(state)
                .repartition(num_tasks, "id", "copy")
                .hint("merge")
            )
            updated = _sweep(replicas, links, unknowns, read_idx, write_idx)
            state = materialize(
                updated.drop(*(f"{x}_{write_idx - 1}" for x in unknowns))
            )
        iterates.append(state.select("id", *(f"{x}_{write_idx}" for x in unknowns)))
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), iterates
    )
    agg_exprs = (F.max(name).alias(name) for name in combined.columns[1:])
    return materialize(combined.groupBy("id").agg(*agg_exprs))


def _replicate_per_salt(state: DataFrame) -> DataFrame:
    return state.selectExpr("*", "explode(sequence(0, salts - 1)) AS copy")


def _sweep(
    replicas: DataFrame,
    links: DataFrame,
    unknowns: Sequence[str],
    read_idx: int,
    write_idx: int,
) -> DataFrame:
    """Apply the equation to iterate `read_idx` of every unknown to compute iterate `write_idx`."""
    passthrough = {
        name: f"sum({name}) FILTER (WHERE weight IS NULL)"
        for name in replicas.columns[1:-1]
    }
    updates = {
        f"{x}_{write_idx}": f"sum(coalesce(weight * {x}_{read_idx}, {x}_base))"
        for x in unknowns
    }
    return (
        links.join(replicas, F.expr("source = id AND salt = copy"))
        .groupBy(F.expr("target AS id"))
        .agg(
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in (passthrough | updates).items()
            )
        )
    )


def _inner_products(x: str) -> Column:
    """Aggregate the pairwise inner products of the residuals, scaled by each node's magnitude."""
    scale = f"greatest({', '.join(f'abs({x}_{step})' for step in range(_ITERATES + 1))}, 1e-300)"
    residuals = [
        f"(({x}_{step + 1} - {x}_{step}) / {scale})" for step in range(_ITERATES)
    ]
    return F.expr(
        f"array({', '.join(f'sum({residuals[i]} * {residuals[j]})' for i, j in _PAIRS)})"
    )


def _extrapolate(x: str, products: Sequence[float]) -> Column:
    """Return the next initial guess: the affine combination of iterates with minimal residual."""
    gram = np.zeros((_ITERATES, _ITERATES))
    for (i, j), product in zip(_PAIRS, products):
        gram[i, j] = gram[j, i] = product
    norms = np.sqrt(np.diag(gram))
    last_iterate = F.col(f"{x}_{_ITERATES}").alias(f"{x}_0")
    if norms.min() < 1e-12:
        return last_iterate
    cosines = gram / np.outer(norms, norms) + 1e-14 * np.eye(_ITERATES)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weights /= weights.sum()
    # On a chain, extrapolation only spreads the residual over several nodes and slows convergence.
    if weights @ gram @ weights > _RESIDUAL_REDUCTION_THRESHOLD * gram[-1, -1]:
        return last_iterate
    # Expressed as corrections to the last iterate, so that converged values are preserved exactly.
    terms = (
        f"{w:.17e} * ({x}_{step} - {x}_{_ITERATES})"
        for step, w in enumerate(weights, 1)
    )
    return F.expr(f"{x}_{_ITERATES} + ({' + '.join(terms)}) AS {x}_0")
