"""Compute a work item's completion probability per status, modeling observed transitions as a Markov chain.

The chain is solved exactly by block state elimination: each transition into a block is replaced by transitions to the
states reached on leaving it. Once all blocks are eliminated, every transition leads to one of two absorbing states.
This takes one pass per block regardless of path length, and each task holds the transitions between only a few blocks.
The method is subtraction-free (Grassmann, Taksar and Heyman, 1985), so rarely exited cycles cause no precision loss.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    floor,
    least,
    lit,
    when,
    zeroifnull,
)

from tidemark.operators.item_history import count_status_transitions
from tidemark.operators.ordering import with_row_number
from tidemark.scratch import materialize_to_parquet
from tidemark.tasks import map_groups

SUCCESS_STATUS = "Completed"
FAILURE_STATUS = "Rejected"
BLOCK_SIZE = 512

# Statuses are indexed from 0. The two absorbing states have negative indices and form their own block.
_WON, _LOST, _END_BLOCK = -1, -2, -1


def compute_completion_probabilities(
    history: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each status's transition count (``n_moves``) and its probability of reaching ``Completed``.

    Transition probabilities are the observed frequencies. The chain terminates at ``Completed``, at ``Rejected``,
    or at a status with no outgoing transitions.
    """
    return compute_probabilities_from_transitions(
        materialize_to_parquet(count_status_transitions(history)), block_size
    )


def compute_probabilities_from_transitions(
    counts_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute completion probabilities from the output of ``count_status_transitions``.

    ``block_size`` must be at least 2 and affects only performance.
    """
    statuses = with_row_number(
        counts_df.groupBy("status").agg(F.sum("n_moves").alias("n_moves")), ["status"]
    )
    statuses = materialize_to_parquet(
        statuses.select("status", "n_moves", (F.col("rn") - 1).alias("source"))
    )
    status_indices = statuses.drop("n_moves")
    transitions = materialize_to_parquet(
        counts_df.filter(~F.col("status").isin(SUCCESS_STATUS, FAILURE_STATUS))
        .join(status_indices, "status")
        .join(status_indices.toDF("next_status", "target"), "next_status")
        .select("source", "target", F.col("n_moves").cast("double").alias("weight"))
        .union(
            status_indices.filter(F.col("status") == SUCCESS_STATUS).select(
                "source", lit(_WON), lit(1.0)
            )
        )
    )
    for block in range(math.ceil(statuses.count() / block_size)):
        transitions = materialize_to_parquet(
            _eliminate_block(transitions, block, block_size)
        )
    return statuses.join(
        transitions.filter(F.col("target") == _WON), "source", "left"
    ).select(
        "status", "n_moves", least(zeroifnull("weight"), lit(1.0)).alias("p_completed")
    )


def _eliminate_block(transitions: DataFrame, block: int, size: int) -> DataFrame:
    """Return an equivalent chain with no transitions into ``block``.

    Each pair of a predecessor block and a successor block is processed as one tile.
    """
    source = floor(F.col("source") / size)
    target = floor(F.col("target") / size)
    predecessors, successors = transitions.agg(
        collect_set(when(target == block, source)),
        collect_set(when(source == block, target)),
    ).first()
    predecessors = sorted({*predecessors, block})
    successors = sorted({*successors, _END_BLOCK} - {block})
    is_affected = source.isin(predecessors) & target.isin(*successors, block)
    outflows = (
        transitions.filter((source == block) & (target != block))
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    tiled_df = (
        transitions.filter(is_affected)
        .unionByName(outflows, allowMissingColumns=True)
        .withColumn(
            "rows",
            explode(when(source != block, array(source)).otherwise(lit(predecessors))),
        )
        .withColumn(
            "columns",
            explode(when(target != block, array(target)).otherwise(lit(successors))),
        )
    )
    reroute_tile = partial(_reroute_tile_transitions, block, size)
    rerouted_df = map_groups(
        tiled_df,
        ["rows", "columns"],
        reroute_tile,
        "source long, target long, weight double",
    )
    return transitions.filter(~is_affected).union(rerouted_df)


def _reroute_tile_transitions(block: int, size: int, tile: pa.Table) -> pa.Table:
    """Add the paths through ``block`` to a tile's transitions. Rows with a null target hold the block's outflows."""
    tile_row = tile["rows"][0].as_py()
    tile_col = tile["columns"][0].as_py()
    transitions = tile.drop_null()
    source, target, weight = (
        transitions[name].to_numpy() for name in ("source", "target", "weight")
    )

    def submatrix(row_block: int, col_block: int) -> np.ndarray:
        mask = (source // size == row_block) & (target // size == col_block)
        matrix = np.zeros((size, size))
        matrix[source[mask] % size, target[mask] % size] = weight[mask]
        return matrix

    outflow_rows = tile.filter(tile["target"].is_null())
    outflows = np.bincount(
        outflow_rows["source"].to_numpy() % size,
        outflow_rows["weight"].to_numpy(),
        size,
    )
    exit_probs, no_exit_probs = _compute_exit_probabilities(
        submatrix(block, block), outflows
    )
    outgoing = exit_probs @ submatrix(block, tile_col)
    if tile_col == _END_BLOCK:
        outgoing[:, _LOST] += no_exit_probs
    result = (
        outgoing
        if tile_row == block
        else submatrix(tile_row, tile_col) + submatrix(tile_row, block) @ outgoing
    )
    row, col = np.nonzero(result)
    return pa.table(
        {
            "source": tile_row * size + row,
            "target": tile_col * size + col,
            "weight": result[row, col],
        }
    )


def _compute_exit_probabilities(
    block_weights: np.ndarray, outflows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exit probabilities for each starting status in a block.

    The first array holds the probability of exiting via each status, per unit of outflow. The second holds the
    probability of never exiting.
    """
    size = len(block_weights)
    augmented = np.hstack([block_weights, np.eye(size), np.zeros((size, 1))])
    column_weights = np.concatenate([np.ones(size), outflows, [1.0]])
    for pivot, pivot_row in enumerate(augmented):
        pivot_row[pivot] = 0
        if not pivot_row @ column_weights:
            pivot_row[-1] = 1
        pivot_row /= pivot_row @ column_weights
        predecessors = np.flatnonzero(augmented[:, pivot])
        augmented[predecessors] += np.outer(augmented[predecessors, pivot], pivot_row)
        augmented[:, pivot] = 0
    return augmented[:, size:-1], augmented[:, -1]
