"""Absorption probabilities and expected steps to absorption for absorbing Markov chains."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.scratch import materialize

# A chain up to this size is solved as one linear system of at most 32 MB; larger ones are solved with iterative joins.
MAX_STATES_PER_TASK = 2000
TOLERANCE = 1e-12
NEGLIGIBLE_PROBABILITY = 1e-24
# Equation substitution continues while its self-join yields at most this many rows per input transition row.
SUBSTITUTION_GROWTH = 64


def solve_absorbing_chains(transitions: DataFrame) -> DataFrame:
    """Compute `visits`, `goal_probability` and `expected_moves` to absorption for each `chain` and `state`.

    `transitions` holds observed counts in the columns `chain`, `state`, `target` and `count`. Transitions with a null
    target are absorbing, and `goal_count` of those reach the goal. Absorption must be reachable from every state.
    """
    transitions = materialize(transitions)
    sizes = transitions.groupBy("chain").agg(F.count_distinct("state").alias("states"))
    large_chains = sizes.filter(F.col("states") > MAX_STATES_PER_TASK)
    if large_chains.isEmpty():
        return _solve_directly(transitions)
    solved = _solve_directly(transitions.join(large_chains, "chain", "left_anti"))
    return solved.unionByName(
        _solve_iteratively(
            materialize(transitions.join(large_chains, "chain", "left_semi"))
        )
    )


def _solve_directly(transitions: DataFrame) -> DataFrame:
    def solve_chain(chain: pd.DataFrame) -> pd.DataFrame:
        totals = chain.groupby("state")[["count", "goal_count"]].sum()
        visits = totals["count"].to_numpy()
        goal_counts = totals["goal_count"].to_numpy()
        transient = chain[chain["target"].notna()]
        origin = totals.index.get_indexer(transient["state"])
        target = totals.index.get_indexer(transient["target"])
        system = np.eye(len(totals))
        np.subtract.at(
            system, (origin, target), transient["count"].to_numpy() / visits[origin]
        )
        probability, expected_steps = np.linalg.solve(
            system, np.column_stack([goal_counts / visits, np.ones(len(totals))])
        ).T

        # Rounding errors in elimination can leave a tiny probability on states that cannot reach the goal.
        reaches_goal = goal_counts > 0
        while (frontier := origin[reaches_goal[target] & ~reaches_goal[origin]]).size:
            reaches_goal[frontier] = True
        return pd.DataFrame(
            {
                "chain": chain["chain"].iloc[0],
                "state": totals.index,
                "visits": visits,
                "goal_probability": np.where(reaches_goal, probability.clip(0, 1), 0.0),
                "expected_moves": expected_steps.clip(1, None),
            }
        )

    schema = "chain string, state string, visits bigint, goal_probability double, expected_moves double"
    return transitions.groupBy("chain").applyInPandas(solve_chain, schema)


def _solve_iteratively(transitions: DataFrame) -> DataFrame:
    """Solve each state's equation: its value is the sum of its rows' constants and `share` times the target's value.

    Substituting all equations into each other doubles the number of steps they cover and turns cycles into self-loops,
    which are solved in closed form. A chain absorbed after n steps therefore needs about log n iterations. If the
    chain is so dense that substitution would produce too many rows, fall back to step-by-step value iteration.
    """
    visits = F.sum("count").over(Window.partitionBy("chain", "state"))
    constants = {"goal": F.col("goal_count") / visits, "steps": F.col("count") / visits}
    normalized = transitions.withColumns(
        {"share": F.col("count") / visits, **constants}
    )
    equations = materialize(_eliminate_self_loops(normalized))
    max_rows = SUBSTITUTION_GROWTH * transitions.count()
    while 0 < _count_substituted_rows(equations) <= max_rows:
        equations = materialize(_eliminate_self_loops(_substitute_equations(equations)))

    states = transitions.groupBy("chain", "state").agg(F.sum("count").alias("visits"))
    values = states.withColumns(
        {
            "goal_probability": F.lit(0.0),
            "expected_moves": F.lit(0.0),
            "under_way": F.lit(1.0),
        }
    )
    while values.agg(F.max("under_way")).first()[0] > TOLERANCE:
        joined = equations.join(
            values.withColumnRenamed("state", "target"), ["chain", "target"], "left"
        ).fillna(0.0)
        values = materialize(
            joined.groupBy("chain", "state").agg(
                F.expr("least(1.0D, sum(goal + share * goal_probability))").alias(
                    "goal_probability"
                ),
                F.expr("greatest(1.0D, sum(steps + share * expected_moves))").alias(
                    "expected_moves"
                ),
                F.expr("sum(share * under_way)").alias("under_way"),
            )
        )
    return states.join(values.drop("under_way"), ["chain", "state"])


def _eliminate_self_loops(equations: DataFrame) -> DataFrame:
    """Divide each equation by its state's exit probability, summing the constants into the null-target row."""
    probability = F.col("share")
    target = F.col("target")
    is_exit = ~target.eqNullSafe(F.col("state"))
    row_type = "struct<target: string, share: double, goal: double, steps: double>"
    zero = F.lit(0)
    exit_term = F.struct(
        F.when(is_exit & (probability > NEGLIGIBLE_PROBABILITY), target),
        probability * is_exit.cast("int"),
        zero,
        zero,
    )
    terms = F.array(
        exit_term.cast(row_type),
        F.struct(F.lit(None), zero, "goal", "steps").cast(row_type),
    )
    summed = (
        equations.select("chain", "state", F.inline(terms))
        .groupBy("chain", "state", "target")
        .sum()
    )
    exit_probability = F.sum("sum(share)").over(Window.partitionBy("chain", "state"))
    scaled = (
        (F.col(f"sum({name})") / exit_probability).alias(name)
        for name in ("share", "goal", "steps")
    )
    return summed.select("chain", "state", "target", *scaled)


def _substitute_equations(equations: DataFrame) -> DataFrame:
    one_hop = equations.selectExpr(
        "chain", "state AS origin", "target AS state", "share AS weight"
    )
    two_hop = one_hop.join(equations, ["chain", "state"])
    weighted = two_hop.selectExpr(
        "chain", "origin", "target", "weight * share", "weight * goal", "weight * steps"
    )
    return equations.filter(F.isnull("target")).union(weighted)


def _count_substituted_rows(equations: DataFrame) -> int:
    in_degrees, out_degrees = (
        equations.groupBy("chain", F.col(endpoint).alias("via")).count()
        for endpoint in ("target", "state")
    )
    degrees = in_degrees.join(
        out_degrees.withColumnRenamed("count", "onward"), ["chain", "via"]
    )
    return degrees.agg(F.sum(F.col("count") * F.col("onward"))).first()[0] or 0
