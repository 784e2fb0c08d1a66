"""Each seller's effect on delivery delay, controlling for destination state.

The model is delay = mean + seller effect + state effect, with a ridge penalty on all effects. Given the
state effects, every seller's effect has a closed form. Substituting it leaves a linear system with one
unknown per state, which the conjugate gradient method solves in a few passes over the sellers. Seller data
stays distributed; only one value per state moves between the driver and the executors.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import sum_columns
from delaylens.operators.frames import block_filter_pushdown, create_literal_table
from delaylens.operators.joins import lookup_join
from delaylens.orders.facts import DELAY, build_shipments, with_delay
from delaylens.sources.schemas import CUSTOMERS, ITEMS, ORDERS
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables

_MAX_STATES = 100_000
_TOLERANCE_DAYS = 0.005


def seller_adjusted_delay(
    spark: SparkSession, folder: str, penalty: float = 5.0
) -> DataFrame:
    """Return each seller's mean delay and its effect on delay in days, adjusted for destination state."""
    orders, items, customers = read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS)
    delays = block_filter_pushdown(
        with_delay(orders).select("order_id", "customer_id", DELAY)
    ).dropna()
    customer_states = customers.selectExpr(
        "customer_id", "customer_state AS state"
    ).dropna()
    delivered_orders = lookup_join(
        delays, customer_states, "customer_id", "inner", sampled_from=orders
    ).drop("customer_id")
    return fit_seller_effects(build_shipments(items, delivered_orders), penalty)


def fit_seller_effects(deliveries: DataFrame, penalty: float) -> DataFrame:
    """Fit the model to a DataFrame with ``seller_id``, ``state`` and delay columns."""
    routes = materialize(
        deliveries.groupBy("seller_id", "state").agg(
            F.count("*").alias("orders"), F.sum(DELAY).alias("delay_sum")
        )
    )
    states = (
        routes.groupBy("state")
        .agg(*sum_columns("orders", "delay_sum"))
        .take(_MAX_STATES + 1)
    )
    if len(states) > _MAX_STATES:
        raise ValueError(
            f"more than {_MAX_STATES} different states: the column does not hold state codes"
        )
    state_orders, state_delay = (
        np.array([row[name] for row in states], float)
        for name in ("orders", "delay_sum")
    )
    mean_delay = state_delay.sum() / max(state_orders.sum(), 1)

    state_index = create_literal_table(
        routes.sparkSession,
        enumerate(row.state for row in states),
        "number int, state string",
    )
    sellers = materialize(
        routes.join(F.broadcast(state_index), "state")
        .groupBy("seller_id")
        .agg(
            *sum_columns("orders", "delay_sum"),
            F.collect_list(F.expr("struct(number, orders AS shipped)")).alias("states"),
        )
    )
    excess_delay = F.col("delay_sum") - float(mean_delay) * F.col("orders")
    regularised_count = F.col("orders") + penalty

    def sum_seller_effects_by_state(seller_delay: Column) -> np.ndarray:
        """Fit seller effects to the ``seller_delay`` totals and return their order-weighted sum per state."""
        effects = sellers.select(
            (seller_delay / regularised_count).alias("effect"), "states"
        ).select("effect", F.inline("states"))
        totals = dict(
            effects.groupBy("number").agg(F.expr("sum(shipped * effect)")).collect()
        )
        return np.array([totals[index] for index in range(len(states))])

    state_effects = _solve_conjugate_gradient(
        multiply=lambda effects: (state_orders + penalty) * effects
        - sum_seller_effects_by_state(_total_state_effect(effects)),
        target=state_delay
        - mean_delay * state_orders
        - sum_seller_effects_by_state(excess_delay),
        diagonal=state_orders + penalty,
        # No eigenvalue is below the penalty, so this residual bounds the error of every effect.
        tolerance=penalty * _TOLERANCE_DAYS,
    )
    return sellers.select(
        "seller_id",
        "orders",
        (F.col("delay_sum") / F.col("orders")).alias("avg_delay_days"),
        ((excess_delay - _total_state_effect(state_effects)) / regularised_count).alias(
            "seller_effect_days"
        ),
    )


def _total_state_effect(effects: np.ndarray) -> Column:
    """Sum the given state effects over all of a seller's orders."""
    effects_array = F.from_json(F.lit(json.dumps(effects.tolist())), "array<double>")
    return F.aggregate(
        "states",
        F.lit(0.0),
        lambda acc, state: acc + state.shipped * effects_array[state.number],
    )


def _solve_conjugate_gradient(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a positive definite system to residual norm ``tolerance``, preconditioned by its approximate diagonal."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    while np.linalg.norm(residual) > tolerance:
        rho = residual @ (residual / diagonal)
        matvec = multiply(direction)
        step_size = rho / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    return solution
