"""Estimate how discount, shipping time and region affect the odds that an order line is profitable.

The coefficients are reported as findings, so the fit runs to convergence. With both an intercept and an indicator for
every region, the loss is nearly flat in one direction, where quasi-Newton solvers stall. Newton's method is unaffected
and needs fewer than ten passes, each a single aggregation over count-weighted feature combinations. Region is free text
and may have high cardinality, so its weights stay in a DataFrame; only the system for the shared terms is collected.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.ml.features import profit_label
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.scratch import Materializer, intermediates, materialize
from tillhouse.sources.tables import create_local_dataframe

L2_PENALTY = 0.0005
TOLERANCE = 1e-7
MAX_ITERATIONS = 100

# Model terms shared by all lines. Each region adds its own indicator term.
_SHARED_TERMS = ("intercept", "discount", "ship_days")
_SHARED_INDICES = range(len(_SHARED_TERMS))
_RESULT_SCHEMA = "term string, odds_ratio double"


def compute_profit_odds_ratios(
    silver: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return ``(term, odds_ratio)`` from a logistic regression with an L2 ``penalty`` on all weights but the intercept.

    Discount is measured in units of 0.1. Lines with a missing value or an out-of-range discount are excluded. The
    result is empty unless both classes remain.
    """
    valid_df = silver.dropna(subset=["profit", "region", "ship_days"]).filter(
        F.col("discount").between(0, 1)
    )
    features = [(F.col("discount") * 10).alias("discount"), "ship_days", "region"]
    spark = silver.sparkSession
    with intermediates(spark) as materializer:
        examples_df = materializer(
            valid_df.groupBy(*features, profit_label().alias("label")).agg(
                F.count("*").alias("lines")
            )
        )
        num_lines, num_profitable = examples_df.agg(
            F.sum("lines"), F.sum(F.col("lines") * F.col("label"))
        ).first()
        if not num_profitable or num_profitable == num_lines:
            return create_local_dataframe(spark, [], _RESULT_SCHEMA)
        initial_weights = np.array(
            [np.log(num_profitable / (num_lines - num_profitable)), 0, 0]
        )
        shared_weights, regions_df = _minimise_loss(
            examples_df.withColumn("share", F.col("lines") / num_lines),
            initial_weights,
            penalty,
            materializer,
        )
        region_odds_df = regions_df.select(
            F.concat(F.lit("region="), "region"), F.exp("weight")
        )
        return materialize(
            create_local_dataframe(
                spark, list(zip(_SHARED_TERMS, np.exp(shared_weights))), _RESULT_SCHEMA
            ).union(region_odds_df)
        )


def _compute_region_derivatives(
    examples_df: DataFrame,
    shared_weights: np.ndarray,
    regions_df: DataFrame,
    penalty: float,
) -> DataFrame:
    """Compute each region's loss, shared-term gradient and Hessian, and the slope and curvature for its own weight."""
    terms = [F.lit(1.0), F.col("discount"), F.col("ship_days")]
    logit = F.col("weight") + sum(
        float(weight) * term for weight, term in zip(shared_weights, terms)
    )
    probability = 1 / (1 + F.exp(-logit))
    sample_weight = F.col("share")
    loss = sample_weight * (
        F.greatest(logit, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(logit)))
        - F.col("label") * logit
    )
    slope = sample_weight * (probability - F.col("label"))
    curvature = sample_weight * probability * (1 - probability)
    joined_df = join_lookups(examples_df, [Lookup(regions_df, ["region"])], "inner")
    return joined_df.groupBy("region", "weight").agg(
        (F.sum(loss) + penalty * F.col("weight") ** 2).alias("loss"),
        (F.sum(slope) + 2 * penalty * F.col("weight")).alias("slope"),
        (F.sum(curvature) + 2 * penalty).alias("curvature"),
        F.array([F.sum(slope * term) for term in terms]).alias("gradient"),
        F.array(
            [
                F.array([F.sum(curvature * row * column) for column in terms])
                for row in terms
            ]
        ).alias("hessian"),
    )


def _coupling_coefficient(term_index: int) -> Column:
    """Return the decrease in a region's optimal weight per unit increase in a shared weight."""
    return F.col("hessian")[0][term_index] / F.col("curvature")


def _build_reduced_system(
    derivatives_df: DataFrame,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss, gradient and Hessian with the region weights eliminated (Schur complement).

    Each line has exactly one region, so the region block of the Hessian is diagonal.
    """
    hessian = F.col("hessian")
    gradient = [
        F.sum(F.col("gradient")[i] - _coupling_coefficient(i) * F.col("slope"))
        for i in _SHARED_INDICES
    ]
    hessian_rows = [
        [
            F.sum(hessian[i][j] - _coupling_coefficient(i) * hessian[0][j])
            for j in _SHARED_INDICES
        ]
        for i in _SHARED_INDICES
    ]
    totals = derivatives_df.agg(
        F.sum("loss"),
        F.array(gradient),
        F.array([F.array(row) for row in hessian_rows]),
    ).first()
    return totals[0], np.array(totals[1]), np.array(totals[2])


def _minimise_loss(
    examples_df: DataFrame,
    shared_weights: np.ndarray,
    penalty: float,
    materializer: Materializer,
) -> tuple[np.ndarray, DataFrame]:
    """Fit the shared weights and ``(region, weight)`` by Newton's method, halving steps that raise the penalised loss."""
    ridge = np.array([0, 2 * penalty, 2 * penalty])
    regions_df = materializer(
        examples_df.select("region")
        .distinct()
        .withColumns({"weight": F.lit(0.0), "step": F.lit(0.0)})
    )
    step, step_size, best_loss = np.zeros_like(shared_weights), 1.0, np.inf
    for _ in range(MAX_ITERATIONS):
        trial_weights = shared_weights + step_size * step
        trial_regions_df = regions_df.select(
            "region", (F.col("weight") + step_size * F.col("step")).alias("weight")
        )
        if (
            best_loss < np.inf
            and np.abs(step).max() < TOLERANCE
            and regions_df.filter(F.abs("step") >= TOLERANCE).isEmpty()
        ):
            return trial_weights, trial_regions_df
        derivatives_df = materializer(
            _compute_region_derivatives(
                examples_df, trial_weights, trial_regions_df, penalty
            )
        )
        loss, gradient, hessian = _build_reduced_system(derivatives_df)
        loss += ridge @ trial_weights**2 / 2
        if loss > best_loss and not np.isclose(loss, best_loss, rtol=1e-12, atol=0):
            step_size /= 2
            continue
        shared_weights = trial_weights
        step_size = 1.0
        best_loss = loss
        step = -np.linalg.solve(
            hessian + np.diag(ridge), gradient + ridge * shared_weights
        )
        coupling_correction = sum(
            _coupling_coefficient(i) * float(step[i]) for i in _SHARED_INDICES
        )
        regions_df = derivatives_df.withColumn(
            "step", -F.col("slope") / F.col("curvature") - coupling_correction
        )
    raise ArithmeticError(
        f"The odds model did not converge in {MAX_ITERATIONS} passes."
    )
