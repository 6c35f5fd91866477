"""A logistic purchase model on how often each action directly follows another.

There are only 64 pairs of codes, so a pass over the sessions can return the whole Hessian, and
Newton's method reaches the optimum in about six passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    exp,
    lit,
    log1p,
    posexplode,
    zip_with,
)

from shoptrail.functions.actions import NUM_CODES, NUM_CODE_PAIRS
from shoptrail.functions.arrays import constant_array, to_matrix
from shoptrail.models.training import (
    Arrays,
    Epoch,
    Shards,
    compute_metric_sums,
    sigmoid,
)
from shoptrail.sources.scratch import materialize

MIN_ROWS_PER_SHARD = 10_000
CONVERGENCE_THRESHOLD = 1e-4
# Raw counts of a crawler dwarf all others, so the built-in fit needs many steps and a tight tolerance.
MAX_ITERATIONS = 5_000
TOLERANCE = 1e-12


def initial_weights() -> Arrays:
    """Weights that give every session the probability one half."""
    return {"pairs": np.zeros(NUM_CODE_PAIRS + 1)}


def epochs(shards: Shards, l2: float) -> Iterator[Epoch]:
    """Newton steps on log(1 + count), a scale on which a very long session cannot dominate.

    Each step is one pass, unless it overshoots and has to be halved. Derivatives are summed exactly,
    so the weights do not depend on the number of shards.
    """
    penalty = np.append(np.full(NUM_CODE_PAIRS, l2), 0.0)

    def measure(weights: np.ndarray) -> tuple[float, Arrays]:
        sums = shards.sum(lambda shard: _compute_derivatives(shard, weights))
        return sums["train"][1] / sums["train"][0] + penalty @ weights**2 / 2, sums

    weights = np.zeros(NUM_CODE_PAIRS + 1)
    objective, sums = measure(weights)
    while True:
        size = sums["train"][0]
        hessian = sums["hessian"] / size + np.diag(penalty + 1e-12)
        step = np.linalg.solve(hessian, sums["gradient"] / size + penalty * weights)
        converged = bool(np.abs(step).max() < CONVERGENCE_THRESHOLD)
        while (measured := measure(weights - step))[0] > objective + 1e-12:
            step /= 2
        weights, (objective, sums) = weights - step, measured
        yield Epoch.scored({"pairs": weights}, sums, converged)


def probability(weights: Arrays, pair_counts: Column) -> Column:
    """The chance of a purchase under the weights of ``epochs``, as a built-in expression."""
    *slopes, intercept = weights["pairs"].tolist()
    terms = zip_with(
        pair_counts,
        constant_array(slopes, "double"),
        lambda count, slope: slope * log1p(count),
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(intercept), lambda total, term: total + term))
    )


def fit_pair_odds_ratios(sessions: DataFrame, l2: float = 0.01) -> DataFrame:
    """A readable model: the factor by which each occurrence of a pair multiplies the odds of a purchase.

    Over sessions with ``pair_counts`` and ``y``, it minimizes the mean log loss plus ``l2 / 2`` times
    the squared pair weights, on raw counts. Unless both labels occur there are no rows.
    """
    examples = materialize(sessions.groupBy("pair_counts", "y").count())
    weights = [0.0] * (NUM_CODE_PAIRS + 1)
    if has_both_labels := examples.select("y").distinct().count() == 2:
        regression = LogisticRegression(
            labelCol="y",
            weightCol="count",
            regParam=l2,
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector("pair_counts"))
        )
        weights = [*model.coefficients.toArray().tolist(), model.intercept]
    names = [
        f"{first}_{second}" for first in range(NUM_CODES) for second in range(NUM_CODES)
    ] + ["intercept"]
    pairs = examples.select(
        "count", posexplode(array_append("pair_counts", 1.0)).alias("pair", "times")
    )
    counts = (
        pairs.filter((col("times") > 0) & has_both_labels)
        .groupBy("pair")
        .agg(F.sum("count").alias("sessions"))
    )
    return counts.select(
        constant_array(names, "string")[col("pair")].alias("feature"),
        col("sessions").alias("session_count"),
        exp(constant_array(weights, "double")[col("pair")]).alias("odds_ratio"),
    )


def _compute_derivatives(shard: pa.Table, weights: np.ndarray) -> Arrays:
    features = np.column_stack(
        [np.log1p(to_matrix(shard["pair_counts"])), np.ones(len(shard))]
    )
    logits = features @ weights
    is_train = ~shard["is_test"].to_numpy()
    chances = sigmoid(logits)
    return {
        **compute_metric_sums(logits, shard),
        "gradient": features.T @ ((chances - shard["y"].to_numpy()) * is_train),
        "hessian": (features.T * (chances * (1 - chances) * is_train)) @ features,
    }
