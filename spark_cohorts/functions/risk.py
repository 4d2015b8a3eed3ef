"""The simulated outcome the risk model trains on.

The label is drawn from a fixed logistic formula of the unscaled features. It is a mock
outcome for exercising the model, not an observed readmission.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights and bias of the label formula, applied to unscaled age, encounter count and cost.
LABEL_AGE_WEIGHT = 0.05
LABEL_ENCOUNTER_WEIGHT = 0.1
LABEL_COST_WEIGHT = 0.0001
LABEL_BIAS = -5.0
DEFAULT_SEED = 42


def risk_probability(age: Column, encounter_count: Column, total_cost: Column) -> Column:
    z = (
        F.lit(LABEL_AGE_WEIGHT) * age
        + F.lit(LABEL_ENCOUNTER_WEIGHT) * encounter_count
        + F.lit(LABEL_COST_WEIGHT) * total_cost
        + F.lit(LABEL_BIAS)
    )
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def seeded_uniform(seed: int, key: Column) -> Column:
    """A uniform draw in [0, 1) fixed by seed and key: the first 32 bits of md5("seed:key")."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def mock_label(seed: int, key: Column, probability: Column) -> Column:
    """1 when the seeded draw falls below the probability, else 0; a null key gives 0."""
    return F.when(key.isNull(), F.lit(0)).otherwise((seeded_uniform(seed, key) < probability).cast("int"))
