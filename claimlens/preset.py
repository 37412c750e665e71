"""The claim-frequency study's column roles, models and penalty grid.

One place holds what the study needs to know about the policy table, so the
operators themselves only ever take column names as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

KEY = "policy_id"
CLAIM_COUNT = "claim_nb"

# Numeric features, in model order (positions 0-5 of the feature vector).
NUMERIC_FEATURES = ["exposure", "veh_power", "veh_age", "driv_age", "bonus_malus", "density"]
# Categorical features, in model order; each becomes one one-hot block.
CATEGORICAL_FEATURES = ["area", "veh_brand", "veh_gas", "region_code"]

# Derived targets.
FLOORED = "claim_nb_floored"
LOG_COUNT = "log_claim_nb"
HAS_CLAIM = "has_claim"

# Penalties tried while tuning, by grid position.
GRID = (0.001, 0.01, 0.1, 1.0, 10.0)
DEFAULT_REG = 0.01
SEED = 5
TEST_FRACTION = "0.3"
VALIDATION_FRACTION = "0.1"

# MLlib's normal-equation and IRLS solvers accept at most this many features.
SOLVER_FEATURE_LIMIT = 4096


@dataclass(frozen=True)
class ModelSpec:
    """One of the study's five models."""

    name: str
    family: str  # "poisson", "linear" or "logistic"
    penalty: str  # "l1" or "l2"
    target: str
    metric: str  # "rmse" or "accuracy"

    @property
    def higher_is_better(self) -> bool:
        return self.metric == "accuracy"


MODELS = (
    ModelSpec("poisson", "poisson", "l2", FLOORED, "rmse"),
    ModelSpec("linear_l1", "linear", "l1", LOG_COUNT, "rmse"),
    ModelSpec("linear_l2", "linear", "l2", LOG_COUNT, "rmse"),
    ModelSpec("logistic_l1", "logistic", "l1", HAS_CLAIM, "accuracy"),
    ModelSpec("logistic_l2", "logistic", "l2", HAS_CLAIM, "accuracy"),
)
MODELS_BY_NAME = {m.name: m for m in MODELS}

# Target and metric of each model name as it appears in run logs.
MODEL_TARGET = {m.name: m.target for m in MODELS}
MODEL_METRIC = {m.name: m.metric for m in MODELS}
REGRESSION_MODELS = [m.name for m in MODELS if m.metric == "rmse"]
CLASSIFIER_MODELS = [m.name for m in MODELS if m.metric == "accuracy"]
