"""Column roles, segment codes and model presets of the motor-insurance tables."""

from __future__ import annotations

from dataclasses import dataclass, field

LABEL = "Premium"
SEGMENT = "Type_risk"
KEY = "ID"

# Numeric model features of the policy table, in vector order.
POLICY_NUMERICS = [
    "Seniority", "Years_on_road", "Value_vehicle", "Age", "Years_driving", "N_claims_history",
    "Power", "Cylinder_capacity", "Weight", "Length", "Contract_year", "R_Claims_history",
    "Years_on_policy", "accidents", "Policies_in_force", "Lapse",
]
# Categorical model features of the policy table, in vector order.
POLICY_CATEGORICALS = ["Area", "Second_driver", "Distribution_channel", "Type_fuel", "Payment"]

# Columns of the policy modelling table and their SQL type names.
POLICY_FEATURE_COLUMNS = [
    ("ID", "bigint"), ("Seniority", "int"), ("Premium", "double"), ("Type_risk", "int"),
    ("Area", "int"), ("Second_driver", "int"), ("Years_on_road", "int"),
    ("R_Claims_history", "double"), ("Years_on_policy", "int"), ("accidents", "double"),
    ("Value_vehicle", "double"), ("Age", "int"), ("Years_driving", "int"),
    ("Distribution_channel", "string"), ("N_claims_history", "int"), ("Power", "int"),
    ("Cylinder_capacity", "int"), ("Weight", "int"), ("Length", "double"),
    ("Type_fuel", "string"), ("Payment", "int"), ("Contract_year", "int"),
    ("Policies_in_force", "int"), ("Lapse", "int"),
]

# Contract register feature sets.
CONTRACT_LABEL = "PREMIUM"
CONTRACT_RICH_NUMERICS = ["INSURED_VALUE", "AGE_VEHICLE", "INSR_BEGIN_YEAR", "SEATS_NUM", "INSR_DURATION_MONTHS"]
CONTRACT_RICH_CATEGORICALS = ["SEX", "USAGE", "TYPE_VEHICLE", "MAKE", "SEASON"]
CONTRACT_BASIC_NUMERICS = ["INSURED_VALUE", "PROD_YEAR"]
CONTRACT_BASIC_CATEGORICALS = ["SEX", "USAGE", "TYPE_VEHICLE"]


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are numeric inputs, categorical inputs and the label."""

    numeric: list[str]
    categorical: list[str]
    label: str = LABEL
    key: str = KEY

    def with_categorical_first(self, col: str) -> "FeatureSpec":
        return FeatureSpec(self.numeric, [col] + [c for c in self.categorical if c != col], self.label, self.key)


POLICY_SPEC = FeatureSpec(POLICY_NUMERICS, POLICY_CATEGORICALS)
POLICY_SPEC_WITH_SEGMENT = POLICY_SPEC.with_categorical_first(SEGMENT)
CONTRACT_RICH_SPEC = FeatureSpec(CONTRACT_RICH_NUMERICS, CONTRACT_RICH_CATEGORICALS, CONTRACT_LABEL, "row_key")
CONTRACT_BASIC_SPEC = FeatureSpec(CONTRACT_BASIC_NUMERICS, CONTRACT_BASIC_CATEGORICALS, CONTRACT_LABEL, "row_key")


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted regression tree settings (squared loss)."""

    rounds: int = 1000
    rate: float = 0.05
    depth: int = 6
    min_child: int = 1
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    max_bins: int = 32


@dataclass(frozen=True)
class ForestParams:
    """Random-forest regression settings."""

    trees: int = 700
    depth: int = 15
    min_leaf: int = 2
    features: str = "sqrt"
    bootstrap: bool = True
    seed: int = 42
    max_bins: int = 32


# Per-segment boosted model: slower rate and larger children than the pooled model.
SEGMENT_BOOSTING = BoostingParams(rounds=1000, rate=0.01, depth=6, min_child=5)
POOLED_BOOSTING = BoostingParams(rounds=1000, rate=0.05, depth=6, min_child=1)
# Library-default boosting: rate 0.3, depth 6, no sampling.
DEFAULT_BOOSTING = BoostingParams(rounds=1000, rate=0.3, depth=6, min_child=1, row_sample=1.0, feature_sample=1.0)
# Leaf-limited boosting: at most 31 leaves per tree, which a level-wise learner meets with depth 4.
LEAF_LIMITED_BOOSTING = BoostingParams(rounds=1000, rate=0.05, depth=4, min_child=1, row_sample=0.8, feature_sample=0.9)
POLICY_FOREST = ForestParams()
# Contract forest: 100 trees, every feature at each split, as deep as the learner allows.
CONTRACT_FOREST = ForestParams(trees=100, depth=30, min_leaf=1, features="all", bootstrap=True)


@dataclass(frozen=True)
class QuoteDefaults:
    """Values used for blank fields of a quote request."""

    numbers: dict = field(default_factory=lambda: {
        # Fixed fall-backs for blank numeric quote fields.
        "Seniority": 4, "Weight": 1211, "Length": 4.239, "R_Claims_history": 0,
        "Value_vehicle": 17770, "N_claims_history": 1, "Power": 90, "Cylinder_capacity": 1598,
        "Policies_in_force": 1, "Lapse": 0, "Year_matriculation": 0,
    })
    years_driving: int = 24
