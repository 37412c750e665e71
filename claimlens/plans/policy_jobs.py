"""Jobs over the typed policy table: targets, vocabularies, splits, scaling, profiles.

Every job takes a session and the folder holding the tables, reads
``policy_years`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators import features, prepare, profile, split
from claimlens.plans.study import STUDY_COLUMNS
from claimlens.runtime import keep, spread
from claimlens.sources import read_table

# Reference SQL (tables as views under their names) stating what each profile
# returns; the tests compare the Spark jobs with it.

_CATEGORICAL = ("area", "veh_brand", "veh_gas", "region_code")
_PROFILED = ("claim_nb", "exposure", "veh_power", "veh_age", "driv_age", "bonus_malus", "density")

_WITH_TARGETS_SQL = """
SELECT *, floored AS claim_nb_floored,
       CASE WHEN floored > 0 THEN ln(floored) END AS log_claim_nb,
       CASE WHEN floored > 0.001 THEN 1 ELSE 0 END AS has_claim
FROM (SELECT *, (CASE WHEN claim_nb = 0 THEN 0.001 ELSE claim_nb END)::DOUBLE AS floored FROM policy_years)
"""

PREPARE_TARGETS_SQL = f"""
SELECT policy_id, claim_nb, claim_nb_floored, log_claim_nb, has_claim FROM ({_WITH_TARGETS_SQL})
"""

PREVIEW_POLICIES_SQL = f"""
SELECT policy_id, claim_nb, exposure, area, veh_power, veh_age, driv_age, bonus_malus, veh_brand, veh_gas,
       density, region_code, claim_nb_floored, log_claim_nb, has_claim
FROM ({_WITH_TARGETS_SQL})
ORDER BY policy_id
LIMIT 20
"""

STRING_INDEX_LEVELS_SQL = f"""
WITH counts AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS rows FROM policy_years GROUP BY {c}"
    for c in _CATEGORICAL)}),
indexed AS (
  SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, level) - 1)::INT AS level_index,
         (count(*) OVER (PARTITION BY column_name))::INT AS levels
  FROM counts)
SELECT column_name, level, rows, level_index, levels,
       CASE WHEN level_index < levels - 1 THEN level_index END AS onehot_pos
FROM indexed
"""

ONE_HOT_ENCODE_SQL = f"""
WITH idx AS ({STRING_INDEX_LEVELS_SQL}),
stacked AS ({" UNION ALL ".join(
    f"SELECT policy_id, '{c}' AS column_name, {c} AS level FROM policy_years" for c in _CATEGORICAL)})
SELECT s.policy_id, s.column_name, s.level, idx.level_index, (idx.levels - 1)::INT AS width, idx.onehot_pos AS hot_pos
FROM stacked s JOIN idx USING (column_name, level)
"""

FEATURE_WIDTH_CHECK_SQL = f"""
WITH blocks AS (
  SELECT 'numeric' AS block, NULL::INT AS levels, 6 AS width, 0 AS ord
  {" ".join(
      f"UNION ALL SELECT '{c}', count(DISTINCT {c})::INT, (count(DISTINCT {c}) - 1)::INT, {i + 1} FROM policy_years"
      for i, c in enumerate(_CATEGORICAL))})
SELECT block, levels, width::INT AS width,
       coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INT
         AS first_position,
       (sum(width) OVER ())::INT AS total_width,
       sum(width) OVER () <= 4096 AS within_limit
FROM blocks
"""

FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
       CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN {"1.0" if a == b else f"corr({a}, {b})"} END::DOUBLE
         AS corr
FROM policy_years"""
    for a in _PROFILED
    for b in _PROFILED
)

_NUMERIC = ("exposure", "veh_power", "veh_age", "driv_age", "bonus_malus", "density")


def _stage_sql(pool: str, stage: str, num: int, den: int, out: str) -> str:
    """CTEs holding out ceil(num/den) of ``pool`` by class quota; ``out`` gets (policy_id, c, held)."""
    return f"""
{out}_classes AS (SELECT c, count(*) AS m FROM {pool} GROUP BY c),
{out}_total AS (SELECT sum(m) AS total, ({num} * sum(m) + {den} - 1) // {den} AS take FROM {out}_classes),
{out}_base AS (
  SELECT c, (m * take) // total AS base, (m * take) % total AS rem, take FROM {out}_classes, {out}_total),
{out}_quota AS (
  SELECT c, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, c) <= take - sum(base) OVER () THEN 1 ELSE 0 END
         AS quota
  FROM {out}_base),
{out} AS (
  SELECT p.policy_id, p.c,
         row_number() OVER (PARTITION BY p.c ORDER BY md5('{preset.SEED}:{stage}:' || p.policy_id::VARCHAR), p.policy_id)
           <= q.quota AS held
  FROM {pool} p JOIN {out}_quota q USING (c))"""


_CLASSED_SQL = "pol AS (SELECT policy_id, CASE WHEN claim_nb > 0 THEN 1 ELSE 0 END AS c FROM policy_years)"

STRATIFIED_TEST_SPLIT_SQL = f"""
WITH {_CLASSED_SQL},{_stage_sql("pol", "test", 3, 10, "first")}
SELECT policy_id, c AS has_claim, CASE WHEN held THEN 'test' ELSE 'train' END AS split FROM first
"""

VALIDATION_SPLIT_SQL = f"""
WITH {_CLASSED_SQL},{_stage_sql("pol", "test", 3, 10, "first")},
rest AS (SELECT policy_id, c FROM first WHERE NOT held),{_stage_sql("rest", "validation", 1, 10, "second")}
SELECT f.policy_id, f.c AS has_claim,
       CASE WHEN f.held THEN 'test' WHEN s.held THEN 'validation' ELSE 'fit' END AS split
FROM first f LEFT JOIN second s USING (policy_id)
"""

SPLIT_BALANCE_SQL = f"""
SELECT split, has_claim, count(*) AS rows, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY split) AS share
FROM ({VALIDATION_SPLIT_SQL})
GROUP BY split, has_claim
"""

_SPLIT_POLICIES_SQL = f"SELECT p.*, v.split FROM policy_years p JOIN ({VALIDATION_SPLIT_SQL}) v USING (policy_id)"

SCALER_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{stage}' AS stage, {j} AS position, '{c}' AS feature_name, count({c}) AS rows,
       avg({c}) AS mean, stddev_samp({c}) AS std
FROM ({_SPLIT_POLICIES_SQL}) WHERE split IN ({splits})"""
    for stage, splits in (("tuning", "'fit'"), ("final", "'fit', 'validation'"))
    for j, c in enumerate(_NUMERIC)
)

_SCALED_SQL = f"""
WITH s AS ({_SPLIT_POLICIES_SQL}),
st AS (
  SELECT {", ".join(f"avg({c}) AS m_{c}, coalesce(stddev_samp({c}), 0) AS s_{c}" for c in _NUMERIC)}
  FROM s WHERE split IN ('fit', 'validation'))
{" UNION ALL ".join(
    f"SELECT policy_id, split, {j} AS position, '{c}' AS feature_name, "
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END::DOUBLE AS value FROM s, st"
    for j, c in enumerate(_NUMERIC))}
"""

SCALE_NUMERIC_FEATURES_SQL = f"SELECT policy_id, split, feature_name, value FROM ({_SCALED_SQL})"

ASSEMBLE_FEATURE_VECTOR_SQL = f"""
WITH idx AS ({STRING_INDEX_LEVELS_SQL}),
blocks AS (
  SELECT column_name, max(levels) - 1 AS width,
         CASE column_name {" ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_CATEGORICAL))} END AS ord
  FROM idx GROUP BY column_name),
offsets AS (
  SELECT column_name,
         6 + coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first
  FROM blocks),
positions AS (
  SELECT i.column_name, i.level, (o.first + i.level_index)::INT AS position, i.column_name || '_' || i.level AS name
  FROM idx i JOIN offsets o USING (column_name)
  WHERE i.onehot_pos IS NOT NULL),
stacked AS ({" UNION ALL ".join(
    f"SELECT policy_id, '{c}' AS column_name, {c} AS level FROM policy_years" for c in _CATEGORICAL)})
SELECT policy_id, position::INT AS position, feature_name, value FROM ({_SCALED_SQL})
UNION ALL
SELECT s.policy_id, p.position, p.name AS feature_name, CASE WHEN s.level = p.level THEN 1.0 ELSE 0.0 END::DOUBLE AS value
FROM stacked s JOIN positions p USING (column_name)
"""

CLASS_COUNTS_SQL = """
SELECT CASE WHEN (CASE WHEN claim_nb = 0 THEN 0.001 ELSE claim_nb END) > 0.001 THEN 1 ELSE 0 END AS has_claim,
       count(*) AS rows
FROM policy_years
GROUP BY 1
"""

CLAIM_COUNT_DISTRIBUTION_SQL = """
SELECT claim_nb, count(*) AS policies,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share,
       sum(exposure) AS exposure,
       claim_nb * count(*) AS claims,
       sum(count(*)) OVER (ORDER BY claim_nb)::DOUBLE / sum(count(*)) OVER () AS cumulative_share
FROM policy_years
GROUP BY claim_nb
"""

CLAIM_COUNTS_BY_LEVEL_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{c}' AS column_name, {c} AS level, count(*) AS policies,
       count(*) FILTER (WHERE claim_nb > 0) AS claim_policies,
       sum(claim_nb) AS claims, sum(exposure) AS exposure,
       CASE WHEN sum(exposure) <> 0 THEN sum(claim_nb) / sum(exposure) END AS claim_frequency
FROM policy_years
GROUP BY {c}"""
    for c in ("area", "veh_brand", "veh_gas", "region_code")
)

NUMERIC_FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS nulls,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c}) AS mean,
       stddev_samp({c}) AS std, stddev_samp({c}) = 0 AS zero_std,
       count(DISTINCT {c}) AS distinct_values
FROM policy_years"""
    for c in ("claim_nb", "exposure", "veh_power", "veh_age", "driv_age", "bonus_malus", "density")
)


def policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "policy_years")


def prepare_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per policy: claim count, floored count, log count and has-a-claim."""
    return prepare.prepare_targets(policies(spark, base_dir))


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies with and without a claim."""
    return prepare.class_counts(policies(spark, base_dir)).select(preset.HAS_CLAIM, "rows")


def preview_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty policies with the smallest number, with their targets."""
    return prepare.preview_policies(policies(spark, base_dir))


def string_index_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each categorical column's levels by falling count, with one-hot positions."""
    pol = policies(spark, base_dir)
    features.check_no_null_levels(pol, preset.CATEGORICAL_FEATURES)
    table = features.index_levels(features.level_counts(pol, preset.CATEGORICAL_FEATURES))
    return table.select("column_name", "level", "rows", "level_index", "levels", "onehot_pos")


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each policy's four categorical values with their one-hot block positions."""
    pol = policies(spark, base_dir)
    features.check_no_null_levels(pol, preset.CATEGORICAL_FEATURES)
    index = features.index_levels(features.level_counts(pol, preset.CATEGORICAL_FEATURES))
    single = [r[0] for r in index.groupBy("column_name").count().where("count < 2").collect()]
    if single:
        raise ValueError(f"categorical column {single[0]} has 1 level(s); one-hot needs two or more")
    return features.one_hot_long_format(pol, index, preset.CATEGORICAL_FEATURES).select(
        preset.KEY, "column_name", "level", "level_index", "width", "hot_pos"
    )


def feature_width_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Width of each feature block against the solvers' feature limit."""
    pol = policies(spark, base_dir)
    counts = features.level_counts(pol, preset.CATEGORICAL_FEATURES).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("levels")
    )
    return features.width_report(counts, preset.NUMERIC_FEATURES, preset.CATEGORICAL_FEATURES).select(
        "block", "levels", "width", "first_position", "total_width", "within_limit"
    )


def stratified_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact, repeatable 70/30 split stratified on has-a-claim."""
    return split.split_assignments(policies(spark, base_dir), split.holdout_split)


def validation_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact, repeatable 63/7/30 fit/validation/test split."""
    return split.split_assignments(policies(spark, base_dir), split.validation_split)


def split_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies per split and class, with each class's share of its split."""
    assigned = split.split_assignments(policies(spark, base_dir), split.validation_split)
    return split.split_balance(assigned).select("split", preset.HAS_CLAIM, "rows", "share")


def approx_stratified_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded, approximately 30 % Bernoulli sample of policies in each claim class."""
    pol = policies(spark, base_dir).select(preset.KEY, split.claim_class().alias(preset.HAS_CLAIM))
    return split.approx_stratified_sample(pol, preset.KEY, 0.3, preset.SEED)


STAGES = {"tuning": ["fit"], "final": ["fit", "validation"]}


def _split_policies(spark: SparkSession, base_dir: str, spread_first: bool = False) -> DataFrame:
    rows = policies(spark, base_dir).select(*STUDY_COLUMNS)
    return split.validation_split(spread(rows, preset.KEY) if spread_first else rows)


def scaler_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of each numeric feature on each stage's training rows."""
    return features.scaler_statistics(_split_policies(spark, base_dir), preset.NUMERIC_FEATURES, "split", STAGES)


def scale_numeric_features(spark: SparkSession, base_dir: str, stage: str = "final") -> DataFrame:
    """Every policy's six numerics standardised with training-row statistics."""
    data = keep(_split_policies(spark, base_dir, spread_first=True))
    stats = features.fit_scalers(data, preset.NUMERIC_FEATURES, "split", {stage: STAGES[stage]})[stage]
    data.unpersist()  # what was learned is small; the rows are read once more
    entries = [
        F.struct(F.lit(f).alias("feature_name"), stats.scaled(j).alias("value"))
        for j, f in enumerate(preset.NUMERIC_FEATURES)
    ]
    return data.select(preset.KEY, "split", F.explode(F.array(*entries)).alias("e")).select(
        preset.KEY, "split", "e.feature_name", "e.value"
    )


def assemble_feature_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every policy's model input, one row per named vector position."""
    data = keep(_split_policies(spark, base_dir, spread_first=True))
    encoder = features.fit_encoders(data)["final"]
    data.unpersist()
    return features.feature_long_format(data, encoder)


def claim_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies, exposure and claims per claim count: the book's frequency table."""
    return profile.claim_count_distribution(policies(spark, base_dir))


def numeric_band_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim frequency per decile band of each numeric feature."""
    return profile.numeric_band_frequency(policies(spark, base_dir))


def claim_counts_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim frequency per categorical level."""
    return profile.claim_counts_by_level(policies(spark, base_dir)).select(
        "column_name", "level", "policies", "claim_policies", "claims", "exposure", "claim_frequency"
    )


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns and the claim count."""
    return profile.feature_correlation(policies(spark, base_dir))


def numeric_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, range, mean, deviation and distinct values of each numeric column."""
    return profile.numeric_feature_profile(policies(spark, base_dir))


def approx_numeric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of each numeric column."""
    return profile.approx_quantiles(policies(spark, base_dir))
