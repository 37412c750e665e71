"""Jobs over the raw extract lines and the extract file list."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators import drift, feed, hindsight
from claimlens.runtime import deal, job_dir, spread_by
from claimlens.sources import FEED_SCHEMA, read_table, write_and_read_back, write_results
from claimlens.sources.versioned import commit_version, latest_version, read_version

# Reference SQL (tables as views under their names) stating what the extract
# reports return; the tests compare the Spark jobs with it.

NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
NUMERIC_FIELDS = ("IDpol", "ClaimNb", "Exposure", "VehPower", "VehAge", "DrivAge", "BonusMalus", "Density")
FIELDS = (
    "IDpol", "ClaimNb", "Exposure", "Area", "VehPower", "VehAge",
    "DrivAge", "BonusMalus", "VehBrand", "VehGas", "Density", "Region",
)


def bad_field_sql(c: str) -> str:
    bad = f"{c} IS NULL"
    if c in NUMERIC_FIELDS:
        bad += f" OR NOT regexp_full_match(trim({c}), '{NUMBER_RE}')"
    if c == "IDpol":
        bad += " OR TRY_CAST(trim(IDpol) AS DOUBLE) <> floor(TRY_CAST(trim(IDpol) AS DOUBLE))"
    return f"({bad})"


QUARANTINE_BAD_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM policy_feed),
flags AS (
  SELECT *, {", ".join(f"{bad_field_sql(c)} AS b_{c}" for c in FIELDS)}
  FROM lines)
SELECT file_name, line_no, IDpol,
       CASE {" ".join(f"WHEN b_{c} THEN '{c}'" for c in FIELDS)} END AS bad_field,
       CASE {" ".join(f"WHEN b_{c} THEN {c}" for c in FIELDS)} END AS bad_value,
       ({" + ".join(f"b_{c}::INT" for c in FIELDS)})::INT AS bad_fields
FROM flags
WHERE {" OR ".join(f"b_{c}" for c in FIELDS)}
"""

def number_sql(c: str) -> str:
    """The field as a double when its trimmed text is a number, else NULL."""
    return f"CASE WHEN regexp_full_match(trim({c}), '{NUMBER_RE}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def whole_sql(c: str) -> str:
    """The field as a bigint when it is a whole number, else NULL."""
    d = number_sql(c)
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) "
        f"WHEN ({d}) = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"
    )


COLUMN_QUALITY_PROFILE_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM policy_feed),
stacked AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM lines" for c in FIELDS)})
SELECT column_name, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE column_name IN ({", ".join(f"'{c}'" for c in NUMERIC_FIELDS)})
                        AND value IS NOT NULL AND NOT regexp_full_match(trim(value), '{NUMBER_RE}')) AS malformed,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_chars
FROM stacked
GROUP BY column_name
"""

DUPLICATE_POLICY_REPORT_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM policy_feed),
keyed AS (
  SELECT l.*, {whole_sql("l.IDpol")} AS policy_id, {number_sql("l.ClaimNb")} AS claim_value, f.as_of
  FROM lines l LEFT JOIN feed_files f USING (file_name))
SELECT policy_id, count(*) AS lines, count(DISTINCT file_name) AS files,
       count(DISTINCT ({", ".join(c for c in FIELDS if c != "IDpol")})) AS versions,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of,
       count(DISTINCT claim_value) >= 2 AS claim_nb_changed
FROM keyed
WHERE policy_id IS NOT NULL
GROUP BY policy_id
HAVING count(*) >= 2
"""

# Unicode white space as Python's str.strip() removes it (no-break space included).
_UNICODE_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CATEGORICAL_TEXT_VARIANTS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM policy_feed),
stacked AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM lines" for c in ("Area", "VehBrand", "VehGas", "Region"))}),
normed AS (
  SELECT column_name, value,
         lower(strip_accents(regexp_replace(value, '^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$', '', 'g'))) AS normal_form
  FROM stacked WHERE value IS NOT NULL)
SELECT column_name, normal_form, list_sort(list(DISTINCT value)) AS variants, count(*) AS lines
FROM normed
GROUP BY column_name, normal_form
HAVING count(DISTINCT value) >= 2
"""

FEED_FILE_AUDIT_SQL = f"""
WITH r AS (
  SELECT file_name, count(*) AS received_lines, count(DISTINCT line_no) AS distinct_lines,
         max(line_no) AS max_line_no
  FROM policy_feed GROUP BY file_name)
SELECT f.file_name, f.sent_at, f.as_of, f.declared_rows,
       coalesce(r.received_lines, 0) AS received_lines,
       coalesce(r.distinct_lines, 0) AS distinct_lines,
       coalesce(r.received_lines, 0) - coalesce(r.distinct_lines, 0) AS repeated_lines,
       f.declared_rows - coalesce(r.distinct_lines, 0) AS missing_lines,
       f.declared_rows - coalesce(r.distinct_lines, 0) > 0 AS is_truncated,
       r.max_line_no,
       EXISTS (SELECT 1 FROM feed_files g WHERE g.sent_at < f.sent_at AND g.as_of > f.as_of) AS is_late,
       string_split(f.header, ',') <> [{", ".join(f"'{c}'" for c in FIELDS)}] AS header_reordered
FROM feed_files f LEFT JOIN r USING (file_name)
"""

# Default moment for rebuilding the master as it stood.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Typed lines in SQL: numbers parsed after trimming, the id kept when whole,
# text fields verbatim.
_TYPED_LINES_SQL = f"""
SELECT {whole_sql("IDpol")} AS policy_id, {number_sql("ClaimNb")} AS claim_nb,
       {number_sql("Exposure")} AS exposure, Area AS area, {number_sql("VehPower")} AS veh_power,
       {number_sql("VehAge")} AS veh_age, {number_sql("DrivAge")} AS driv_age,
       {number_sql("BonusMalus")} AS bonus_malus, VehBrand AS veh_brand, VehGas AS veh_gas,
       {number_sql("Density")} AS density, Region AS region_code, file_name, line_no
FROM (SELECT DISTINCT * FROM policy_feed)
"""

_TYPED_COLUMNS = (
    "policy_id", "claim_nb", "exposure", "area", "veh_power", "veh_age",
    "driv_age", "bonus_malus", "veh_brand", "veh_gas", "density", "region_code",
)

INGEST_POLICY_FEED_SQL = f"""
SELECT *, {" AND ".join(f"{c} IS NOT NULL" for c in _TYPED_COLUMNS)} AS is_valid
FROM ({_TYPED_LINES_SQL})
"""

_LISTED_LINES_SQL = f"""
SELECT t.*, f.as_of, f.sent_at
FROM ({_TYPED_LINES_SQL}) t JOIN feed_files f USING (file_name)
WHERE t.policy_id IS NOT NULL
"""

UPSERT_POLICY_MASTER_SQL = f"""
SELECT {", ".join(_TYPED_COLUMNS)}, file_name, line_no, as_of, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id
                               ORDER BY as_of DESC, sent_at DESC, line_no DESC, file_name DESC) AS r,
         count(*) OVER (PARTITION BY policy_id) AS versions
  FROM ({_LISTED_LINES_SQL}))
WHERE r = 1
"""

POLICY_MASTER_AS_OF_SQL = f"""
SELECT policy_id, claim_nb, exposure, file_name, line_no, as_of
FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id
                               ORDER BY as_of DESC, sent_at DESC, line_no DESC, file_name DESC) AS r
  FROM ({_LISTED_LINES_SQL})
  WHERE sent_at <= TIMESTAMPTZ '{DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S+00")}')
WHERE r = 1
"""

POLICY_HISTORY_SCD_SQL = f"""
SELECT policy_id, (row_number() OVER w)::INT AS version_no, file_name, line_no,
       as_of AS valid_from, lead(as_of) OVER w AS valid_to, lead(line_no) OVER w IS NULL AS is_current,
       claim_nb, exposure, region_code
FROM ({_LISTED_LINES_SQL})
WINDOW w AS (PARTITION BY policy_id ORDER BY as_of, sent_at, line_no, file_name)
"""

ULTIMATE_CLAIMS_PROJECTION_SQL = f"""
WITH lines AS (
  SELECT *, datediff('month', DATE '1970-01-01', as_of::DATE) AS m FROM ({_LISTED_LINES_SQL}) WHERE claim_nb >= 0),
aged AS (SELECT *, min(m) OVER (PARTITION BY policy_id) AS o, max(m) OVER () AS v FROM lines),
cells AS (
  SELECT o, a, sum(newest) AS c, count(*) AS policies
  FROM (
    SELECT o, a, policy_id, arg_max(claim_nb, (as_of, sent_at, line_no, file_name)) AS newest
    FROM (SELECT *, unnest(range(m - o, v - o + 1)) AS a FROM aged) GROUP BY o, a, policy_id)
  GROUP BY o, a),
growth AS (
  SELECT x.a, CASE WHEN sum(x.c) = 0 THEN 1 ELSE sum(y.c) / sum(x.c) END AS f
  FROM cells x JOIN cells y ON x.o = y.o AND y.a = x.a + 1 GROUP BY x.a),
latest AS (SELECT * FROM cells QUALIFY a = max(a) OVER (PARTITION BY o)),
chained AS (SELECT l.*, coalesce((SELECT product(f) FROM growth g WHERE g.a >= l.a), 1) AS factor FROM latest l)
SELECT (DATE '1970-01-01' + to_months(o::INT))::DATE AS origin_month, a::INT AS age, policies, c AS reported_claims,
       factor, c * factor AS ultimate_claims
FROM chained
"""

CLAIMS_KNOWN_AT_SCORING_SQL = f"""
WITH lines AS ({_LISTED_LINES_SQL.replace("policy_feed", "book_feed").replace("feed_files", "book_files")}),
runs AS (SELECT run_id, max(logged_at) AS run_at FROM tuning_log GROUP BY run_id),
known AS (
  SELECT run_id, policy_id, run_at,
         arg_max(v, o) FILTER (WHERE sent_at <= run_at) AS t, arg_max(v, o) FILTER (WHERE v IS NOT NULL) AS n
  FROM (SELECT DISTINCT run_id, policy_id FROM score_log) JOIN runs USING (run_id) LEFT JOIN (
    SELECT policy_id, sent_at, {{'c': claim_nb, 'e': exposure, 'a': as_of}} AS v, (as_of, sent_at, line_no, file_name) AS o
    FROM lines) USING (policy_id)
  GROUP BY run_id, policy_id, run_at)
SELECT run_id, policy_id, run_at, t.c AS claim_nb_then, t.e AS exposure_then, t.a AS as_of_then,
       n.c AS claim_nb_now, n.e AS exposure_now, n.a AS as_of_now
FROM known
"""

_NUMERIC_COLUMNS = ("claim_nb", "exposure", "veh_power", "veh_age", "driv_age", "bonus_malus", "density")


def _difference_sql(field: str) -> str:
    """Policies on both sides whose ``field`` differs."""
    numbers = f"m.{field}, t.{field}, NULL, NULL" if field in _NUMERIC_COLUMNS else f"NULL, NULL, m.{field}, t.{field}"
    return f"""SELECT policy_id, '{field}', 'different', {numbers}, file_name, line_no
FROM m JOIN policy_years t USING (policy_id) WHERE m.{field} IS DISTINCT FROM t.{field}"""


MASTER_RECONCILIATION_SQL = f"""
WITH m AS ({UPSERT_POLICY_MASTER_SQL.replace("policy_feed", "book_feed").replace("feed_files", "book_files")})
SELECT policy_id, 'policy_id' AS field_name, 'not_in_master' AS status, NULL::DOUBLE AS master_number,
       NULL::DOUBLE AS table_number, NULL::VARCHAR AS master_text, NULL::VARCHAR AS table_text,
       NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no
FROM policy_years t WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.policy_id = t.policy_id)
UNION ALL
SELECT policy_id, 'policy_id', 'not_in_table', NULL, NULL, NULL, NULL, file_name, line_no
FROM m WHERE NOT EXISTS (SELECT 1 FROM policy_years t WHERE m.policy_id = t.policy_id)
UNION ALL {" UNION ALL ".join(_difference_sql(c) for c in _TYPED_COLUMNS if c != "policy_id")}
"""


def _drift_sql(feature: str) -> str:
    """One feature's drift between policy_years and the master ``book``."""
    gap = "max(abs(olds - news))" if feature in preset.NUMERIC_FEATURES else "sum(abs(old_share - new_share)) / 2"
    return f"""
SELECT '{feature}' AS feature_name, (SELECT count({feature}) FROM policy_years) AS training_rows,
       (SELECT count({feature}) FROM book) AS book_rows,
       (SELECT 1 - count({feature}) / count(*) FROM book) AS book_missing, {gap} AS drift
FROM (
  SELECT *, sum(old_share) OVER (ORDER BY v) AS olds, sum(new_share) OVER (ORDER BY v) AS news
  FROM (
    SELECT v, count(*) FILTER (WHERE NOT new) / sum(count(*) FILTER (WHERE NOT new)) OVER () AS old_share,
           count(*) FILTER (WHERE new) / sum(count(*) FILTER (WHERE new)) OVER () AS new_share
    FROM (SELECT {feature} AS v, false AS new FROM policy_years UNION ALL SELECT {feature}, true FROM book)
    WHERE v IS NOT NULL GROUP BY v))"""


FEATURE_DRIFT_REPORT_SQL = f"""
WITH book AS ({UPSERT_POLICY_MASTER_SQL})
{" UNION ALL ".join(map(_drift_sql, (*preset.NUMERIC_FEATURES, *preset.CATEGORICAL_FEATURES)))}
"""

LATE_EXTRACT_REPORT_SQL = f"""
WITH late AS (
  SELECT * FROM (
    SELECT f.*, (SELECT max(g.as_of) FROM feed_files g WHERE g.sent_at < f.sent_at) AS prior_as_of
    FROM feed_files f)
  WHERE prior_as_of > as_of),
lines AS (SELECT DISTINCT file_name, line_no, {whole_sql("IDpol")} AS policy_id FROM policy_feed),
listed AS (SELECT l.*, f.as_of FROM lines l JOIN feed_files f USING (file_name)),
newest AS (
  SELECT policy_id, max(as_of) AS newest_as_of FROM listed WHERE policy_id IS NOT NULL GROUP BY policy_id),
per_file AS (
  SELECT l.file_name, count(DISTINCT l.line_no) AS lines, count(DISTINCT l.policy_id) AS policies,
         count(DISTINCT l.policy_id) FILTER (WHERE n.newest_as_of > l.as_of) AS superseded_policies
  FROM listed l LEFT JOIN newest n USING (policy_id)
  WHERE l.file_name IN (SELECT file_name FROM late)
  GROUP BY l.file_name)
SELECT late.file_name, late.sent_at, late.as_of, late.prior_as_of,
       ((epoch_us(late.sent_at) - epoch_us(late.as_of)) / 86400000000.0)::DOUBLE AS lag_days,
       coalesce(p.lines, 0) AS lines, coalesce(p.policies, 0) AS policies,
       coalesce(p.superseded_policies, 0) AS superseded_policies
FROM late LEFT JOIN per_file p USING (file_name)
"""

UNSEEN_LEVEL_CHECK_SQL = """
WITH lines AS (SELECT DISTINCT * FROM policy_feed),
fed AS (
  SELECT 'area' AS column_name, Area AS level FROM lines
  UNION ALL SELECT 'veh_brand', VehBrand FROM lines
  UNION ALL SELECT 'veh_gas', VehGas FROM lines
  UNION ALL SELECT 'region_code', Region FROM lines),
known AS (
  SELECT DISTINCT 'area' AS column_name, area AS level FROM policy_years
  UNION SELECT DISTINCT 'veh_brand', veh_brand FROM policy_years
  UNION SELECT DISTINCT 'veh_gas', veh_gas FROM policy_years
  UNION SELECT DISTINCT 'region_code', region_code FROM policy_years)
SELECT column_name, level, count(*) AS lines, length(level)::INT AS max_chars
FROM fed
WHERE level IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = fed.column_name AND k.level = fed.level)
GROUP BY column_name, level
"""


def read_feed_lines(spark: SparkSession, base_dir: str, table: str = "policy_feed") -> DataFrame:
    """Extract lines with the explicit all-string schema, columns taken by name.

    A feed read as fewer partitions than cores, or too large for the session's
    number of shuffle partitions, is spread on the line key, which is also the
    key copies are collapsed on, so that aggregate needs no shuffle of its own.
    """
    raw = read_table(spark, base_dir, table)
    return spread_by(raw.select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields]), *feed.LINE_KEY)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_files")


def _key(base_dir: str) -> str:
    return hashlib.md5(base_dir.rstrip("/").encode()).hexdigest()[:16]


def ingest_policy_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type distinct extract lines; write them and a quarantine table of invalid lines.

    Returns the typed table as stored.  Both tables are overwritten, so a
    re-run on the same input writes the same tables.
    """
    out = out_dir or job_dir(spark, "ingest", _key(base_dir))
    typed = write_and_read_back(feed.ingest(read_feed_lines(spark, base_dir)), f"{out}/typed")
    write_results(typed.filter(~F.col("is_valid")), f"{out}/quarantine")
    return typed


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct line that cannot be used, with its first bad field."""
    return feed.quarantine(read_feed_lines(spark, base_dir))


def column_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, malformed and distinct values and the longest text per raw column."""
    return feed.column_quality_profile(read_feed_lines(spark, base_dir)).select(
        "column_name", "lines", "nulls", "malformed", "distinct_values", "max_chars"
    )


def approx_distinct_raw_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raw values per extract column."""
    return feed.approx_distinct_raw_values(read_feed_lines(spark, base_dir))


def categorical_text_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical values spelled several ways (case, spacing, accents)."""
    return feed.categorical_text_variants(read_feed_lines(spark, base_dir)).select("column_name", "normal_form", "variants", "lines")


def strict_numeric_cast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type extract lines strictly: fail, naming the column, on malformed numbers.

    Nothing is written when the check fails.
    """
    typed = feed.strict_cast(read_feed_lines(spark, base_dir))
    out = out_dir or job_dir(spark, "strict_cast", _key(base_dir))
    return write_and_read_back(typed, out)


def duplicate_policy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies on several extract lines and how their restatements differ."""
    return feed.duplicate_policy_report(read_feed_lines(spark, base_dir), _files(spark, base_dir))


def feed_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract file: declared against received lines, truncation, repeats, reordering, lateness."""
    return feed.feed_file_audit(read_feed_lines(spark, base_dir), _files(spark, base_dir))


def late_extract_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that arrived after newer snapshots, and their superseded policies."""
    return feed.late_extract_report(read_feed_lines(spark, base_dir), _files(spark, base_dir))


def unseen_level_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract categorical values the trained vocabulary has never seen."""
    return feed.unseen_levels(read_feed_lines(spark, base_dir), read_table(spark, base_dir, "policy_years")).select(
        "column_name", "level", "lines", "max_chars"
    )


MASTER_OUTPUT = feed.MASTER_COLUMNS + ["versions"]


def merge_into_master(spark: SparkSession, root: str, typed: DataFrame, files: DataFrame) -> DataFrame:
    """Merge typed lines into the master stored under ``root``; return the new master.

    Lines already merged are skipped, so a replay changes nothing, and the
    newest snapshot wins whatever the order of merges.  The master and the
    ledger of merged lines are written together as a new version.
    """
    version = latest_version(spark, root)
    master = read_version(spark, root, version, "master") if version else None
    seen = read_version(spark, root, version, "seen") if version else None
    delta = feed.new_lines(feed.listed_lines(typed, files), seen)
    merged = feed.merge_master(master, delta)
    keys = delta.select(*feed.LINE_KEY)
    commit_version(spark, root, version + 1, {"master": merged, "seen": keys if seen is None else seen.unionByName(keys)})
    return read_version(spark, root, version + 1, "master")


def upsert_policy_master(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the extracts into the current policy master (newest snapshot per policy)."""
    root = out_dir or job_dir(spark, "policy_master", _key(base_dir))
    typed = feed.ingest(read_feed_lines(spark, base_dir))
    return merge_into_master(spark, root, typed, _files(spark, base_dir)).select(*MASTER_OUTPUT)


def listed_feed_lines(spark: SparkSession, base_dir: str, lines: str = "policy_feed", files: str = "feed_files") -> DataFrame:
    """Typed lines of the listed extract files."""
    return feed.listed_lines(feed.ingest(read_feed_lines(spark, base_dir, lines)), read_table(spark, base_dir, files))


def policy_book(spark: SparkSession, base_dir: str, lines: str = "policy_feed", files: str = "feed_files") -> DataFrame:
    """The current policy book: each policy's newest extract line, not stored."""
    rows = read_table(spark, base_dir, lines).count()
    return feed.master_from_lines(deal(listed_feed_lines(spark, base_dir, lines, files), rows, "policy_id"))


def ultimate_claims_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many claims each month's new policies will end up with, from how earlier counts grew."""
    return feed.ultimate_claims(listed_feed_lines(spark, base_dir))


def master_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the typed policy table differs from the master built from its own extracts."""
    master = policy_book(spark, base_dir, "book_feed", "book_files")
    return feed.reconcile(master, read_table(spark, base_dir, "policy_years"))


def claims_known_at_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims and exposure of every scored policy as known when the run scored it, and as known now."""
    logs = [read_table(spark, base_dir, t) for t in ("score_log", "tuning_log")]
    rows = logs[0].count() + read_table(spark, base_dir, "book_feed").count()
    return hindsight.claims_known_at_scoring(*logs, listed_feed_lines(spark, base_dir, "book_feed", "book_files"), rows)


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the current policy book has moved from the training table in each model feature."""
    return drift.feature_drift(read_table(spark, base_dir, "policy_years"), policy_book(spark, base_dir))


def policy_master_as_of(spark: SparkSession, base_dir: str, moment: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The policy master as it stood at ``moment``, from files delivered by then."""
    typed = feed.ingest(read_feed_lines(spark, base_dir))
    return feed.master_as_of(typed, _files(spark, base_dir), moment)


def policy_history_scd(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each policy's version history with validity periods, merged into a stored history.

    Only policies with new lines are renumbered; a replay changes nothing.
    """
    root = out_dir or job_dir(spark, "policy_history", _key(base_dir))
    version = latest_version(spark, root)
    history = read_version(spark, root, version, "history") if version else None
    typed = feed.ingest(read_feed_lines(spark, base_dir))
    merged = feed.merge_history(history, typed, _files(spark, base_dir))
    commit_version(spark, root, version + 1, {"history": merged})
    return read_version(spark, root, version + 1, "history").select(*feed.HISTORY_COLUMNS)
