"""Raw claim-frequency extracts: typing, quarantine, profiling and the policy master.

Extract lines arrive as all-string rows keyed by (file_name, line_no).  A
line can arrive more than once (a file delivered twice, a line written
twice); such copies are identical, so one row per key is kept with
``dropDuplicates``, a hash aggregate that collapses copies map-side before
any shuffle.

The policy master keeps, per policy, the line from its newest snapshot:
latest ``as_of``, then later ``sent_at``, then larger ``line_no``, then
larger ``file_name``.  That choice is a ``max_by`` aggregate, so it is
associative and commutative: merging extracts in any order, in any batches,
or twice, gives the same master.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import preset
from claimlens.functions import is_malformed_number, parse_number, parse_whole, utc_date
from claimlens.operators.features import stacked_levels
from claimlens.operators.ranking import rank_within_groups
from claimlens.runtime import cut_lineage
from claimlens.sources.tables import FEED_COLUMNS, FEED_NUMERIC_COLUMNS, FEED_TEXT_COLUMNS

LINE_KEY = ["file_name", "line_no"]

# Typed name of each CSV field.
TYPED_NAME = {
    "IDpol": "policy_id",
    "ClaimNb": "claim_nb",
    "Exposure": "exposure",
    "Area": "area",
    "VehPower": "veh_power",
    "VehAge": "veh_age",
    "DrivAge": "driv_age",
    "BonusMalus": "bonus_malus",
    "VehBrand": "veh_brand",
    "VehGas": "veh_gas",
    "Density": "density",
    "Region": "region_code",
}
TYPED_COLUMNS = [TYPED_NAME[c] for c in FEED_COLUMNS]
# The expected header of an extract, in this exact order.
CANONICAL_HEADER = ",".join(FEED_COLUMNS)

# Largest lookup table of extract files that is broadcast.
FILES_BROADCAST_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = FILES_BROADCAST_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def distinct_lines(feed: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per (file_name, line_no); repeated deliveries collapse.

    Lines equal in (file_name, line_no) are whole copies, so a distinct over
    the key and any other columns keeps the same rows as a dedup on the key.
    It runs as a hash aggregate with a map-side partial step, where keeping
    the first of each key's columns needs a sort-based aggregate; an input
    already hash partitioned on the key satisfies its distribution without
    another shuffle.  ``cols`` names the only fields a caller reads, so the
    scan prunes the rest; by default every column is kept.
    """
    if cols is None:
        return feed.distinct()
    return feed.select(*LINE_KEY, *[c for c in cols if c not in LINE_KEY]).distinct()


def typed_columns() -> dict[str, Column]:
    """Typed value of every CSV field, by typed name."""
    out = {}
    for c in FEED_COLUMNS:
        if c == "IDpol":
            out[TYPED_NAME[c]] = parse_whole(c)
        elif c in FEED_NUMERIC_COLUMNS:
            out[TYPED_NAME[c]] = parse_number(c)
        else:
            out[TYPED_NAME[c]] = F.col(c)
    return out


def type_lines(lines: DataFrame) -> DataFrame:
    """Typed columns, provenance and ``is_valid`` (all twelve typed values present)."""
    typed = typed_columns()
    valid = None
    for v in typed.values():
        valid = v.isNotNull() if valid is None else valid & v.isNotNull()
    return lines.select(
        *[v.alias(k) for k, v in typed.items()], "file_name", "line_no", valid.alias("is_valid")
    )


def ingest(feed: DataFrame) -> DataFrame:
    """Distinct extract lines, typed by column name; invalid lines stay, flagged."""
    return type_lines(distinct_lines(feed))


def bad_field_flags(lines: DataFrame | None = None) -> dict[str, Column]:
    """Per CSV field: NULL, non-numeric text in a numeric field, or a fractional id."""
    out = {}
    for c in FEED_COLUMNS:
        bad = F.col(c).isNull()
        if c in FEED_NUMERIC_COLUMNS:
            bad = bad | is_malformed_number(c)
        if c == "IDpol":
            bad = bad | (parse_number(c).isNotNull() & parse_whole(c).isNull())
        out[c] = bad
    return out


def quarantine(feed: DataFrame) -> DataFrame:
    """Every distinct line with a bad field: the first one, its raw text, and how many."""
    flags = bad_field_flags()
    first_field = None
    first_value = None
    for c in FEED_COLUMNS:
        first_field = F.when(flags[c], F.lit(c)) if first_field is None else first_field.when(flags[c], F.lit(c))
        first_value = F.when(flags[c], F.col(c)) if first_value is None else first_value.when(flags[c], F.col(c))
    n_bad = sum((flags[c].cast("int") for c in FEED_COLUMNS), F.lit(0))
    return (
        distinct_lines(feed)
        .select("file_name", "line_no", "IDpol", first_field.alias("bad_field"), first_value.alias("bad_value"),
                n_bad.cast("int").alias("bad_fields"))
        .filter(F.col("bad_fields") > 0)
    )


class MalformedNumberError(ValueError):
    """A numeric field holds text that is not a number."""


def assert_numeric(df: DataFrame, cols: Sequence[str] = FEED_NUMERIC_COLUMNS) -> None:
    """Fail, naming the first column in ``cols`` order that holds malformed text.

    One aggregate pass counts malformed values in every column at once.
    """
    counts = df.agg(*[F.count_if(is_malformed_number(c)).alias(c) for c in cols]).first()
    for c in cols:
        if counts[c]:
            raise MalformedNumberError(f"column {c} holds {counts[c]} malformed numeric value(s)")


def strict_cast(feed: DataFrame) -> DataFrame:
    """Distinct lines with the eight numeric fields as double under their CSV names.

    Raises before anything is produced when a numeric field is malformed.
    """
    lines = distinct_lines(feed)
    assert_numeric(lines)
    return lines.select(
        *[(F.trim(F.col(c)).cast("double") if c in FEED_NUMERIC_COLUMNS else F.col(c)).alias(c) for c in FEED_COLUMNS],
        "file_name",
        "line_no",
    )


def _stacked_raw(lines: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    ).alias("p")
    return lines.select(pairs).select("p.column_name", "p.value")


def column_quality_profile(feed: DataFrame) -> DataFrame:
    """Per CSV column over distinct lines: NULLs, malformed numbers, distinct texts, longest text.

    Values are first counted per (column, text), which collapses repeated
    values map-side; every statistic then comes from that small table.
    """
    by_value = _stacked_raw(distinct_lines(feed), FEED_COLUMNS).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    numeric = F.col("column_name").isin(FEED_NUMERIC_COLUMNS)
    return by_value.groupBy("column_name").agg(
        F.sum("cnt").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(numeric & is_malformed_number("value"), F.col("cnt"))), F.lit(0)).alias("malformed"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
    )


def approx_distinct_raw_values(feed: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct texts per CSV column, the table taken as it is.

    One pass keeps a HyperLogLog sketch of ``2**log_size`` counters per column
    (relative standard error 0.65 %), with exact row and NULL counts.  A sketch
    of few values holds them all, so small counts come out exact.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in FEED_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.hll_sketch_agg(c, log_size).alias(f"d_{c}")]
    columns = [
        F.struct(
            F.lit(c).alias("column_name"),
            "rows",
            F.col(f"n_{c}").alias("nulls"),
            F.coalesce(F.hll_sketch_estimate(f"d_{c}"), F.lit(0)).cast("double").alias("approx_distinct"),
        )
        for c in FEED_COLUMNS
    ]
    return feed.agg(*aggs).select(F.explode(F.array(*columns)).alias("e")).select("e.*")


def normal_form_udf():
    """Trim Unicode white space, drop accents and lower-case, vectorised and built per call.

    The function is nested so that it ships to the Python workers by value:
    they run it without importing this package.
    """

    def normal_form(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(s):
            if s is None:
                return None
            decomposed = ud.normalize("NFD", s.strip())
            return "".join(ch for ch in decomposed if not ud.combining(ch)).lower()

        return values.map(one)

    return F.pandas_udf(normal_form, T.StringType())


def categorical_text_variants(feed: DataFrame, cols: Sequence[str] = FEED_TEXT_COLUMNS) -> DataFrame:
    """Categorical values spelled several ways that differ only in case, spacing or accents.

    Lines are counted per raw spelling first; the Python normaliser then runs
    over distinct spellings only, never over lines.
    """
    spellings = (
        _stacked_raw(distinct_lines(feed, cols), cols)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    normed = spellings.withColumn("normal_form", normal_form_udf()("value"))
    grouped = normed.groupBy("column_name", "normal_form").agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("n_spellings"),
    )
    return grouped.filter(F.col("n_spellings") >= 2).drop("n_spellings")


def duplicate_policy_report(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Policies found on two or more distinct lines, and how their restatements differ."""
    lines = distinct_lines(feed).withColumn("policy_id", parse_whole("IDpol")).filter(F.col("policy_id").isNotNull())
    lines = lines.join(broadcast_if_small(files.select("file_name", "as_of")), "file_name", "left")
    others = F.struct(*[F.col(c) for c in FEED_COLUMNS if c != "IDpol"])
    per_policy = lines.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(others).alias("versions"),
        F.min("as_of").alias("first_as_of"),
        F.max("as_of").alias("last_as_of"),
        F.count_distinct(parse_number("ClaimNb")).alias("_claim_values"),
    )
    return per_policy.filter(F.col("lines") >= 2).select(
        "policy_id", "lines", "files", "versions", "first_as_of", "last_as_of",
        (F.col("_claim_values") >= 2).alias("claim_nb_changed"),
    )


# Send-time buckets used to spread the running max over extract files.
SEND_TIME_BUCKETS = 1024


def with_prior_as_of(files: DataFrame, buckets: int = SEND_TIME_BUCKETS) -> DataFrame:
    """Append ``prior_as_of``: the latest as_of among files sent strictly earlier.

    A distributed prefix maximum.  Files are cut into send-time buckets at
    approximate quantiles, so each bucket holds a similar share of files.
    The maximum as_of of every earlier bucket comes from a table with one row
    per bucket; files sent earlier in the same bucket come from a window over
    that bucket only.  No step orders all files in one task.
    """
    t = "_sent_us"
    timed = files.withColumn(t, F.unix_micros("sent_at").cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(timed.approxQuantile(t, probs, 1.0 / (4 * buckets)))) if probs else []
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol=t, outputCol="_bucket").transform(timed)
    else:
        bucketed = timed.withColumn("_bucket", F.lit(0.0))

    per_bucket = bucketed.groupBy("_bucket").agg(F.max("as_of").alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_carried"))

    same = Window.partitionBy("_bucket").orderBy(t).rangeBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_within", F.max("as_of").over(same))
    return (
        within.join(F.broadcast(carried), "_bucket", "left")
        .withColumn("prior_as_of", F.greatest("_carried", "_within"))
        .drop(t, "_bucket", "_carried", "_within")
    )


def feed_file_audit(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Declared against received lines per file, with truncation, repeats, reordering and lateness."""
    received = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.max("line_no").alias("max_line_no"),
    )
    base = with_prior_as_of(files).join(received, "file_name", "left")
    rec = F.coalesce("received_lines", F.lit(0))
    dis = F.coalesce("distinct_lines", F.lit(0))
    missing = F.col("declared_rows") - dis
    canonical = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    return base.select(
        "file_name", "sent_at", "as_of", "declared_rows",
        rec.alias("received_lines"),
        dis.alias("distinct_lines"),
        (rec - dis).alias("repeated_lines"),
        missing.alias("missing_lines"),
        (missing > 0).alias("is_truncated"),
        "max_line_no",
        F.coalesce(F.col("prior_as_of") > F.col("as_of"), F.lit(False)).alias("is_late"),
        (F.split("header", ",") != canonical).alias("header_reordered"),
    )


def late_extract_report(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Files that arrived after newer snapshots, and their superseded policies."""
    from claimlens.functions import days_between

    listed = with_prior_as_of(files)
    late = listed.filter(F.col("prior_as_of") > F.col("as_of"))
    lines = distinct_lines(feed, ["IDpol"]).select("file_name", "line_no", parse_whole("IDpol").alias("policy_id"))
    lines = lines.join(broadcast_if_small(files.select("file_name", "as_of")), "file_name", "inner")
    newest = lines.filter(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(F.max("as_of").alias("newest_as_of"))
    late_lines = lines.join(broadcast_if_small(late.select("file_name")), "file_name", "left_semi")
    per_policy = (
        late_lines.filter(F.col("policy_id").isNotNull())
        .select("file_name", "policy_id", "as_of")
        .distinct()
        .join(newest, "policy_id", "inner")
    )
    policy_counts = per_policy.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_if(F.col("newest_as_of") > F.col("as_of")).alias("superseded_policies"),
    )
    line_counts = late_lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("lines"))
    out = late.join(line_counts, "file_name", "left").join(policy_counts, "file_name", "left")
    return out.select(
        "file_name", "sent_at", "as_of", "prior_as_of",
        days_between("sent_at", "as_of").alias("lag_days"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("policies", F.lit(0)).alias("policies"),
        F.coalesce("superseded_policies", F.lit(0)).alias("superseded_policies"),
    )


# The policy master.

MASTER_COLUMNS = [
    "policy_id", "claim_nb", "exposure", "area", "veh_power", "veh_age", "driv_age", "bonus_malus",
    "veh_brand", "veh_gas", "density", "region_code", "file_name", "line_no", "as_of",
]


def listed_lines(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Typed lines with a policy id whose file is listed, with the file's as_of and sent_at."""
    return typed.filter(F.col("policy_id").isNotNull()).join(
        broadcast_if_small(files.select("file_name", "as_of", "sent_at")), "file_name", "inner"
    )


def recency() -> Column:
    """Ordering of a policy's lines: newest snapshot, then later delivery, then line and file."""
    return F.struct("as_of", "sent_at", "line_no", "file_name")


def master_from_lines(lines: DataFrame) -> DataFrame:
    """Per policy the newest line, plus ``versions`` (its distinct lines) and ``sent_at``.

    ``lines`` must hold distinct (file_name, line_no) rows with as_of and
    sent_at.  The aggregate is partial + final, so a policy restated on very
    many lines is reduced map-side.
    """
    payload = F.struct(*[c for c in MASTER_COLUMNS if c != "policy_id"], "sent_at")
    return (
        lines.groupBy("policy_id")
        .agg(F.max_by(payload, recency()).alias("m"), F.count(F.lit(1)).alias("versions"))
        .select("policy_id", "m.*", "versions")
    )


def merge_master(master: DataFrame | None, delta_lines: DataFrame) -> DataFrame:
    """Merge lines not seen before into an existing master.

    ``delta_lines`` must exclude lines already merged (see :func:`new_lines`);
    versions then add up, and the newest line wins whatever the order in
    which extracts are merged.
    """
    delta = master_from_lines(delta_lines)
    if master is None:
        return delta
    cols = [c for c in MASTER_COLUMNS if c != "policy_id"] + ["sent_at"]
    both = master.select("policy_id", *cols, "versions").unionByName(delta.select("policy_id", *cols, "versions"))
    return (
        both.groupBy("policy_id")
        .agg(F.max_by(F.struct(*cols), recency()).alias("m"), F.sum("versions").alias("versions"))
        .select("policy_id", "m.*", "versions")
    )


def new_lines(lines: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Lines whose (file_name, line_no) is not in ``seen``."""
    return lines if seen is None else lines.join(seen.select(*LINE_KEY), LINE_KEY, "left_anti")


def master_as_of(typed: DataFrame, files: DataFrame, moment) -> DataFrame:
    """The master as it stood at ``moment``: only files delivered by then count."""
    delivered = files.filter(F.col("sent_at") <= F.lit(moment).cast("timestamp"))
    m = master_from_lines(listed_lines(typed, delivered))
    return m.select("policy_id", "claim_nb", "exposure", "file_name", "line_no", "as_of")


HISTORY_COLUMNS = [
    "policy_id", "version_no", "file_name", "line_no", "valid_from", "valid_to", "is_current",
    "claim_nb", "exposure", "region_code",
]


def number_versions(versions: DataFrame) -> DataFrame:
    """Number each policy's versions by recency and give each its validity period.

    A policy restated on many lines is spread over several range partitions
    (see :func:`rank_within_groups`) instead of one window task.  The next
    version's ``as_of`` comes from a join on (policy_id, version_no), which
    hashes on both keys and so also spreads a long history.
    """
    ranked = rank_within_groups(
        versions, ["policy_id"], ["as_of", "sent_at", "line_no", "file_name"], "version_no", "_versions"
    ).withColumn("version_no", F.col("version_no").cast("int"))
    following = ranked.select(
        "policy_id", (F.col("version_no") - 1).alias("version_no"), F.col("as_of").alias("valid_to")
    )
    return (
        ranked.join(following, ["policy_id", "version_no"], "left")
        .withColumn("valid_from", F.col("as_of"))
        .withColumn("is_current", F.col("version_no") == F.col("_versions"))
        .drop("_versions")
    )


def merge_history(history: DataFrame | None, typed_new: DataFrame, files: DataFrame) -> DataFrame:
    """Merge new lines into a version history; only touched policies are renumbered.

    ``history`` carries ``sent_at`` beside the reported columns.  Lines already
    in the history are skipped, so a replay changes nothing, and a late file
    slots in by its as_of, closing the periods around it.
    """
    fresh = new_lines(listed_lines(typed_new, files), history).select(
        "policy_id", "file_name", "line_no", "as_of", "sent_at", "claim_nb", "exposure", "region_code"
    )
    if history is None:
        return number_versions(fresh).select(*HISTORY_COLUMNS, "sent_at")
    touched = fresh.select("policy_id").distinct()
    old = history.select("policy_id", "file_name", "line_no", F.col("valid_from").alias("as_of"), "sent_at",
                         "claim_nb", "exposure", "region_code")
    redo = old.join(touched, "policy_id", "left_semi").unionByName(fresh)
    kept = history.join(touched, "policy_id", "left_anti").select(*HISTORY_COLUMNS, "sent_at")
    return kept.unionByName(number_versions(redo).select(*HISTORY_COLUMNS, "sent_at"))


def unseen_levels(feed: DataFrame, policies: DataFrame) -> DataFrame:
    """Categorical values in extract lines that the trained vocabulary lacks (exact match)."""
    pairs = [(raw, TYPED_NAME[raw]) for raw in FEED_TEXT_COLUMNS]
    fed = (
        distinct_lines(feed, FEED_TEXT_COLUMNS)
        .select(F.explode(F.array(*[F.struct(F.lit(t).alias("column_name"), F.col(r).alias("level")) for r, t in pairs])).alias("p"))
        .select("p.*")
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    known = (
        policies.select(F.explode(F.array(*[F.struct(F.lit(t).alias("column_name"), F.col(t).alias("level")) for _, t in pairs])).alias("p"))
        .select("p.*")
        .distinct()
    )
    return fed.join(known, ["column_name", "level"], "left_anti").withColumn(
        "max_chars", F.char_length("level").cast("int")
    )


def feed_class(claim_text: Column | str = "ClaimNb") -> Column:
    """has_claim of a raw line: parsed count, 0 floored to 0.001, then above 0.001."""
    from claimlens.functions import nonzero_flag, zero_floor

    return nonzero_flag(zero_floor(parse_number(claim_text)))


def line_is_bad() -> Column:
    """A line is bad when any field is bad (see :func:`bad_field_flags`)."""
    flags = bad_field_flags()
    bad = None
    for c in FEED_COLUMNS:
        bad = flags[c] if bad is None else bad | flags[c]
    return bad


def ultimate_claims(lines: DataFrame) -> DataFrame:
    """Per month of first appearance: policies, claims so far, and the claims that they will end up with.

    ``lines`` are those of :func:`listed_lines`; lines without a valid claim count are left out.  A
    policy's count at some age is that of its newest line so far.  The growth from one age to the next
    is that of all months old enough to show it, and a month's factor chains the growth still ahead.

    Each policy is first reduced to the changes of its count by month, so what follows has one row for
    each pair of months.
    """
    month = F.year(utc_date("as_of")) * 12 + F.month(utc_date("as_of")) - 1
    counts = (
        lines.where("claim_nb >= 0")
        .groupBy("policy_id", month.alias("month"))
        .agg(F.max_by("claim_nb", recency()).alias("claims"))
    )
    own = Window.partitionBy("policy_id").orderBy("month")
    changes = counts.select(
        F.first("month").over(own).alias("origin"), "month",
        (F.col("claims") - F.coalesce(F.lag("claims").over(own), F.lit(0.0))).alias("change"),
    )
    cells = changes.groupBy("origin", "month").agg(
        F.sum("change").alias("change"), F.count_if(F.col("month") == F.col("origin")).alias("policies")
    )
    months = cells.groupBy("origin").agg(F.sum("policies").alias("policies"), F.max("month").alias("last"))
    months = months.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(1))))
    months = months.select("origin", "policies", F.explode(F.sequence("origin", "last")).alias("month"))
    so_far = Window.partitionBy("origin").orderBy("month")
    triangle = months.join(cells.drop("policies"), ["origin", "month"], "left").select(
        "origin", "policies", (F.col("month") - F.col("origin")).alias("age"), F.sum("change").over(so_far).alias("claims")
    )
    triangle = triangle.withColumn("following", F.lead("claims").over(Window.partitionBy("origin").orderBy("age")))
    growth = triangle.where("following IS NOT NULL").groupBy("age").agg(
        F.when(F.sum("claims") == 0, 1.0).otherwise(F.sum("following") / F.nullif(F.sum("claims"), F.lit(0.0))).alias("growth")
    )
    ahead = growth.select("age", F.product("growth").over(Window.orderBy(F.desc("age"))).alias("ahead"))
    factor = F.coalesce("ahead", F.lit(1.0))
    return triangle.where("following IS NULL").join(ahead, "age", "left").select(
        F.make_date((F.col("origin") / 12).cast("int"), F.col("origin") % 12 + 1, F.lit(1)).alias("origin_month"),
        F.col("age").cast("int").alias("age"), "policies", F.col("claims").alias("reported_claims"),
        factor.alias("factor"), (F.col("claims") * factor).alias("ultimate_claims"),
    )


def reconcile(master: DataFrame, table: DataFrame) -> DataFrame:
    """Every policy and field in which ``master`` and the typed ``table`` differ; no rows if they agree.

    NULL differs from a value but not from NULL.  A policy on one side only gives one row, named
    ``policy_id``.
    """
    m, t = master.select(F.struct("*").alias("m")), table.select(F.struct(*TYPED_COLUMNS).alias("t"))
    both = m.join(t, F.col("m.policy_id") == F.col("t.policy_id"), "full")
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")

    def entry(name: str, status: str, is_text: bool = False, valued: bool = True) -> Column:
        values = [F.col(f"{side}.{name}").cast("string" if is_text else "double") if valued else None for side in "mt"]
        numbers = [number, number] if is_text or not valued else values
        texts = values if is_text and valued else [text, text]
        named = zip(("master_number", "table_number", "master_text", "table_text"), numbers + texts, strict=True)
        return F.struct(F.lit(name).alias("field_name"), F.lit(status).alias("status"), *[v.alias(n) for n, v in named])

    texts = {TYPED_NAME[c] for c in FEED_TEXT_COLUMNS}
    fields = [
        F.when(~F.col(f"m.{c}").eqNullSafe(F.col(f"t.{c}")), entry(c, "different", c in texts))
        for c in TYPED_COLUMNS if c != "policy_id"
    ]
    found = (
        F.when(F.col("m").isNull(), F.array(entry("policy_id", "not_in_master", valued=False)))
        .when(F.col("t").isNull(), F.array(entry("policy_id", "not_in_table", valued=False)))
        .otherwise(F.array_compact(F.array(*fields)))
    )
    return both.select(F.coalesce("m.policy_id", "t.policy_id").alias("policy_id"), "m.file_name", "m.line_no", F.explode(found).alias("e")).select(
        "policy_id", "e.*", "file_name", "line_no"
    )


def known_levels(book: DataFrame, policies: DataFrame, cols: Sequence[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """``book`` with each category text replaced by the level of ``policies`` that it stands for.

    That is the level itself, else the smallest level that differs only in outer white space, case or
    accents, else NULL.  Spellings are matched once each and stored; rows only look them up.  The
    lookup is broadcast, as a shuffle on a category would give one task all rows of its commonest level.
    """
    levels = stacked_levels(policies, cols).distinct().withColumn("normal", normal_form_udf()("level"))
    by_form = levels.groupBy("column_name", "normal").agg(F.min("level").alias("smallest"))
    spellings = stacked_levels(book, cols).where("level IS NOT NULL").distinct()
    others = spellings.join(levels, ["column_name", "level"], "left_anti").withColumn("normal", normal_form_udf()("level"))
    found = others.join(by_form, ["column_name", "normal"]).select("column_name", F.col("level").alias("_spelling"), F.col("smallest").alias("_level"))
    found = cut_lineage(found.union(levels.select("column_name", "level", "level")))
    for c in cols:
        mine = broadcast_if_small(found.where(F.col("column_name") == c).drop("column_name"))
        book = book.join(mine, book[c] == mine["_spelling"], "left").withColumn(c, F.col("_level")).drop("_spelling", "_level")
    return book


def unusable_field() -> Column:
    """The first field that is NULL, or a negative claim count or exposure; NULL for usable policies."""
    fields = [c for c in TYPED_COLUMNS if c != "policy_id"]
    bad = {c: F.col(c).isNull() | (F.col(c) < 0) if c in ("claim_nb", "exposure") else F.col(c).isNull() for c in fields}
    return F.coalesce(*[F.when(bad[c], F.lit(c)) for c in fields])
