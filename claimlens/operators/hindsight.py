"""What was known about a policy when a run scored it, against what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import utc_month
from claimlens.operators.feed import broadcast_if_small
from claimlens.runtime import deal

KNOWN = ("claim_nb", "exposure", "as_of")


def claims_known_at_scoring(score_log: DataFrame, tuning_log: DataFrame, lines: DataFrame, rows: int = 0) -> DataFrame:
    """One row per run and policy it scored: claims, exposure and snapshot as known then and now.

    A run counts as made when it last logged a measurement; runs without any are left out.  ``lines``
    are distinct typed lines of listed extract files.  Known is the newest of a policy's lines among
    the files sent by then; its values are NULL where it has none, and all are where no line was sent.

    Deliveries and runs are put in one order of time.  The newest line so far is found month by month
    and carried over from earlier months, so that no task needs the whole history of a policy.  ``rows``
    is how many lines and logged scores there are at most; large tables are partitioned by it.
    """
    run_at = tuning_log.groupBy("run_id").agg(F.max("logged_at").alias("run_at"))
    scored = deal(score_log.select("run_id", "policy_id"), rows, "run_id", "policy_id").distinct().join(broadcast_if_small(run_at), "run_id")
    # Lines compare by snapshot, delivery, line and file, as in the policy master.
    line = F.struct("as_of", "sent_at", "line_no", "file_name", "claim_nb", "exposure").alias("line")
    events = lines.select("policy_id", F.lit(None).cast("long").alias("run_id"), F.col("sent_at").alias("at"), line).unionByName(
        scored.select("policy_id", "run_id", F.col("run_at").alias("at")), allowMissingColumns=True
    ).withColumn("month", utc_month("at"))
    events = deal(events, rows, "policy_id", "month")

    whole = Window.partitionBy("policy_id")
    months = deal(events.groupBy("policy_id", "month").agg(F.max("line").alias("line")), rows, "policy_id").select(
        "policy_id", "month", F.max("line").over(whole).alias("now"),
        F.max("line").over(whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
    )
    so_far = Window.partitionBy("policy_id", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("line", F.max("line").over(so_far)).where("run_id IS NOT NULL").join(months, ["policy_id", "month"])
    known = known.withColumn("then", F.greatest("line", "earlier"))
    return known.select(
        "run_id", "policy_id", F.col("at").alias("run_at"),
        *[F.col(f"{when}.{c}").alias(f"{c}_{when}") for when in ("then", "now") for c in KNOWN],
    )
