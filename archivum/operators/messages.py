"""Reports over the log of delivered status messages: dedup, failures, stalls, latest status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.functions.text import first_line
from archivum.session import materialize

# A missing sent_at orders as the earliest representable microsecond, before every real time.
_EARLIEST_MICROS = -(2 ** 63) // 1000


def first_delivery(notifications: DataFrame, columns: list[str]) -> DataFrame:
    """One row per dedup id: the delivery with the earliest ``sent_at``, ties to the smallest message id.

    A partial aggregate, so a much-redelivered id is reduced map-side. It carries ``sent_at`` and ``columns`` only.
    """
    cols = ["sent_at", *columns]
    return (notifications.groupBy("dedup_id")
            .agg(F.min_by(F.struct(*cols), F.struct("sent_at", "message_id")).alias("_r"))
            .select("_r.*"))


def failure_summary(notifications: DataFrame) -> DataFrame:
    kept = first_delivery(notifications, ["service", "outcome", "message", "package_id"]).where(F.col("outcome") == "FAILURE")
    return (kept.withColumn("reason", first_line(F.col("message")))
            .groupBy("service", "reason")
            .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("package_id").alias("packages"),
                 F.max("sent_at").alias("last_seen")))


def stalled_packages(notifications: DataFrame, as_of: str, min_age_hours: int = 1) -> DataFrame:
    bound = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(min_age_hours))
    started = F.col("outcome") == "STARTED"
    terminal = F.col("outcome").isin("SUCCESS", "FAILURE")
    per = notifications.groupBy("service", "package_id").agg(
        F.min(F.when(started, F.col("sent_at"))).alias("started_at"),
        F.count(F.when(started, F.lit(1))).alias("starts"),
        F.max(terminal.cast("int")).alias("_done"),
    )
    return (per.where((F.col("starts") > 0) & (F.col("_done") == 0) & (F.col("started_at") <= bound))
            .select("service", "package_id", "started_at", "starts"))


def ingest_turnaround(notifications: DataFrame) -> DataFrame:
    """How long packages take from their first start to the success or failure that follows, per service and month.

    Packages without a start or an end are left out. Months are those of the start, in UTC. Median and 95th percentile
    are durations that occur: rows are ranked by a distributed sort, so a busy month is no burden for one task.
    """
    from archivum.operators.numbering import sequence_numbers

    kept = first_delivery(notifications, ["service", "package_id", "outcome"])
    package = ["service", "package_id"]
    starts = kept.where(F.col("outcome") == "STARTED").groupBy(*package).agg(F.min("sent_at").alias("start"))
    ends = kept.where(F.col("outcome").isin("SUCCESS", "FAILURE")).join(starts, package).where(F.col("sent_at") >= F.col("start"))
    first_end = F.min(F.struct("sent_at", (F.col("outcome") != "SUCCESS").alias("failed"), "outcome"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("start") / F.lit(86_400_000_000)).cast("int"))
    timed = ends.groupBy(*package, "start").agg(first_end.alias("end")).select(
        *package, F.trunc(day, "month").alias("month"), "end.outcome",
        (F.unix_micros("end.sent_at") - F.unix_micros("start")).alias("micros"))
    group = ["service", "month", "outcome"]
    ranked = sequence_numbers(timed, ["micros", "package_id"], group_cols=group)
    sizes = timed.groupBy(*group).agg(F.count(F.lit(1)).alias("packages"))

    def at(percent: int):
        return F.max(F.when(F.col("rank") == F.ceil(F.col("packages") * percent / 100), F.col("micros"))) / 1e6

    return ranked.join(sizes, group).groupBy(*group, "packages").agg(
        at(50).alias("median_seconds"), at(95).alias("p95_seconds"), (F.max("micros") / 1e6).alias("max_seconds"))


def _status_rank():
    """At equal ``sent_at`` a terminal outcome beats STARTED, then the larger outcome text wins."""
    return F.struct(F.col("sent_at"), F.col("outcome").isin("SUCCESS", "FAILURE").cast("int"), F.col("outcome"))


def package_status(notifications: DataFrame) -> DataFrame:
    """Latest known status per (service, package) from first deliveries; all deliveries counted."""
    deliveries = notifications.groupBy("service", "package_id").agg(F.count(F.lit(1)).alias("deliveries"))
    kept = first_delivery(notifications, ["service", "outcome", "message", "package_id"])
    latest = kept.groupBy("service", "package_id").agg(
        F.max_by(F.struct("outcome", "sent_at", "message"), _status_rank()).alias("_l"),
        F.min(F.when(F.col("outcome") == "STARTED", F.col("sent_at"))).alias("started_at"),
    )
    return (latest.join(deliveries, ["service", "package_id"], "left")
            .select("service", "package_id", F.col("_l.outcome").alias("status"),
                    F.col("_l.sent_at").alias("last_sent_at"), "started_at",
                    F.col("_l.message").alias("message"), "deliveries"))


def hourly_volume(kept: DataFrame) -> DataFrame:
    return (kept.groupBy(F.window("sent_at", "1 hour").alias("w"), "service", "outcome")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("package_id").alias("packages"))
            .select(F.col("w.start").alias("window_start"), "service", "outcome", "messages", "packages"))


def dedup_within_horizon_batch(notifications: DataFrame, horizon_minutes: int) -> DataFrame:
    """Per dedup id, keep the first delivery in (sent_at, message_id) order and each later one that comes at least the
    horizon after the previously kept one.

    Time is cut into slots as long as the horizon, of which none holds more than one kept row. In a slot without other
    deliveries of the id within the horizon, that is the first one: a partial aggregate finds it, whatever share of all
    rows the id has. Only rows of slots that lie closer together depend on each other, and ``_kept_in_chain`` decides
    them. A missing ``sent_at`` sorts before every time.
    """
    if horizon_minutes <= 0:
        return notifications
    horizon_us = horizon_minutes * 60 * 1_000_000
    # Null ids form one group of their own, like grouping does; the tag keeps them apart from ids.
    key = F.coalesce(F.concat(F.lit("v"), F.col("dedup_id")), F.lit("n"))
    t = F.coalesce(F.unix_micros(F.col("sent_at")), F.lit(_EARLIEST_MICROS))
    rows = (notifications.withColumn("_k", key).withColumn("_t", t)
            .withColumn("_slot", F.floor(F.col("_t") / F.lit(horizon_us)).cast("bigint")))
    slots = materialize(rows.groupBy("_k", "_slot").agg(
        F.min_by(F.struct(*notifications.columns), F.struct("_t", "message_id")).alias("_row"),
        F.min("_t").alias("_first"), F.max("_t").alias("_last")))
    before = slots.select("_k", (F.col("_slot") + 1).alias("_slot"), F.col("_last").alias("_before"))
    after = slots.select("_k", (F.col("_slot") - 1).alias("_slot"), F.col("_first").alias("_after"))
    near = (F.col("_first") - F.col("_before") < horizon_us) | (F.col("_after") - F.col("_last") < horizon_us)
    judged = materialize(slots.join(before, ["_k", "_slot"], "left").join(after, ["_k", "_slot"], "left")
                         .select("_k", "_slot", "_row", F.coalesce(near, F.lit(False)).alias("_near")))
    alone = judged.where(~F.col("_near")).select("_row.*")
    close = judged.where("_near").select("_k", "_slot")
    if close.isEmpty():
        return alone
    chained = rows.join(close, ["_k", "_slot"], "left_semi").drop("_slot")
    return alone.unionByName(_kept_in_chain(chained, horizon_us))


def _kept_in_chain(rows: DataFrame, horizon_us: int) -> DataFrame:
    """The kept rows of groups ``_k`` in which each kept row decides the next, by their times ``_t``.

    No group is gathered into one task:

    1. rows are numbered 1..n within their group, in (time, message_id) order;
    2. each row's successor, the first row at least the horizon later, is its rank among the group's
       rows mixed with probes one horizon later (a probe counts the rows strictly before it);
    3. the kept rows are the successor chain from row 1, found by pointer doubling: after round k the
       kept set holds the first 2^k chain members and the jump table skips 2^k links.

    Rounds = ceil(log2(largest group)); each is a shuffle join on (group, row number), which spreads a hot
    group over all tasks, and each round's tables are written out to cut lineage.
    """
    from archivum.operators.numbering import sequence_numbers

    numbered = materialize(sequence_numbers(rows, ["_t", "message_id"], group_cols=["_k"], name="_i"))

    data = numbered.select("_k", "_t", F.lit(1).alias("_kind"), "_i")
    probes = numbered.select("_k", (F.col("_t") + F.lit(horizon_us)).alias("_t"), F.lit(0).alias("_kind"), "_i")
    ranked = sequence_numbers(data.unionByName(probes), ["_t", "_kind", "_i"], group_cols=["_k"], name="_pos")
    # Probes come in row order, so i - 1 of the rows before probe i are probes; the rest are data rows.
    targets = numbered.select("_k", F.col("_i").alias("_next"))
    jump = materialize(ranked.where(F.col("_kind") == 0)
                       .select("_k", "_i", (F.col("_pos") - F.col("_i") + F.lit(1)).alias("_next"))
                       .join(targets, ["_k", "_next"], "inner"))

    largest = numbered.agg(F.max("_i")).first()[0] or 0
    rounds = max(0, int(largest) - 1).bit_length()
    kept = numbered.where(F.col("_i") == 1).select("_k", "_i")
    for r in range(rounds):
        step = kept.join(jump, ["_k", "_i"], "inner").select("_k", F.col("_next").alias("_i"))
        kept = materialize(kept.unionByName(step))
        if r + 1 < rounds:
            far = jump.select("_k", F.col("_i").alias("_next"), F.col("_next").alias("_far"))
            jump = materialize(jump.join(far, ["_k", "_next"], "inner").select("_k", "_i", F.col("_far").alias("_next")))
    return numbered.join(kept, ["_k", "_i"], "left_semi").drop("_k", "_t", "_i")
