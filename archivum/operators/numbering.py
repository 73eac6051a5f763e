"""Accession high-water marks, trigger packages and gap-free numbering without a one-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivum.functions.dates import instant
from archivum.functions.rights import has_bad_rights, normalize_open_dates
from archivum.functions.text import uri_number
from archivum.operators.storage import bounded_broadcast
from archivum.session import materialize

# Per-partition offset tables up to this many rows are broadcast to every task.
OFFSET_ROW_LIMIT = 1_000_000

_IDENTIFIER = r"^([0-9]{4})-([0-9]+)$"


def accession_high_water(catalog_accessions: DataFrame) -> DataFrame:
    """Highest sequence per year among ``YYYY-NNN`` identifiers, compared as numbers.

    Sequences beyond the integer range are typing errors and don't raise the mark; a year with no other has mark 0."""
    ok = catalog_accessions.where(F.col("identifier").rlike(_IDENTIFIER))
    return (ok.select(F.regexp_extract("identifier", _IDENTIFIER, 1).cast("int").alias("year"),
                      F.regexp_extract("identifier", _IDENTIFIER, 2).try_cast("int").alias("seq"))
            .groupBy("year")
            .agg(F.coalesce(F.max("seq"), F.lit(0)).alias("high_water"), F.count(F.lit(1)).alias("identifiers")))


def trigger_order(created_col: str = "created_time", id_col: str = "identifier"):
    """Arrival order of packages: ``created_time`` as an instant, then identifier."""
    return F.struct(instant(F.col(created_col)).alias("t"), F.col(id_col).alias("id"))


def first_package_per_accession(enriched_ok: DataFrame, bad_rights: Column | None = None) -> DataFrame:
    """Per accession key: the first package (creates the accession) and the first with mappable rights
    (seeds the group). A partial aggregate, so a hot accession is reduced map-side.

    ``bad_rights`` tells whether a package's rights can't be mapped; without it, its transfer's rights are judged."""
    order = trigger_order()
    good = ~(has_bad_rights(normalize_open_dates(F.col("transfer.rights_statements"))) if bad_rights is None else bad_rights)
    return (enriched_ok.groupBy("akey").agg(
        F.min_by("identifier", order).alias("accession_trigger"),
        F.min(order).alias("trigger_order"),
        F.min_by("identifier", F.when(good, order)).alias("group_trigger"),
        F.min(F.when(good, order)).alias("group_order"),
        F.count(F.lit(1)).alias("packages"),
    ))


def sequence_numbers(df: DataFrame, order_cols: list, group_cols: list | None = None,
                     name: str = "rank") -> DataFrame:
    """1-based, gap-free row numbers within each group, in ``order_cols`` order.

    A plain ``row_number()`` window over a whole group would put all of it in one task. Instead rows
    are range-partitioned and sorted, each partition is tagged with its id and a per-partition row id,
    the result is checkpointed (so recomputation after task loss cannot renumber), and every partition
    adds the number of earlier rows of the same group. The offset table has at most one row per
    (partition, group) pair, about as many rows as partitions plus groups; it is broadcast only when
    its counted size is within the broadcast bound, and joined by shuffle otherwise (many groups).
    Order columns must be unique within a group.
    """
    group_cols = list(group_cols or [])
    keys = [*group_cols, *order_cols]
    tagged = (df.orderBy(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    offsets = counts.withColumn("_off", F.sum("_cnt").over(w) - F.col("_cnt")).drop("_cnt")
    # Group values may be null; such rows are numbered as one group of their own, not dropped.
    side = offsets.select(F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_og{i}") for i, c in enumerate(group_cols)],
                          "_first", "_off")
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(c).eqNullSafe(F.col(f"_og{i}")) for i, c in enumerate(group_cols)]
    joined = tagged.join(bounded_broadcast(side, OFFSET_ROW_LIMIT), cond, "inner")
    return (joined.withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(1))
            .drop("_pid", "_mid", "_first", "_off", "_opid", *[f"_og{i}" for i in range(len(group_cols))]))


def route_maxima(uris: DataFrame, uri_col: str, routes: list[str]) -> dict[str, int]:
    """The largest trailing number of URIs on each route (0 when there are none).

    One distributed aggregate; only one number per route reaches the driver.
    """
    uri = F.col(uri_col)
    row = uris.agg(*[F.max(F.when(uri.startswith(route + "/"), uri_number(uri))) for route in routes]).first()
    return {route: int(number or 0) for route, number in zip(routes, row, strict=True)}


def assign_route_uris(new: DataFrame, order_cols: list, route: str, existing_max: int,
                      name: str = "uri") -> DataFrame:
    """Give each new record ``<route>/<existing_max + rank>`` in ``order_cols`` order."""
    ranked = sequence_numbers(new, order_cols, name="_rank")
    n = F.lit(existing_max).cast("bigint") + F.col("_rank")
    return (ranked.withColumn(f"{name}_n", n)
            .withColumn(name, F.concat(F.lit(route + "/"), n.cast("string")))
            .drop("_rank"))
