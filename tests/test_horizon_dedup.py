"""Batch horizon dedup against a brute-force chain, with a hot id, ties and boundary gaps.

All ids and times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from archivum.operators import messages as msg
from archivum.schemas import NOTIFICATIONS
from archivum.sources.store import read_committed
from archivum.streaming.notifications import dedup_events

BASE = dt.datetime(2024, 3, 1, 12, 0, 0)


def brute_force(rows, horizon: dt.timedelta) -> set:
    by_id: dict = {}
    for r in rows:
        by_id.setdefault(r["dedup_id"], []).append(r)
    kept = set()
    for group in by_id.values():
        last = None
        for r in sorted(group, key=lambda r: (r["sent_at"], r["message_id"])):
            if last is None or r["sent_at"] - last >= horizon:
                kept.add(r["message_id"])
                last = r["sent_at"]
    return kept


def _row(mid: str, did: str, minutes: float) -> dict:
    return {"message_id": mid, "dedup_id": did, "group_id": "g", "package_id": "p-" + did,
            "service": "ingest", "outcome": "SUCCESS", "message": None,
            "sent_at": BASE + dt.timedelta(minutes=minutes)}


def _frame(spark, rows):
    names = NOTIFICATIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], NOTIFICATIONS)


def test_batch_dedup_matches_brute_force_with_hot_id(spark):
    rng = random.Random(7)
    rows = []
    # One hot id holding most rows: random gaps, repeated times, gaps of exactly the horizon.
    t = 0.0
    for i in range(300):
        t += rng.choice([0, 0, 1, 2.5, 4.99, 5, 5, 7, 11])
        rows.append(_row(f"hot-{i:04d}", "hot", t))
    # Many small ids: singletons, exact ties broken by message id, a redelivery just inside the horizon.
    for j in range(60):
        n = rng.randint(1, 4)
        for k in range(n):
            rows.append(_row(f"m{j:03d}-{k}", f"id-{j:03d}", rng.choice([0, 0, 4, 5, 9])))
    rng.shuffle(rows)
    got = {r["message_id"] for r in msg.dedup_within_horizon_batch(_frame(spark, rows), 5).collect()}
    assert got == brute_force(rows, dt.timedelta(minutes=5))


def test_batch_dedup_keeps_all_columns_and_single_rows(spark):
    rows = [_row("a", "x", 0), _row("b", "x", 4), _row("c", "x", 5), _row("d", "x", 9), _row("e", "x", 10),
            _row("f", "y", 3)]
    out = msg.dedup_within_horizon_batch(_frame(spark, rows), 5)
    assert out.columns == NOTIFICATIONS.fieldNames()
    assert sorted(r["message_id"] for r in out.collect()) == ["a", "c", "e", "f"]


def test_stream_keeps_the_same_and_gives_out_each_verdict_once(spark, tmp_path):
    rng = random.Random(11)
    rows = [_row(f"m{i:03d}", "hot" if i % 3 == 0 else f"id-{i % 40}", rng.randrange(0, 240) / 4) for i in range(240)]
    # Times don't rise from file to file, so later files change what earlier ones decided.
    out, table, seen = str(tmp_path / "out"), tmp_path / "notifications.parquet", []
    for start in range(0, 240, 80):
        seen += rows[start:start + 80]
        _frame(spark, rows[start:start + 80]).coalesce(1).write.mode("append").parquet(str(table))
        kept = {r.message_id for r in dedup_events(spark, str(tmp_path), out).collect()}
        assert kept == brute_force(seen, dt.timedelta(minutes=5))
    verdicts = read_committed(spark, f"{out}/verdicts")
    changes = {}
    for r in sorted(verdicts.collect(), key=lambda r: int(r.batch_id)):
        assert changes.get(r.message_id) != r.kept
        changes[r.message_id] = r.kept
    assert len(changes) == 240
    written = verdicts.count()
    dedup_events(spark, str(tmp_path), out)
    assert read_committed(spark, f"{out}/verdicts").count() == written
