"""The streaming jobs resume after a stop and end equal to the batch computation."""

from __future__ import annotations

import datetime as dt
import os
from moundlab.streaming import landing as S
from tests.rows import pitches


def _write_pull(spark, folder, name, order, rows):
    path = os.path.join(folder, f"_{name}")
    pitches(spark, rows).coalesce(1).write.parquet(path)
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    dest = os.path.join(folder, f"{order:04d}-{name}.parquet")
    os.rename(os.path.join(path, part), dest)
    os.utime(dest, (1_000_000 + order, 1_000_000 + order))


def _pull_rows():
    d1, d2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    t = [dt.datetime(2024, 6, 1) + dt.timedelta(days=i) for i in range(4)]
    return [
        ("p1", [{"game_pk": 1, "game_date": d1, "pitch_number": i, "pitch_type": "FF", "source_file": "p1", "pulled_at": t[0]} for i in range(1, 5)]),
        ("p2", [{"game_pk": 2, "game_date": d2, "pitch_number": i, "pitch_type": "SL", "source_file": "p2", "pulled_at": t[1]} for i in range(1, 3)]),
        ("fix", [{"game_pk": 1, "game_date": d1, "pitch_number": 2, "pitch_type": "CH", "source_file": "fix", "pulled_at": t[2]}]),
        ("late", [{"game_pk": 3, "game_date": d1, "pitch_number": 1, "pitch_type": None, "source_file": "late", "pulled_at": t[3]},
                  {"game_pk": 3, "game_date": d1, "pitch_number": 2, "pitch_type": "FF", "source_file": "late", "pulled_at": t[3]},
                  {"game_pk": 3, "game_date": d1, "pitch_number": 2, "pitch_type": "FF", "source_file": "late", "pulled_at": t[3]}]),
    ]


def test_small_pull_writes_its_own_rows_only(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, d) for d in ("arrivals", "current", "ckpt"))
    os.makedirs(src)
    t = dt.datetime(2024, 6, 1)
    _write_pull(spark, src, "season", 0, [{"game_pk": g, "pitch_number": i, "source_file": "season", "pulled_at": t} for g in range(1, 200) for i in range(1, 20)])
    S.stream_pitch_landing(spark, src, table, ckpt)
    before = {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    _write_pull(spark, src, "fix", 1, [{"game_pk": g, "pitch_number": 3, "source_file": "fix", "pulled_at": t + dt.timedelta(days=1)} for g in range(1, 100)])
    landed = S.stream_pitch_landing(spark, src, table, ckpt)
    after = {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    assert before <= after
    assert spark.read.parquet(*sorted(after - before)).count() == 99
    assert landed.count() == 199 * 19
    assert landed.filter("source_file = 'fix'").count() == 99


def test_a_batch_is_landed_without_a_shuffle_and_its_versions_merge(spark, scratch, monkeypatch):
    src, table, ckpt = (os.path.join(scratch, d) for d in ("arrivals", "current", "ckpt"))
    os.makedirs(src)
    t = dt.datetime(2024, 6, 1)
    _write_pull(spark, src, "twice", 0, [{"pitch_number": 1, "source_file": f, "pulled_at": t} for f in ("a", "b", "b")])
    plans, versions = [], S.landed_versions
    monkeypatch.setattr(S, "landed_versions", lambda batch: plans.append(versions(batch)) or plans[-1])
    landed = S.stream_pitch_landing(spark, src, table, ckpt)
    assert "Exchange" not in plans[0]._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in landed.collect()] == [(1, 1, 1, "b", t)]
    assert S.current_table(spark, table).first()["pulls"] == ["a", "b"]
