"""Build small pitch tables for tests: every declared column, unspecified ones null."""

from __future__ import annotations

import datetime as dt

from moundlab.sources.schema import PITCH_SCHEMA

_DEFAULTS = {
    "game_date": dt.date(2024, 5, 1),
    "game_year": 2024,
    "game_type": "R",
    "home_team": "AAA",
    "away_team": "BBB",
    "balls": 0,
    "strikes": 0,
    "outs_when_up": 0,
    "inning": 1,
    "inning_topbot": "Top",
    "post_home_score": 0,
    "post_away_score": 0,
    "source_file": "pull_a",
    "pulled_at": dt.datetime(2024, 6, 1, 9, 0, 0),
    "pitcher": 1,
    "batter": 2,
    "player_name": "Arm, Pat",
    "p_throws": "R",
    "stand": "R",
}


def pitches(spark, rows):
    """A pitch DataFrame from dicts; keys absent from a dict take a default or null."""
    names = [f.name for f in PITCH_SCHEMA.fields]
    data = []
    for i, r in enumerate(rows):
        base = dict(_DEFAULTS)
        base.update({"game_pk": 1, "at_bat_number": 1, "pitch_number": i + 1})
        base.update(r)
        data.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(data, PITCH_SCHEMA)
