"""The eleven analytic reports, each the table behind one chart, and the report runner.

Inputs are the processed profile tables. Reports read small, already
aggregated tables; where a report needs table-wide values (medians, ranges,
fitted lines) they are scalar subqueries, so rows never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundlab.functions.exprs import plain_mean, regex_literal
from moundlab.operators.players import name_matches
from moundlab.operators.stats import box_stats, linear_trend, median_labels, minmax_scale, quadrant


def top_pitchers(by_type: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest pitcher names by summed volume; ties go to the earlier name."""
    totals = by_type.groupBy("player_name").agg(F.sum("total_pitches").alias("total_pitches"))
    order = (F.col("total_pitches").desc(), F.col("player_name").asc())
    top = totals.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def velocity_matrix(by_type: DataFrame, top_n: int = 20) -> DataFrame:
    """Mean velocity by pitch name for the busiest pitcher names; 0.0 where a name lacks a pitch.

    The grid has a row for every one of those pitchers and every pitch name that any
    of them throws. Pitch names stay values, so they may differ in case only.
    """
    top = top_pitchers(by_type, top_n).select("player_name")
    rows = by_type.join(top, "player_name", "left_semi")
    means = rows.filter(F.col("pitch_name").isNotNull()).groupBy("player_name", "pitch_name").agg(plain_mean("release_speed_mean").alias("mean"))
    thrown = means.withColumn("names", F.collect_set("pitch_name").over(Window.partitionBy()))
    by_name = thrown.groupBy("player_name").agg(F.first("names").alias("names"), F.map_from_entries(F.collect_list(F.struct("pitch_name", "mean"))).alias("means"))
    grid = by_name.select("player_name", "means", F.explode("names").alias("pitch_name"))
    return grid.select("player_name", "pitch_name", F.coalesce(F.col("means")[F.col("pitch_name")], F.lit(0.0)).alias("avg_velocity"))


STUFF_COMMAND_QUADRANTS = ("Elite Stuff+Command", "Stuff No Command", "Command No Stuff", "Neither")


def stuff_vs_command(pitcher_overall: DataFrame) -> DataFrame:
    """Every pitcher placed by usage-weighted command (x) and stuff (y) against table-wide medians."""
    base = pitcher_overall.select(
        "pitcher",
        "player_name",
        F.col("usage_weighted_command").alias("command"),
        F.col("usage_weighted_stuff").alias("stuff"),
        "total_pitches",
        "overall_whiff_rate",
        "overall_woba_against",
        "repertoire_size",
    )
    out = median_labels(base, "command", "stuff", "command_median", "stuff_median")
    return out.withColumn("quadrant", quadrant("command", "stuff", "command_median", "stuff_median", STUFF_COMMAND_QUADRANTS))


ARSENAL_MEASURES = ("csw_rate", "stuff_score", "command_score", "pitch_type_percentage")


def arsenal_profile(by_type: DataFrame, pattern: str) -> DataFrame:
    """Pitch scores of the pitchers whose name matches ``pattern`` (any case), rescaled 0-100 over the matches."""
    matched = by_type.filter(name_matches("player_name", pattern, ignore_case=True)).select(
        "pitcher", "player_name", "pitch_type", "pitch_name", *ARSENAL_MEASURES
    )
    return minmax_scale(matched, ARSENAL_MEASURES)


def default_arsenal_pattern(by_type: DataFrame) -> str | None:
    """The literal name of the profile row with the lowest pitcher id, then lowest name."""
    first = by_type.select("pitcher", "player_name").orderBy("pitcher", "player_name").first()
    return None if first is None else regex_literal(first["player_name"])


def contact_quality(batter_by_type: DataFrame, min_pitches: int = 50) -> DataFrame:
    """Batter contact quality per pitch type for pairs seen at least ``min_pitches`` times."""
    return batter_by_type.filter(F.col("pitches_seen") >= min_pitches).select(
        "batter", "pitch_type", "pitch_name", "formatted_name", "pitches_seen", "avg_exit_velocity", "barrel_rate", "whiff_rate", "chase_rate"
    )


def discipline_profiles(batter_overall: DataFrame, min_pitches: int = 200) -> DataFrame:
    """Plate discipline of batters with enough volume, with medians over the kept batters."""
    kept = batter_overall.filter(F.col("total_pitches_seen") >= min_pitches).select(
        "batter", "formatted_name", "batter_side", "chase_rate", "zone_swing_rate", "overall_woba", "overall_whiff_rate", "discipline_score"
    )
    return median_labels(kept, "chase_rate", "zone_swing_rate", "chase_median", "zone_swing_median")


def platoon_advantage(batter_overall: DataFrame) -> DataFrame:
    """Each batter's wOBA against left- and right-handed pitchers and the difference."""
    return batter_overall.select(
        "batter",
        "formatted_name",
        "batter_side",
        F.col("woba_value_L").alias("vs_lhp"),
        F.col("woba_value_R").alias("vs_rhp"),
        (F.col("woba_value_L") - F.col("woba_value_R")).alias("platoon_advantage"),
    )


def platoon_matrix(batter_overall: DataFrame) -> DataFrame:
    """Mean batter wOBA by batter side and pitcher hand, unweighted over batters."""
    by_side = batter_overall.filter(F.col("batter_side").isNotNull()).groupBy("batter_side").agg(
        plain_mean("woba_value_L").alias("wL"),
        F.count("woba_value_L").alias("nL"),
        plain_mean("woba_value_R").alias("wR"),
        F.count("woba_value_R").alias("nR"),
    )
    cells = F.array(
        F.struct(F.lit("L").alias("pitcher_hand"), F.col("wL").alias("woba"), F.col("nL").alias("batters")),
        F.struct(F.lit("R").alias("pitcher_hand"), F.col("wR").alias("woba"), F.col("nR").alias("batters")),
    )
    return by_side.select("batter_side", F.explode(cells).alias("c")).select("batter_side", "c.pitcher_hand", "c.woba", "c.batters")


def seeded_sample(df: DataFrame, keys, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows without replacement, the same for the same seed, numbered from 1.

    Rows are ranked by a seeded 64-bit hash of their keys, a random permutation
    that is equally likely to put any row first; the top ``n`` is a bounded
    top-k, so only ``n`` rows per partition reach the final sort.
    """
    order = (F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), *[F.col(k) for k in keys])
    top = df.orderBy(*order).limit(n)
    return top.withColumn("pair", F.row_number().over(Window.orderBy(*order)).cast("long"))


def velocity_vs_contact(pitcher_overall: DataFrame, batter_overall: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """Seeded samples of pitchers and batters paired by position: velocity against contact."""
    p = seeded_sample(pitcher_overall.select("pitcher", "player_name", "avg_velocity"), ["pitcher", "player_name"], n, seed)
    b = seeded_sample(batter_overall.select("batter", "formatted_name", "weighted_contact_rate"), ["batter"], n, seed)
    return p.join(b, "pair").select(
        "pair",
        "pitcher",
        "player_name",
        "avg_velocity",
        "batter",
        "formatted_name",
        "weighted_contact_rate",
        F.concat(F.lit("P: "), F.col("player_name"), F.lit(" vs B: "), F.col("formatted_name")).alias("label"),
    )


def league_pitch_mix(by_type: DataFrame) -> DataFrame:
    """League-wide usage and CSW rate of every pitch name (unweighted means over pitcher rows)."""
    return by_type.groupBy("pitch_name").agg(
        plain_mean("pitch_type_percentage").alias("avg_usage_pct"),
        plain_mean("csw_rate").alias("avg_csw_rate"),
        F.count(F.lit(1)).alias("num_pitchers"),
        F.sum("total_pitches").alias("total_pitches"),
    )


POWER_CONTACT_QUADRANTS = ("Power + Contact", "Power No Contact", "Contact No Power", "Below Average Both")


def power_vs_contact(batter_overall: DataFrame, min_pitches: int = 200) -> DataFrame:
    """Batters with enough volume placed by contact quality (x) and power (y) against medians of the kept rows."""
    kept = batter_overall.filter(F.col("total_pitches_seen") >= min_pitches).select(
        "batter", "formatted_name", "batter_side", "contact_quality_score", "power_score", "overall_woba", "avg_exit_velocity", "barrel_rate"
    )
    out = median_labels(kept, "contact_quality_score", "power_score", "contact_median", "power_median")
    return out.withColumn("quadrant", quadrant("contact_quality_score", "power_score", "contact_median", "power_median", POWER_CONTACT_QUADRANTS))


KEY_COUNTS = ("0-0", "2-0", "0-2", "3-1")


def count_woba_long(batter_overall: DataFrame) -> DataFrame:
    """Every batter's wOBA in counts 0-0, 2-0, 0-2 and 3-1 as long rows; nulls kept."""
    cols = [F.col(f"woba_{c.replace('-', '_')}").alias(c) for c in KEY_COUNTS]
    wide = batter_overall.select("batter", "formatted_name", *cols)
    return wide.unpivot(["batter", "formatted_name"], [F.col(f"`{c}`") for c in KEY_COUNTS], "count", "woba")


def count_performance(batter_overall: DataFrame, limit: int | None = 20) -> DataFrame:
    """Box-plot statistics of batter wOBA in the four key counts, for the ``limit`` lowest batter ids."""
    rows = batter_overall if limit is None else batter_overall.orderBy("batter").limit(limit)
    long = count_woba_long(rows)
    stats = box_stats(long, ["count"], "woba")
    labels = batter_overall.sparkSession.createDataFrame([(c,) for c in KEY_COUNTS], "count string")
    return labels.join(stats, "count", "left").select(
        "count",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def pressure_trends(pitcher_overall: DataFrame, batter_overall: DataFrame) -> DataFrame:
    """wOBA against the share of high-leverage PAs, with a least-squares line, per role."""

    def role(df, name, pid, label, x, y):
        pts = df.select(F.lit(name).alias("role"), F.col(pid).alias("player_id"), F.col(label).alias("name"), F.col(x).alias("x"), F.col(y).alias("y"))
        slope, intercept = linear_trend(pts, "x", "y")
        return pts.select(
            "role",
            "player_id",
            "name",
            "x",
            "y",
            (intercept + slope * F.col("x")).alias("fitted"),
            slope.alias("slope"),
            intercept.alias("intercept"),
        )

    pitchers = role(pitcher_overall, "pitcher", "pitcher", "player_name", "pct_high_leverage", "overall_woba_against")
    batters = role(batter_overall, "batter", "batter", "formatted_name", "high_leverage_rate", "overall_woba")
    return pitchers.unionByName(batters)


REPORT_NAMES = (
    "velocity_matrix",
    "stuff_vs_command",
    "arsenal_profile",
    "contact_quality",
    "discipline_profiles",
    "platoon_matrix",
    "velocity_vs_contact",
    "league_pitch_mix",
    "power_vs_contact",
    "count_performance",
    "pressure_trends",
)


def all_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eleven reports with default parameters, from the six processed tables.

    A report that cannot be built raises; nothing is skipped.
    """
    p_type = tables["pitcher_profile_by_pitch_type"]
    p_all = tables["pitcher_overall_summary"]
    b_type = tables["batter_by_pitch_type_profiles"]
    b_all = tables["batter_overall_summary"]
    pattern = default_arsenal_pattern(p_type)
    return {
        "velocity_matrix": velocity_matrix(p_type),
        "stuff_vs_command": stuff_vs_command(p_all),
        "arsenal_profile": arsenal_profile(p_type, pattern if pattern is not None else "(?!)"),
        "contact_quality": contact_quality(b_type),
        "discipline_profiles": discipline_profiles(b_all),
        "platoon_matrix": platoon_matrix(b_all),
        "velocity_vs_contact": velocity_vs_contact(p_all, b_all),
        "league_pitch_mix": league_pitch_mix(p_type),
        "power_vs_contact": power_vs_contact(b_all),
        "count_performance": count_performance(b_all),
        "pressure_trends": pressure_trends(p_all, b_all),
    }
