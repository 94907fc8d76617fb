"""Season results that depend on teams: park effects and pitchers against whole line-ups.

Both start from sums per player and team or pitch type, so plate-appearance rows are
aggregated once and never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def park_factors(pa: DataFrame) -> DataFrame:
    """(game_year, home_team, park_factor): a team's mean wOBA at home over that on the road, both sides' batters included.

    The factor is 1 for a team without rows on either side, or with a mean of 0.
    """
    games = pa.filter(F.col("woba_value").isNotNull()).groupBy("game_year", "home_team", "away_team").agg(F.sum("woba_value").alias("woba"), F.count(F.lit(1)).alias("n"))
    home, away = (games.groupBy("game_year", F.col(t).alias("team")).agg((F.sum("woba") / F.sum("n")).alias(t)) for t in ("home_team", "away_team"))
    both = home.join(away, ["game_year", "team"], "left")
    usable = (F.col("home_team") != 0) & (F.col("away_team") != 0)
    return both.select("game_year", F.col("team").alias("home_team"), F.when(usable, F.col("home_team") / F.col("away_team")).otherwise(1.0).alias("park_factor"))


def park_adjusted_profiles(pa: DataFrame, factors: DataFrame) -> DataFrame:
    """Season wOBA of every pitcher and batter, plain and divided by the factor of the park of each plate appearance.

    A park's factor is the same all season, so rows are summed per player and park
    before the factors are joined.
    """
    roles = F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("player_id")) for r in ("pitcher", "batter")]))
    measured = pa.filter(F.col("woba_value").isNotNull()).select("game_year", "home_team", "woba_value", roles)
    by_park = measured.groupBy("game_year", "role", "player_id", "home_team").agg(F.count(F.lit(1)).alias("n"), F.sum("woba_value").alias("woba"))
    n = F.sum("n")
    return (
        by_park.join(factors, ["game_year", "home_team"])
        .groupBy("game_year", "role", "player_id")
        .agg(
            n.alias("pa"),
            (F.sum("woba") / n).alias("woba"),
            (F.sum(F.col("n") * F.col("park_factor")) / n).alias("park_factor"),
            (F.sum(F.col("woba") / F.col("park_factor")) / n).alias("park_adjusted_woba"),
        )
    )


def pitcher_team_outlook(pa: DataFrame) -> DataFrame:
    """The wOBA every team of a season would reach against every pitcher's mix of pitch types, also for pairs that never met.

    A pitcher is one row with the counts of the types thrown, a team one row with its
    mean wOBA per type. They meet once per pair, as the result has a row for each.
    Types that a team has no wOBA on are left out of the mean; ``covered_share`` is the
    share of the pitcher's plate appearances that the others make up.
    """
    typed = pa.filter(F.col("pitch_type").isNotNull())
    mixes = (
        typed.groupBy("game_year", "pitcher", "pitch_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("game_year", "pitcher")
        .agg(F.sort_array(F.collect_list(F.struct("pitch_type", "n"))).alias("mix"), F.sum("n").alias("thrown"))
    )
    batting = F.when(F.col("inning_topbot") == "Top", F.col("away_team")).when(F.col("inning_topbot") == "Bot", F.col("home_team"))
    teams = (
        typed.select("game_year", "pitch_type", "woba_value", batting.alias("batting_team"))
        .filter(F.col("batting_team").isNotNull())
        .groupBy("game_year", "batting_team", "pitch_type")
        .agg(F.avg("woba_value").alias("woba"))
        .groupBy("game_year", "batting_team")
        .agg(F.map_from_entries(F.collect_list(F.struct("pitch_type", "woba"))).alias("woba_on"))
    )
    met = mixes.join(teams, "game_year").withColumn("known", F.filter("mix", lambda m: F.try_element_at("woba_on", m["pitch_type"]).isNotNull()))
    zero = F.lit(0.0)
    total = F.aggregate("known", zero, lambda acc, m: acc + m["n"] * F.try_element_at("woba_on", m["pitch_type"]))
    covered = F.aggregate("known", zero, lambda acc, m: acc + m["n"])
    return met.select("game_year", "pitcher", "batting_team", F.try_divide(total, covered).alias("expected_woba"), (covered / F.col("thrown")).alias("covered_share"))
