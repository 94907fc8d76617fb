"""DuckDB SQL stating what queries return, over the input tables registered as views.

Each entry is an independent statement of a query's result, written from its
definition rather than from the Spark code, and is used by the tests to check
the Spark jobs on the same tables. Rounding is written as
``round_even(x * 10^d) / 10^d``, weights as doubles, and usage-weighted means
with integer arithmetic, so both engines round the same decimals.
"""

from __future__ import annotations

from moundlab.sources.schema import PITCH_SCHEMA

_DOUBLES = (
    "release_speed",
    "release_spin_rate",
    "pfx_x",
    "pfx_z",
    "plate_x",
    "plate_z",
    "sz_top",
    "sz_bot",
    "launch_speed",
    "launch_angle",
    "estimated_ba_using_speedangle",
    "estimated_woba_using_speedangle",
    "woba_value",
)

_NAN_FREE = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)

_PA_EVENTS = "('single','double','triple','home_run','walk','strikeout','force_out','fielders_choice_out','grounded_into_double_play')"

_IN_ZONE = "(abs(plate_x) <= 0.83e0 AND plate_z BETWEEN sz_bot AND sz_top)"
_RUNNERS = "(CAST(on_1b IS NOT NULL AS BIGINT) + CAST(on_2b IS NOT NULL AS BIGINT) + CAST(on_3b IS NOT NULL AS BIGINT))"

CURRENT_PITCHES_SQL = f"""
cur AS (
  SELECT * REPLACE ({_NAN_FREE})
  FROM pitches
  QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY pulled_at DESC, source_file DESC) = 1
),
flagged AS (
  SELECT *,
    {_IN_ZONE} AS in_zone,
    coalesce(description IN ('called_strike','swinging_strike','foul'), false) AS is_strike,
    coalesce(description = 'swinging_strike', false) AS is_whiff,
    coalesce(description IN ('hit_into_play','foul','foul_tip','hit_into_play_no_out'), false) AS is_contact,
    coalesce(description = 'called_strike', false) AS is_called_strike,
    (NOT {_IN_ZONE}) AND coalesce(description IN ('swinging_strike','foul','hit_into_play','hit_into_play_no_out'), false) AS is_chase,
    (launch_speed >= 98 AND launch_angle BETWEEN 26 AND 30) AS is_barrel,
    CAST(balls AS VARCHAR) || '-' || CAST(strikes AS VARCHAR) AS count_state,
    strikes > balls AS is_ahead_count,
    balls > strikes AS is_behind_count,
    balls = strikes AS is_even_count,
    {_RUNNERS} AS runners_on,
    (on_2b IS NOT NULL OR on_3b IS NOT NULL) AS risp,
    (inning >= 7 AND {_RUNNERS} > 0 AND abs(post_home_score - post_away_score) <= 3) AS high_leverage
  FROM cur
),
pa AS (
  SELECT *,
    events IS DISTINCT FROM 'walk' AS is_competitive_ab,
    (launch_speed >= 95 AND launch_angle BETWEEN 15 AND 35) AS is_power_contact,
    launch_speed >= 95 AS is_hard_contact,
    (launch_speed > 0 AND launch_speed <= 80) AS is_soft_contact,
    launch_angle BETWEEN -90 AND 10 AS is_ground_ball,
    launch_angle BETWEEN 10 AND 25 AS is_line_drive,
    launch_angle > 25 AS is_fly_ball,
    launch_angle > 50 AS is_popup,
    coalesce(description IN ('swinging_strike','foul_tip','foul','hit_into_play'), false) AS swung_at,
    coalesce(description = 'swinging_strike', false) AS swung_and_missed,
    coalesce(description IN ('foul_tip','foul','hit_into_play'), false) AS made_contact
  FROM flagged
  WHERE events IN {_PA_EVENTS} AND pitcher IS NOT NULL AND batter IS NOT NULL
)"""


def _r(expr: str, d: int) -> str:
    return f"(round_even(({expr}) * {10**d}.0e0, 0) / {10**d}.0e0 + 0.0e0)"


def _m(c: str, d: int = 3) -> str:
    return _r(f"CAST(avg(CAST(CAST({c} AS DOUBLE) AS DECIMAL(20, 8))) AS DOUBLE)", d)


def _sd(c: str) -> str:
    return _r(f"stddev_samp(CAST({c} AS DOUBLE))", 3)


def _when_mean(cond: str, c: str) -> str:
    return _r(f"CAST(avg(CAST(CASE WHEN {cond} THEN CAST({c} AS DOUBLE) END AS DECIMAL(20, 8))) AS DOUBLE)", 3)


def _with(*ctes: str) -> str:
    return "WITH " + CURRENT_PITCHES_SQL.strip() + "".join(f",\n{c}" for c in ctes)


def _wmean(x: str, w: str = "pitch_type_percentage") -> str:
    """Exact weighted mean of 3-decimal values with 2-decimal weights, halves to even."""
    xi = f"CAST(round_even({x} * 1000.0e0, 0) AS BIGINT)"
    wi = f"CAST(round_even({w} * 100.0e0, 0) AS BIGINT)"
    num = f"sum({xi} * {wi})"
    den = f"sum({wi})"
    q = f"({num} // {den})"
    rem = f"({num} % {den})"
    bump = f"CASE WHEN 2 * {rem} > {den} THEN 1 WHEN 2 * {rem} = {den} AND {q} % 2 = 1 THEN 1 ELSE 0 END"
    ok = f"count({x}) = count(*) AND count({w}) = count(*) AND {den} <> 0"
    return f"CASE WHEN {ok} THEN CAST({q} + {bump} AS DOUBLE) / 1000.0e0 END"


_PT_MEAN_STD = ("release_speed", "release_spin_rate", "plate_x", "plate_z")
_PT_MEAN = (
    "pfx_x",
    "pfx_z",
    "in_zone",
    "is_whiff",
    "is_called_strike",
    "is_chase",
    "launch_speed",
    "launch_angle",
    "estimated_woba_using_speedangle",
    "woba_value",
    "is_barrel",
    "is_ahead_count",
    "is_behind_count",
    "risp",
    "high_leverage",
)

_PT_AGG = ",\n    ".join(
    ["count(*) AS total_pitches"]
    + [f"{_m(c)} AS {c}_mean, {_sd(c)} AS {c}_std" for c in _PT_MEAN_STD]
    + [f"{_m(c)} AS {c}_mean" for c in _PT_MEAN]
)

PITCHER_BY_TYPE_CTE = f"""pt_agg AS (
  SELECT pitcher, player_name, pitch_type, pitch_name,
    {_PT_AGG}
  FROM pa WHERE player_name IS NOT NULL AND pitch_type IS NOT NULL AND pitch_name IS NOT NULL
  GROUP BY pitcher, player_name, pitch_type, pitch_name
),
pt AS (
  SELECT *,
    {_r("total_pitches / sum(total_pitches) OVER (PARTITION BY pitcher) * 100.0e0", 2)} AS pitch_type_percentage,
    {_r("is_called_strike_mean + is_whiff_mean", 3)} AS csw_rate,
    {_r("in_zone_mean * 0.6e0 + is_called_strike_mean * 0.4e0", 3)} AS command_score,
    {_r("is_whiff_mean * 0.7e0 + release_speed_mean / 100 * 0.3e0", 3)} AS stuff_score
  FROM pt_agg
)"""

PITCHER_BY_PITCH_TYPE_SQL = _with(PITCHER_BY_TYPE_CTE) + "\nSELECT * FROM pt"

_PITCHER_TOTALS = (
    ("overall_whiff_rate", "is_whiff"),
    ("overall_strike_rate", "is_strike"),
    ("overall_zone_rate", "in_zone"),
    ("overall_woba_against", "woba_value"),
    ("avg_launch_speed_against", "launch_speed"),
    ("overall_xwoba_against", "estimated_woba_using_speedangle"),
    ("barrel_rate_against", "is_barrel"),
    ("avg_velocity", "release_speed"),
    ("pct_ahead_in_count", "is_ahead_count"),
    ("pct_behind_in_count", "is_behind_count"),
    ("pct_risp", "risp"),
    ("pct_high_leverage", "high_leverage"),
)

PITCHER_TOTALS_CTE = f"""ptot AS (
  SELECT pitcher, player_name, count(pitch_type) AS total_pitches, count(DISTINCT pitch_name) AS repertoire_size,
    {", ".join(f"{_m(src)} AS {name}" for name, src in _PITCHER_TOTALS)},
    {_r("avg(CAST(stand IS NOT DISTINCT FROM 'L' AS DOUBLE))", 3)} AS pct_vs_lefties
  FROM pa WHERE player_name IS NOT NULL
  GROUP BY pitcher, player_name
)"""

PITCHER_TOTALS_SQL = _with(PITCHER_TOTALS_CTE) + "\nSELECT * FROM ptot"

PITCHER_WEIGHTED_CTE = f"""pws AS (
  SELECT pitcher,
    {_wmean("csw_rate")} AS usage_weighted_csw,
    {_wmean("stuff_score")} AS usage_weighted_stuff,
    {_wmean("command_score")} AS usage_weighted_command
  FROM pt GROUP BY pitcher
)"""

PITCHER_WEIGHTED_SCORES_SQL = _with(PITCHER_BY_TYPE_CTE, PITCHER_WEIGHTED_CTE) + "\nSELECT * FROM pws"

PITCHER_OVERALL_CTE = """po AS (
  SELECT ptot.*, pws.usage_weighted_csw, pws.usage_weighted_stuff, pws.usage_weighted_command
  FROM ptot LEFT JOIN pws USING (pitcher)
)"""

PITCHER_OVERALL_SUMMARY_SQL = _with(PITCHER_BY_TYPE_CTE, PITCHER_TOTALS_CTE, PITCHER_WEIGHTED_CTE, PITCHER_OVERALL_CTE) + "\nSELECT * FROM po"

SEASON_PITCHER_PROFILES_SQL = _with(
    f"""sp AS (
  SELECT game_year, pitcher, player_name, pitch_type, pitch_name, count(*) AS total_pitches,
    {_m("release_speed")} AS release_speed_mean, {_m("is_whiff")} AS is_whiff_mean, {_m("in_zone")} AS in_zone_mean,
    {_m("is_called_strike")} AS called_mean
  FROM pa WHERE player_name IS NOT NULL AND pitch_type IS NOT NULL AND pitch_name IS NOT NULL
  GROUP BY ALL
)"""
) + f"""
SELECT game_year, pitcher, player_name, pitch_type, pitch_name, total_pitches, release_speed_mean, is_whiff_mean, in_zone_mean,
  {_r("total_pitches / sum(total_pitches) OVER (PARTITION BY game_year, pitcher) * 100.0e0", 2)} AS pitch_type_percentage,
  {_r("called_mean + is_whiff_mean", 3)} AS csw_rate
FROM sp"""


def _split_sql(keys: str, volume: str, woba: str, zone: str, where: str = "TRUE") -> str:
    return _with() + f"""
SELECT {keys}, count(pitch_type) AS {volume}, {_m("woba_value")} AS {woba}, {_m("launch_speed")} AS avg_exit_velocity,
  {_m("swung_at")} AS swing_rate, {_m("is_whiff")} AS whiff_rate, {_m("is_chase")} AS chase_rate, {_m("in_zone")} AS {zone}
FROM pa WHERE {where} GROUP BY {keys}"""


PITCHER_COUNT_SPLITS_SQL = _split_sql("pitcher, balls, strikes", "pitches", "woba_against", "zone_rate")
PITCHER_SIDE_SPLITS_SQL = _split_sql("pitcher, stand", "pitches", "woba_against", "zone_rate", "stand IS NOT NULL")
BATTER_BY_COUNT_SQL = _split_sql("batter, balls, strikes", "pitches_seen", "woba", "zone_rate_seen")

_CAP = "upper(substr({0}, 1, 1)) || lower(substr({0}, 2))"
NAMES_CTE = f"""names AS (
  SELECT key_mlbam AS batter, {_CAP.format("name_last")} || ', ' || {_CAP.format("name_first")} AS formatted_name FROM players
)"""

BATTER_NAME_LOOKUP_SQL = _with(NAMES_CTE) + "\nSELECT b.batter, n.formatted_name FROM (SELECT DISTINCT batter FROM pa) b LEFT JOIN names n USING (batter)"

_BT_MEANS = (
    "swung_at",
    "swung_and_missed",
    "made_contact",
    "is_whiff",
    "is_contact",
    "is_chase",
    "is_barrel",
    "is_hard_contact",
    "is_power_contact",
    "is_soft_contact",
    "is_ground_ball",
    "is_line_drive",
    "is_fly_ball",
    "is_popup",
    "estimated_ba_using_speedangle",
    "estimated_woba_using_speedangle",
    "woba_value",
    "is_ahead_count",
    "is_behind_count",
    "risp",
    "high_leverage",
    "release_speed",
)

BATTER_BY_TYPE_CTE = f"""bt_agg AS (
  SELECT batter, pitch_type, pitch_name, count(*) AS pitches_seen,
    {_when_mean("in_zone", "swung_at")} AS zone_swing_rate,
    {_m("launch_speed")} AS launch_speed_mean, {_sd("launch_speed")} AS launch_speed_std,
    {_m("launch_angle")} AS launch_angle_mean, {_sd("launch_angle")} AS launch_angle_std,
    {", ".join(f"{_m(c)} AS {c}_mean" for c in _BT_MEANS)}
  FROM pa WHERE pitch_type IS NOT NULL AND pitch_name IS NOT NULL
  GROUP BY batter, pitch_type, pitch_name
),
bt AS (
  SELECT a.batter, a.pitch_type, a.pitch_name, a.pitches_seen, a.zone_swing_rate, n.formatted_name,
    {_r("a.pitches_seen / sum(a.pitches_seen) OVER (PARTITION BY a.batter) * 100.0e0", 2)} AS pitch_type_seen_pct,
    a.launch_speed_mean, a.launch_speed_std, a.launch_angle_mean, a.launch_angle_std,
    {", ".join(f"a.{c}_mean" for c in _BT_MEANS)},
    {_r("1.0e0 - a.is_whiff_mean", 3)} AS contact_rate,
    a.swung_at_mean AS swing_rate, a.is_whiff_mean AS whiff_rate, a.is_chase_mean AS chase_rate,
    a.is_barrel_mean AS barrel_rate, a.is_hard_contact_mean AS hard_contact_rate,
    {_r("a.launch_speed_mean", 1)} AS avg_exit_velocity, {_r("a.launch_angle_mean", 1)} AS avg_launch_angle
  FROM bt_agg a LEFT JOIN names n USING (batter)
)"""

BATTER_BY_PITCH_TYPE_SQL = _with(NAMES_CTE, BATTER_BY_TYPE_CTE) + "\nSELECT * FROM bt"

_HAND_MEASURES = (
    "woba_value",
    "estimated_woba_using_speedangle",
    "launch_speed",
    "launch_angle",
    "is_barrel",
    "is_hard_contact",
    "is_power_contact",
    "swung_at",
    "is_whiff",
    "is_chase",
    "is_ground_ball",
    "is_line_drive",
    "is_fly_ball",
)


def _hand_cols() -> str:
    cols = []
    for h in ("L", "R"):
        cond = f"p_throws = '{h}'"
        cols.append(f"CASE WHEN count(CASE WHEN {cond} THEN 1 END) > 0 THEN count(CASE WHEN {cond} THEN pitch_type END) END AS pitches_faced_{h}")
        cols += [f"{_when_mean(cond, m)} AS {m}_{h}" for m in _HAND_MEASURES]
    return ",\n    ".join(cols)


HAND_CTE = f"""hand AS (
  SELECT batter,
    {_hand_cols()}
  FROM pa WHERE p_throws IN ('L', 'R') GROUP BY batter
)"""

BATTER_VS_HANDEDNESS_SQL = _with(HAND_CTE) + "\nSELECT * FROM hand"

_COUNTS = [(b, s) for b in range(4) for s in range(3)]


def _count_cols() -> str:
    cols = []
    for name, src in (("woba", "woba_value"), ("swing_rate", "swung_at"), ("whiff_rate", "is_whiff")):
        for b, s in _COUNTS:
            cols.append(f"{_when_mean(f'balls = {b} AND strikes = {s}', src)} AS {name}_{b}_{s}")
    return ",\n    ".join(cols)


COUNT_CTE = f"""cnt AS (
  SELECT batter,
    {_count_cols()}
  FROM pa WHERE balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2 GROUP BY batter
)"""

BATTER_COUNT_FEATURES_SQL = _with(COUNT_CTE) + "\nSELECT * FROM cnt"

_BATTER_TOTALS = (
    ("overall_woba", "woba_value"),
    ("overall_xwoba", "estimated_woba_using_speedangle"),
    ("overall_xba", "estimated_ba_using_speedangle"),
    ("avg_exit_velocity", "launch_speed"),
    ("avg_launch_angle", "launch_angle"),
    ("barrel_rate", "is_barrel"),
    ("hard_contact_rate", "is_hard_contact"),
    ("power_contact_rate", "is_power_contact"),
    ("soft_contact_rate", "is_soft_contact"),
    ("swing_rate", "swung_at"),
    ("overall_whiff_rate", "is_whiff"),
    ("chase_rate", "is_chase"),
    ("ground_ball_rate", "is_ground_ball"),
    ("line_drive_rate", "is_line_drive"),
    ("fly_ball_rate", "is_fly_ball"),
    ("popup_rate", "is_popup"),
    ("risp_rate", "risp"),
    ("high_leverage_rate", "high_leverage"),
    ("ahead_count_rate", "is_ahead_count"),
    ("behind_count_rate", "is_behind_count"),
    ("avg_velocity_seen", "release_speed"),
)

TOTALS_CTE = f"""tot AS (
  SELECT batter, count(pitch_type) AS total_pitches_seen,
    {_sd("launch_speed")} AS exit_velocity_std, {_sd("launch_angle")} AS launch_angle_std,
    {_when_mean("in_zone", "swung_at")} AS zone_swing_rate,
    {_r("avg(CAST(p_throws IS NOT DISTINCT FROM 'L' AS DOUBLE))", 3)} AS pct_vs_lefties,
    arg_min(stand, (game_pk, at_bat_number, pitch_number)) FILTER (WHERE stand IS NOT NULL) AS batter_side,
    {", ".join(f"{_m(src)} AS {name}" for name, src in _BATTER_TOTALS)}
  FROM pa GROUP BY batter
)"""

BATTER_TOTALS_SQL = _with(TOTALS_CTE) + "\nSELECT * FROM tot"

BATTER_WEIGHTED_CTE = f"""bw AS (
  SELECT batter,
    {_wmean("whiff_rate", "pitch_type_seen_pct")} AS weighted_whiff_rate,
    {_wmean("contact_rate", "pitch_type_seen_pct")} AS weighted_contact_rate,
    {_wmean("avg_exit_velocity", "pitch_type_seen_pct")} AS weighted_avg_exit_velocity,
    {_wmean("barrel_rate", "pitch_type_seen_pct")} AS weighted_barrel_rate
  FROM bt GROUP BY batter
)"""

BATTER_WEIGHTED_RATES_SQL = _with(NAMES_CTE, BATTER_BY_TYPE_CTE, BATTER_WEIGHTED_CTE) + "\nSELECT * FROM bw"

BATTER_OVERALL_CTE = f"""bo_raw AS (
  SELECT tot.*, names.formatted_name, cnt.* EXCLUDE (batter), hand.* EXCLUDE (batter), bw.* EXCLUDE (batter)
  FROM tot LEFT JOIN names USING (batter) LEFT JOIN cnt USING (batter) LEFT JOIN hand USING (batter) LEFT JOIN bw USING (batter)
),
bo AS (
  SELECT *,
    {_r("hard_contact_rate * 0.4e0 + barrel_rate * 0.4e0 + avg_exit_velocity / 100 * 0.2e0", 3)} AS contact_quality_score,
    {_r("(1.0e0 - chase_rate) * 0.6e0 + zone_swing_rate * 0.4e0", 3)} AS discipline_score,
    {_r("power_contact_rate * 0.5e0 + fly_ball_rate * 0.3e0 + (avg_launch_angle / 30) * 0.2e0", 3)} AS power_score
  FROM bo_raw
)"""

_BO_CTES = (NAMES_CTE, BATTER_BY_TYPE_CTE, BATTER_WEIGHTED_CTE, TOTALS_CTE, COUNT_CTE, HAND_CTE, BATTER_OVERALL_CTE)

BATTER_PREVIEW_SQL = _with(*_BO_CTES) + """
SELECT batter, formatted_name, overall_woba, avg_exit_velocity, barrel_rate, chase_rate, contact_quality_score, discipline_score, power_score
FROM bo ORDER BY batter LIMIT 10"""

PLATOON_ADVANTAGE_SQL = _with(*_BO_CTES) + """
SELECT batter, formatted_name, batter_side, woba_value_L AS vs_lhp, woba_value_R AS vs_rhp, woba_value_L - woba_value_R AS platoon_advantage FROM bo"""

PLATOON_MATRIX_SQL = _with(*_BO_CTES) + """
SELECT batter_side, 'L' AS pitcher_hand, avg(woba_value_L) AS woba, count(woba_value_L) AS batters FROM bo WHERE batter_side IS NOT NULL GROUP BY batter_side
UNION ALL
SELECT batter_side, 'R', avg(woba_value_R), count(woba_value_R) FROM bo WHERE batter_side IS NOT NULL GROUP BY batter_side"""

COUNT_WOBA_LONG_SQL = _with(*_BO_CTES) + """
SELECT batter, formatted_name, '0-0' AS count, woba_0_0 AS woba FROM bo
UNION ALL SELECT batter, formatted_name, '2-0', woba_2_0 FROM bo
UNION ALL SELECT batter, formatted_name, '0-2', woba_0_2 FROM bo
UNION ALL SELECT batter, formatted_name, '3-1', woba_3_1 FROM bo"""

DISCIPLINE_PROFILES_SQL = _with(*_BO_CTES, "kept AS (SELECT * FROM bo WHERE total_pitches_seen >= 200)") + """
SELECT batter, formatted_name, batter_side, chase_rate, zone_swing_rate, overall_woba, overall_whiff_rate, discipline_score,
  (SELECT median(chase_rate) FROM kept) AS chase_median, (SELECT median(zone_swing_rate) FROM kept) AS zone_swing_median
FROM kept"""

POWER_VS_CONTACT_SQL = _with(
    *_BO_CTES,
    """kept AS (SELECT * FROM bo WHERE total_pitches_seen >= 200),
med AS (SELECT *, (SELECT median(contact_quality_score) FROM kept) AS contact_median, (SELECT median(power_score) FROM kept) AS power_median FROM kept)""",
) + """
SELECT batter, formatted_name, batter_side, contact_quality_score, power_score, overall_woba, avg_exit_velocity, barrel_rate, contact_median, power_median,
  CASE WHEN contact_quality_score IS NULL OR power_score IS NULL THEN NULL
       WHEN contact_quality_score >= contact_median AND power_score >= power_median THEN 'Power + Contact'
       WHEN power_score >= power_median THEN 'Power No Contact'
       WHEN contact_quality_score >= contact_median THEN 'Contact No Power'
       ELSE 'Below Average Both' END AS quadrant
FROM med"""

CONTACT_QUALITY_SQL = _with(NAMES_CTE, BATTER_BY_TYPE_CTE) + """
SELECT batter, pitch_type, pitch_name, formatted_name, pitches_seen, avg_exit_velocity, barrel_rate, whiff_rate, chase_rate FROM bt WHERE pitches_seen >= 50"""

STUFF_VS_COMMAND_SQL = _with(PITCHER_BY_TYPE_CTE, PITCHER_TOTALS_CTE, PITCHER_WEIGHTED_CTE, PITCHER_OVERALL_CTE) + """,
m AS (SELECT median(usage_weighted_command) AS cm, median(usage_weighted_stuff) AS sm FROM po)
SELECT pitcher, player_name, usage_weighted_command AS command, usage_weighted_stuff AS stuff, total_pitches, overall_whiff_rate, overall_woba_against, repertoire_size,
  m.cm AS command_median, m.sm AS stuff_median,
  CASE WHEN usage_weighted_command IS NULL OR usage_weighted_stuff IS NULL THEN NULL
       WHEN usage_weighted_command >= m.cm AND usage_weighted_stuff >= m.sm THEN 'Elite Stuff+Command'
       WHEN usage_weighted_stuff >= m.sm THEN 'Stuff No Command'
       WHEN usage_weighted_command >= m.cm THEN 'Command No Stuff'
       ELSE 'Neither' END AS quadrant
FROM po, m"""

LEAGUE_PITCH_MIX_SQL = _with(PITCHER_BY_TYPE_CTE) + """
SELECT pitch_name, avg(pitch_type_percentage) AS avg_usage_pct, avg(csw_rate) AS avg_csw_rate, count(*) AS num_pitchers, CAST(sum(total_pitches) AS BIGINT) AS total_pitches
FROM pt GROUP BY pitch_name"""

TOP_PITCHERS_SQL = _with(PITCHER_BY_TYPE_CTE) + """
SELECT player_name, total_pitches, row_number() OVER (ORDER BY total_pitches DESC, player_name) AS rank
FROM (SELECT player_name, CAST(sum(total_pitches) AS BIGINT) AS total_pitches FROM pt GROUP BY player_name)
ORDER BY total_pitches DESC, player_name LIMIT 20"""

VELOCITY_MATRIX_SQL = _with(
    PITCHER_BY_TYPE_CTE,
    """top AS (SELECT player_name FROM (SELECT player_name, sum(total_pitches) AS t FROM pt GROUP BY player_name) ORDER BY t DESC, player_name LIMIT 20),
rows_ AS (SELECT * FROM pt WHERE player_name IN (SELECT player_name FROM top)),
grid AS (SELECT t.player_name, p.pitch_name FROM top t, (SELECT DISTINCT pitch_name FROM rows_) p)""",
) + """
SELECT g.player_name, g.pitch_name, coalesce((SELECT avg(r.release_speed_mean) FROM rows_ r WHERE r.player_name = g.player_name AND r.pitch_name = g.pitch_name), 0.0e0) AS avg_velocity
FROM grid g"""

ARSENAL_PROFILE_SQL = _with(
    PITCHER_BY_TYPE_CTE,
    """first_ AS (SELECT player_name FROM pt ORDER BY pitcher, player_name LIMIT 1),
m AS (SELECT pt.* FROM pt, first_ WHERE contains(lower(pt.player_name), lower(first_.player_name))),
b AS (SELECT min(csw_rate) a1, max(csw_rate) b1, min(stuff_score) a2, max(stuff_score) b2, min(command_score) a3, max(command_score) b3,
             min(pitch_type_percentage) a4, max(pitch_type_percentage) b4 FROM m)""",
) + """
SELECT pitcher, player_name, pitch_type, pitch_name, csw_rate, stuff_score, command_score, pitch_type_percentage,
  CASE WHEN b1 <> a1 THEN (csw_rate - a1) / (b1 - a1) * 100.0e0 END AS csw_rate_norm,
  CASE WHEN b2 <> a2 THEN (stuff_score - a2) / (b2 - a2) * 100.0e0 END AS stuff_score_norm,
  CASE WHEN b3 <> a3 THEN (command_score - a3) / (b3 - a3) * 100.0e0 END AS command_score_norm,
  CASE WHEN b4 <> a4 THEN (pitch_type_percentage - a4) / (b4 - a4) * 100.0e0 END AS pitch_type_percentage_norm
FROM m, b"""

PA_ENDINGS_SQL = _with() + "\nSELECT game_pk, at_bat_number, pitch_number, pitcher, batter, events, description FROM pa"

PITCH_RESULT_FLAGS_SQL = _with() + "\nSELECT game_pk, at_bat_number, pitch_number, in_zone, is_strike, is_whiff, is_contact, is_called_strike, is_chase, is_barrel FROM flagged"

COUNT_BASE_STATE_SQL = _with() + "\nSELECT game_pk, at_bat_number, pitch_number, count_state, is_ahead_count, is_behind_count, is_even_count, runners_on, risp, high_leverage FROM flagged"

PREVIOUS_PITCH_SQL = _with() + """
SELECT game_pk, at_bat_number, pitch_number,
  lag(pitch_type) OVER w AS prev_pitch_type,
  lag(description) OVER w AS prev_pitch_result,
  CASE WHEN lag(pitch_number) OVER w IS NULL THEN NULL ELSE coalesce(lag(description) OVER w IN ('called_strike','swinging_strike','foul'), false) END AS prev_strike
FROM cur WINDOW w AS (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number)"""

BATTER_SWING_CONTACT_FLAGS_SQL = _with() + """
SELECT game_pk, at_bat_number, pitch_number, is_competitive_ab, is_power_contact, is_hard_contact, is_soft_contact, is_ground_ball, is_line_drive,
  is_fly_ball, is_popup, swung_at, swung_and_missed, made_contact FROM pa"""

DISTINCT_PLAYERS_SQL = _with() + """
SELECT 'pitcher' AS role, pitcher AS player_id, count(*) AS pa FROM pa GROUP BY pitcher
UNION ALL SELECT 'batter', batter, count(*) FROM pa GROUP BY batter"""

FIND_PLAYER_SQL = """
SELECT key_mlbam, name_last, name_first FROM players
WHERE coalesce(regexp_matches(name_last, '(?i)^d[eé] la '), false) OR coalesce(regexp_matches(name_first, '(?i)^d[eé] la '), false)"""

UNKNOWN_PLAYER_IDS_SQL = """
WITH uses AS (
  SELECT pitcher AS player_id, 'pitcher' AS role FROM pitches WHERE pitcher IS NOT NULL
  UNION ALL SELECT batter, 'batter' FROM pitches WHERE batter IS NOT NULL
  UNION ALL SELECT unnest(list_distinct(list_filter([on_1b, on_2b, on_3b], lambda x: x IS NOT NULL))), 'runner' FROM pitches
)
SELECT player_id, role, count(*) AS rows FROM uses
WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT key_mlbam FROM players)
GROUP BY player_id, role"""

SCAN_RAW_PULLS_SQL = """
SELECT source_file, max(pulled_at) AS pulled_at, count(*) AS rows,
  count(DISTINCT (game_pk, at_bat_number, pitch_number)) AS distinct_pitches, min(game_date) AS first_game_date, max(game_date) AS last_game_date
FROM pitches GROUP BY source_file"""

DEDUPE_PITCH_ROWS_SQL = """
SELECT game_pk, at_bat_number, pitch_number, source_file, pulled_at, count(*) AS copies FROM pitches GROUP BY ALL"""

UPSERT_PITCH_REVISIONS_SQL = _with() + """
SELECT c.game_pk, c.at_bat_number, c.pitch_number, c.source_file, c.pulled_at, c.description, c.pitch_type, c.release_speed, c.launch_speed, v.versions
FROM cur c JOIN (SELECT game_pk, at_bat_number, pitch_number, count(DISTINCT source_file) AS versions FROM pitches GROUP BY ALL) v
USING (game_pk, at_bat_number, pitch_number)"""

UPSERT_GAME_STATUS_SQL = """
SELECT g.game_pk, g.game_date, g.game_type, g.home_team, g.away_team, g.status, g.updated_at, v.versions
FROM (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY updated_at DESC) = 1) g
JOIN (SELECT game_pk, count(DISTINCT updated_at) AS versions FROM games GROUP BY game_pk) v USING (game_pk)"""

ORPHAN_PITCH_GAMES_SQL = """
SELECT game_pk, 'pitches_only' AS side, count(*) AS rows FROM pitches WHERE game_pk NOT IN (SELECT game_pk FROM games) GROUP BY game_pk
UNION ALL
SELECT game_pk, 'games_only', count(*) FROM games WHERE game_pk NOT IN (SELECT game_pk FROM pitches) GROUP BY game_pk"""

_CONTENT = ", ".join(
    f.name for f in PITCH_SCHEMA.fields if f.name not in ("game_pk", "at_bat_number", "pitch_number", "source_file", "pulled_at")
)

DUPLICATE_PITCH_KEYS_SQL = f"""
SELECT game_pk, at_bat_number, pitch_number, count(*) AS rows, count(DISTINCT source_file) AS versions,
  count(DISTINCT ROW({_CONTENT})) > 1 AS differing
FROM pitches GROUP BY game_pk, at_bat_number, pitch_number HAVING count(*) > 1"""

VALIDATE_PITCHES_SQL = """
SELECT game_pk, at_bat_number, pitch_number, source_file, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN game_pk IS NULL OR at_bat_number IS NULL OR pitch_number IS NULL OR at_bat_number < 1 OR pitch_number < 1 THEN 'bad_key' END,
    CASE WHEN NOT coalesce(balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2, false) THEN 'bad_count' END,
    CASE WHEN (p_throws IS NOT NULL AND p_throws NOT IN ('L', 'R')) OR (stand IS NOT NULL AND stand NOT IN ('L', 'R')) THEN 'bad_hand' END,
    CASE WHEN description IS NULL THEN 'no_description' END], lambda x: x IS NOT NULL) AS reasons
  FROM pitches) WHERE len(reasons) > 0"""

VELOCITY_DISTRIBUTION_SQL = _with(
    """v AS (SELECT pitch_type, release_speed AS x FROM cur WHERE pitch_type IS NOT NULL),
q AS (SELECT pitch_type, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY pitch_type)"""
) + """
SELECT q.pitch_type, q.n, q.q1, q.median, q.q3,
  min(CASE WHEN x BETWEEN q1 - 1.5e0 * (q3 - q1) AND q3 + 1.5e0 * (q3 - q1) THEN x END) AS whisker_low,
  max(CASE WHEN x BETWEEN q1 - 1.5e0 * (q3 - q1) AND q3 + 1.5e0 * (q3 - q1) THEN x END) AS whisker_high,
  CASE WHEN q.n > 0 THEN count(CASE WHEN x < q1 - 1.5e0 * (q3 - q1) OR x > q3 + 1.5e0 * (q3 - q1) THEN 1 END) END AS outliers
FROM q JOIN v USING (pitch_type) GROUP BY q.pitch_type, q.n, q.q1, q.median, q.q3"""

_LAST_PA = """last_ AS (
  SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number DESC) = 1
)"""

TRAINING_TABLE_SQL = _with(
    _LAST_PA,
    """cut AS (SELECT make_date(CAST(max(game_year) AS INTEGER), 1, 1) AS c FROM cur),
hist AS (SELECT pa.* FROM pa, cut WHERE game_date < cut.c),
pp AS (SELECT pitcher, avg(release_speed) AS pitcher_avg_velocity, avg(CAST(is_whiff AS DOUBLE)) AS pitcher_whiff_rate, avg(woba_value) AS pitcher_woba_against FROM hist GROUP BY pitcher),
bp AS (SELECT batter, avg(woba_value) AS batter_woba, avg(CAST(is_whiff AS DOUBLE)) AS batter_whiff_rate, avg(CAST(is_chase AS DOUBLE)) AS batter_chase_rate FROM hist GROUP BY batter)""",
) + f"""
SELECT l.game_pk, l.at_bat_number, l.game_date, l.game_year, l.pitcher, l.batter, l.events,
  coalesce(l.events IN ('single','double','triple','home_run'), false) AS is_hit,
  coalesce(l.events IN ('strikeout','strikeout_double_play'), false) AS is_strikeout,
  coalesce(l.events IN ('walk','intent_walk'), false) AS is_walk,
  l.balls, l.strikes, l.outs_when_up, l.inning, {_RUNNERS} AS runners_on, l.p_throws = l.stand AS same_hand,
  pp.pitcher_avg_velocity, pp.pitcher_whiff_rate, pp.pitcher_woba_against, bp.batter_woba, bp.batter_whiff_rate, bp.batter_chase_rate
FROM last_ l LEFT JOIN pp USING (pitcher) LEFT JOIN bp USING (batter)
WHERE l.events IS NOT NULL"""

SEASON_HOLDOUT_SPLIT_SQL = _with(_LAST_PA) + """
SELECT game_pk, at_bat_number, game_year, CASE WHEN game_year < (SELECT max(game_year) FROM last_ WHERE events IS NOT NULL) THEN 'train' ELSE 'test' END AS split
FROM last_ WHERE events IS NOT NULL"""

LATEST_MONTH_HOLDOUT_SQL = _with(_LAST_PA) + """
SELECT game_pk, at_bat_number, game_date,
  CASE WHEN date_trunc('month', game_date) = (SELECT date_trunc('month', max(game_date)) FROM last_ WHERE events IS NOT NULL) THEN 'test' ELSE 'train' END AS split
FROM last_ WHERE events IS NOT NULL"""

WITHIN_SEASON_FOLDS_SQL = _with(_LAST_PA) + """
SELECT game_pk, at_bat_number, game_year,
  CAST((dense_rank() OVER (PARTITION BY game_year ORDER BY md5(CAST(game_pk AS VARCHAR)), game_pk) - 1) % 5 AS INTEGER) AS fold
FROM last_ WHERE events IS NOT NULL"""

REGRESSION_METRICS_SQL = _with() + """
SELECT game_year, count(*) AS rows, sqrt(avg(pow(p - a, 2))) AS rmse, avg(abs(p - a)) AS mae, avg(p - a) AS bias,
  CASE WHEN var_pop(a) * count(*) > 0 THEN 1.0e0 - sum(pow(p - a, 2)) / (var_pop(a) * count(*)) END AS r2
FROM (SELECT game_year, estimated_woba_using_speedangle AS p, woba_value AS a FROM pa WHERE estimated_woba_using_speedangle IS NOT NULL AND woba_value IS NOT NULL)
GROUP BY game_year"""

CALIBRATION_TABLE_SQL = _with() + """
SELECT CAST(least(greatest(floor(s * 10), 0), 9) AS INTEGER) AS bin, count(*) AS rows, avg(s) AS mean_predicted, avg(CAST(y AS DOUBLE)) AS observed_rate
FROM (SELECT estimated_ba_using_speedangle AS s, events IN ('single','double','triple','home_run') AS y FROM pa WHERE estimated_ba_using_speedangle IS NOT NULL)
GROUP BY 1"""

CLASSIFICATION_METRICS_SQL = _with(
    """r AS (SELECT game_year, estimated_ba_using_speedangle AS s, CAST(events IN ('single','double','triple','home_run') AS INTEGER) AS y
          FROM pa WHERE estimated_ba_using_speedangle IS NOT NULL),
rk AS (SELECT game_year, y, rank() OVER (PARTITION BY game_year ORDER BY s) + (count(*) OVER (PARTITION BY game_year, s) - 1) / 2.0e0 AS rnk FROM r),
auc AS (SELECT game_year, sum(y) AS p, count(*) - sum(y) AS n, sum(CASE WHEN y = 1 THEN rnk END) AS rs FROM rk GROUP BY game_year)"""
) + """
SELECT game_year, count(*) AS rows, CAST(sum(y) AS BIGINT) AS positives,
  avg(CAST((s >= 0.5) = (y = 1) AS DOUBLE)) AS accuracy,
  CASE WHEN sum(CAST(s >= 0.5 AS INTEGER)) > 0 THEN sum(CAST(s >= 0.5 AND y = 1 AS INTEGER)) / sum(CAST(s >= 0.5 AS INTEGER)) END AS precision,
  CASE WHEN sum(y) > 0 THEN sum(CAST(s >= 0.5 AND y = 1 AS INTEGER)) / sum(y) END AS recall,
  (SELECT CASE WHEN a.p > 0 AND a.n > 0 THEN (a.rs - a.p * (a.p + 1) / 2.0e0) / (a.p * a.n) END FROM auc a WHERE a.game_year = r.game_year) AS roc_auc,
  avg(pow(s - y, 2)) AS brier
FROM r GROUP BY game_year"""


BATTER_OVERALL_SUMMARY_SQL = _with(*_BO_CTES) + "\nSELECT * FROM bo"

_PREV = """prev AS (
  SELECT *,
    lag(pitch_type) OVER w AS prev_pitch_type,
    lag(description) OVER w AS prev_pitch_result,
    CASE WHEN lag(pitch_number) OVER w IS NULL THEN NULL ELSE coalesce(lag(description) OVER w IN ('called_strike','swinging_strike','foul'), false) END AS prev_strike
  FROM flagged WINDOW w AS (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number)
)"""

PITCH_LEVEL_ENHANCED_SQL = _with(_PREV) + "\nSELECT * FROM prev"

PITCH_SEQUENCE_EFFECTS_SQL = _with(_PREV) + f"""
SELECT prev_pitch_type, pitch_type, count(*) AS pitches, {_m("is_whiff")} AS whiff_rate, {_m("is_called_strike")} AS called_strike_rate,
  {_m("in_zone")} AS zone_rate, {_m("is_chase")} AS chase_rate
FROM prev WHERE prev_pitch_type IS NOT NULL AND pitch_type IS NOT NULL GROUP BY prev_pitch_type, pitch_type"""

_FORM_WINDOWS = {
    "career": "o.game_date < d.game_date",
    "recent": "o.game_date BETWEEN d.game_date - 30 AND d.game_date - 1",
}


def _form(name: str, when: str) -> str:
    means = {"woba": "woba_value", "whiff_rate": "CAST(is_whiff AS INTEGER)", "exit_velocity": "launch_speed"}
    cols = ", ".join(f"avg({m}) FILTER ({when}) AS {name}_{c}" for c, m in means.items())
    return f"count(o.player_id) FILTER ({when}) AS {name}_pa, {cols}"


PLAYER_FORM_BY_DATE_SQL = _with(
    """o AS (SELECT 'pitcher' AS role, pitcher AS player_id, game_date, woba_value, is_whiff, launch_speed FROM pa
     UNION ALL SELECT 'batter', batter, game_date, woba_value, is_whiff, launch_speed FROM pa),
d AS (SELECT DISTINCT role, player_id, game_date FROM o)"""
) + f"""
SELECT d.role, d.player_id, d.game_date, {", ".join(_form(n, w) for n, w in _FORM_WINDOWS.items())}
FROM d LEFT JOIN o ON o.role = d.role AND o.player_id = d.player_id AND o.game_date < d.game_date
GROUP BY d.role, d.player_id, d.game_date"""

PITCHER_WORKLOAD_LOG_SQL = _with(
    """o AS (SELECT pitcher, game_date, release_speed FROM cur WHERE pitcher IS NOT NULL),
a AS (SELECT pitcher, game_pk, game_date, count(*) AS pitches, avg(release_speed) AS release_speed_mean FROM cur WHERE pitcher IS NOT NULL GROUP BY ALL)"""
) + """
SELECT a.pitcher, a.game_pk, a.game_date, a.pitches, a.release_speed_mean, a.game_date - max(o.game_date) AS days_rest,
  count(o.pitcher) FILTER (o.game_date >= a.game_date - 7) AS pitches_7d,
  count(o.pitcher) FILTER (o.game_date >= a.game_date - 30) AS pitches_30d,
  avg(o.release_speed) FILTER (o.game_date >= a.game_date - 30) AS release_speed_30d
FROM a LEFT JOIN o ON o.pitcher = a.pitcher AND o.game_date < a.game_date
GROUP BY a.pitcher, a.game_pk, a.game_date, a.pitches, a.release_speed_mean"""

PITCHER_FATIGUE_BY_PITCH_COUNT_SQL = _with(
    """k AS (SELECT *, row_number() OVER (PARTITION BY pitcher, game_pk ORDER BY at_bat_number, pitch_number) AS place FROM flagged WHERE pitcher IS NOT NULL),
b AS (SELECT pitcher, pitch_type, (place - 1) // 15 * 15 + 1 AS from_pitch, count(*) AS pitches, avg(release_speed) AS release_speed_mean,
        avg(CAST(is_whiff AS INTEGER)) AS whiff_rate
      FROM k WHERE pitch_type IS NOT NULL GROUP BY ALL)"""
) + """
SELECT b.*, round(b.release_speed_mean - f.release_speed_mean, 6) AS velocity_change, round(b.whiff_rate - f.whiff_rate, 6) AS whiff_change
FROM b LEFT JOIN b f ON f.pitcher = b.pitcher AND f.pitch_type = b.pitch_type AND f.from_pitch = 1"""

PARK_ADJUSTED_PROFILES_SQL = _with(
    """w AS (SELECT * FROM pa WHERE woba_value IS NOT NULL),
h AS (SELECT game_year, home_team AS team, avg(woba_value) AS m FROM w GROUP BY ALL),
r AS (SELECT game_year, away_team AS team, avg(woba_value) AS m FROM w GROUP BY ALL),
f AS (SELECT game_year, h.team, CASE WHEN h.m <> 0 AND r.m <> 0 THEN h.m / r.m ELSE 1 END AS factor FROM h LEFT JOIN r USING (game_year, team)),
v AS (SELECT w.*, f.factor FROM w JOIN f ON f.game_year = w.game_year AND f.team = w.home_team),
p AS (SELECT game_year, 'pitcher' AS role, pitcher AS player_id, woba_value, factor FROM v UNION ALL SELECT game_year, 'batter', batter, woba_value, factor FROM v)"""
) + """
SELECT game_year, role, player_id, count(*) AS pa, avg(woba_value) AS woba, avg(factor) AS park_factor, avg(woba_value / factor) AS park_adjusted_woba
FROM p GROUP BY ALL"""

PITCHER_TEAM_OUTLOOK_SQL = _with(
    """t AS (SELECT *, CASE inning_topbot WHEN 'Top' THEN away_team WHEN 'Bot' THEN home_team END AS batting_team FROM pa WHERE pitch_type IS NOT NULL),
m AS (SELECT game_year, pitcher, pitch_type, count(*) AS n FROM t GROUP BY ALL),
w AS (SELECT game_year, batting_team, pitch_type, avg(woba_value) AS w FROM t WHERE batting_team IS NOT NULL GROUP BY ALL),
pairs AS (SELECT * FROM (SELECT DISTINCT game_year, pitcher FROM m) JOIN (SELECT DISTINCT game_year, batting_team FROM w) USING (game_year))"""
) + """
SELECT game_year, pitcher, batting_team, sum(n * w) / sum(n) FILTER (w IS NOT NULL) AS expected_woba,
  coalesce(sum(n) FILTER (w IS NOT NULL), 0) / sum(n) AS covered_share
FROM pairs JOIN m USING (game_year, pitcher) LEFT JOIN w USING (game_year, batting_team, pitch_type)
GROUP BY ALL"""

SEASON_BATTER_PROFILES_SQL = _with(
    NAMES_CTE,
    BATTER_BY_TYPE_CTE.replace("SELECT batter, pitch_type", "SELECT game_year, batter, pitch_type")
    .replace("GROUP BY batter", "GROUP BY game_year, batter")
    .replace("SELECT a.batter", "SELECT a.game_year, a.batter")
    .replace("PARTITION BY a.batter", "PARTITION BY a.game_year, a.batter"),
) + "\nSELECT * FROM bt"

PITCH_RUN_VALUES_SQL = _with(
    """h AS (
  SELECT *, CASE inning_topbot WHEN 'Top' THEN post_away_score ELSE post_home_score END AS score,
    coalesce(CASE inning_topbot WHEN 'Top' THEN lag(post_away_score) OVER g ELSE lag(post_home_score) OVER g END, 0) AS before,
    concat_ws('/', on_1b IS NOT NULL, on_2b IS NOT NULL, on_3b IS NOT NULL, outs_when_up, balls, strikes) AS state
  FROM cur WHERE inning_topbot IN ('Top', 'Bot') WINDOW g AS (PARTITION BY game_pk ORDER BY at_bat_number, pitch_number)),
n AS (
  SELECT *, lead(state) OVER i AS next_state, arg_max(score, (at_bat_number, pitch_number)) OVER (PARTITION BY game_pk, inning, inning_topbot) AS final
  FROM h WINDOW i AS (PARTITION BY game_pk, inning, inning_topbot ORDER BY at_bat_number, pitch_number)),
e AS (SELECT state, avg(final - before) AS worth FROM n GROUP BY state),
v AS (SELECT n.*, score - before + coalesce(b.worth, 0) - a.worth AS value FROM n JOIN e a USING (state) LEFT JOIN e b ON b.state = n.next_state),
r AS (SELECT 'pitcher' AS role, pitcher AS player_id, pitch_type, value FROM v UNION ALL SELECT 'batter', batter, pitch_type, value FROM v)"""
) + """
SELECT role, player_id, pitch_type, count(*) AS pitches, round(sum(value), 6) AS run_value, round(100 * avg(value), 6) AS run_value_per_100
FROM r WHERE player_id IS NOT NULL AND pitch_type IS NOT NULL GROUP BY ALL"""

RESULTS_ON_SIMILAR_PITCHES_SQL = _with(
    """k AS (SELECT * FROM pa WHERE p_throws IS NOT NULL AND pitch_type IS NOT NULL),
m AS (SELECT pitcher, p_throws, pitch_type, avg(release_speed) AS s, avg(pfx_x) AS x, avg(pfx_z) AS z FROM k GROUP BY ALL),
l AS (SELECT a.pitcher, p_throws, pitch_type, b.pitcher AS other FROM m a JOIN m b USING (p_throws, pitch_type)
      WHERE round(abs(a.s - b.s), 6) <= 1 AND round(abs(a.x - b.x), 6) <= 0.25 AND round(abs(a.z - b.z), 6) <= 0.25)"""
) + """
SELECT l.pitcher, l.p_throws, l.pitch_type, k.batter, count(*) AS pa, count(*) FILTER (k.pitcher = l.pitcher) AS own_pa,
  count(DISTINCT k.pitcher) AS pitchers, avg(k.woba_value) AS woba, avg(CAST(k.is_whiff AS INTEGER)) AS whiff_rate
FROM l JOIN k ON k.pitcher = l.other AND k.p_throws = l.p_throws AND k.pitch_type = l.pitch_type GROUP BY ALL"""

ORACLES: dict[str, str] = {
    "pitch_run_values": PITCH_RUN_VALUES_SQL,
    "results_on_similar_pitches": RESULTS_ON_SIMILAR_PITCHES_SQL,
    "player_form_by_date": PLAYER_FORM_BY_DATE_SQL,
    "pitcher_workload_log": PITCHER_WORKLOAD_LOG_SQL,
    "pitcher_fatigue_by_pitch_count": PITCHER_FATIGUE_BY_PITCH_COUNT_SQL,
    "park_adjusted_profiles": PARK_ADJUSTED_PROFILES_SQL,
    "pitcher_team_outlook": PITCHER_TEAM_OUTLOOK_SQL,
    "season_batter_profiles": SEASON_BATTER_PROFILES_SQL,
    "batter_overall_summary": BATTER_OVERALL_SUMMARY_SQL,
    "pitch_level_enhanced": PITCH_LEVEL_ENHANCED_SQL,
    "pitch_sequence_effects": PITCH_SEQUENCE_EFFECTS_SQL,
    "pa_endings": PA_ENDINGS_SQL,
    "pitch_result_flags": PITCH_RESULT_FLAGS_SQL,
    "count_base_state": COUNT_BASE_STATE_SQL,
    "previous_pitch": PREVIOUS_PITCH_SQL,
    "batter_swing_contact_flags": BATTER_SWING_CONTACT_FLAGS_SQL,
    "pitcher_by_pitch_type": PITCHER_BY_PITCH_TYPE_SQL,
    "pitcher_totals": PITCHER_TOTALS_SQL,
    "pitcher_weighted_scores": PITCHER_WEIGHTED_SCORES_SQL,
    "pitcher_overall_summary": PITCHER_OVERALL_SUMMARY_SQL,
    "season_pitcher_profiles": SEASON_PITCHER_PROFILES_SQL,
    "pitcher_count_splits": PITCHER_COUNT_SPLITS_SQL,
    "pitcher_side_splits": PITCHER_SIDE_SPLITS_SQL,
    "batter_name_lookup": BATTER_NAME_LOOKUP_SQL,
    "batter_by_pitch_type": BATTER_BY_PITCH_TYPE_SQL,
    "batter_vs_handedness": BATTER_VS_HANDEDNESS_SQL,
    "batter_by_count": BATTER_BY_COUNT_SQL,
    "batter_count_features": BATTER_COUNT_FEATURES_SQL,
    "batter_totals": BATTER_TOTALS_SQL,
    "batter_weighted_rates": BATTER_WEIGHTED_RATES_SQL,
    "batter_preview": BATTER_PREVIEW_SQL,
    "find_player": FIND_PLAYER_SQL,
    "distinct_players": DISTINCT_PLAYERS_SQL,
    "unknown_player_ids": UNKNOWN_PLAYER_IDS_SQL,
    "top_pitchers": TOP_PITCHERS_SQL,
    "velocity_matrix": VELOCITY_MATRIX_SQL,
    "stuff_vs_command": STUFF_VS_COMMAND_SQL,
    "arsenal_profile": ARSENAL_PROFILE_SQL,
    "league_pitch_mix": LEAGUE_PITCH_MIX_SQL,
    "contact_quality": CONTACT_QUALITY_SQL,
    "discipline_profiles": DISCIPLINE_PROFILES_SQL,
    "power_vs_contact": POWER_VS_CONTACT_SQL,
    "platoon_advantage": PLATOON_ADVANTAGE_SQL,
    "platoon_matrix": PLATOON_MATRIX_SQL,
    "count_woba_long": COUNT_WOBA_LONG_SQL,
    "velocity_distribution": VELOCITY_DISTRIBUTION_SQL,
    "scan_raw_pulls": SCAN_RAW_PULLS_SQL,
    "dedupe_pitch_rows": DEDUPE_PITCH_ROWS_SQL,
    "upsert_pitch_revisions": UPSERT_PITCH_REVISIONS_SQL,
    "upsert_game_status": UPSERT_GAME_STATUS_SQL,
    "orphan_pitch_games": ORPHAN_PITCH_GAMES_SQL,
    "duplicate_pitch_keys": DUPLICATE_PITCH_KEYS_SQL,
    "validate_pitches": VALIDATE_PITCHES_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "season_holdout_split": SEASON_HOLDOUT_SPLIT_SQL,
    "latest_month_holdout": LATEST_MONTH_HOLDOUT_SQL,
    "within_season_folds": WITHIN_SEASON_FOLDS_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "calibration_table": CALIBRATION_TABLE_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
}
