"""Column lists and types of the raw, staged and mart tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw player columns the staging model keeps, mapped to their staged names,
# in staged column order.
PLAYER_STAGE_COLUMNS = [
    ("athlete_id", "player_id"),
    ("game_id", "game_id"),
    ("game_date", "game_date"),
    ("athlete_display_name", "player_name"),
    ("athlete_short_name", "player_short_name"),
    ("athlete_position_name", "player_position"),
    ("athlete_position_abbreviation", "player_position_abbr"),
    ("athlete_headshot_href", "player_image"),
    ("team_id", "team_id"),
    ("team_name", "team_name"),
    ("season", "season"),
    ("season_type", "season_type"),
    ("minutes", "minutes"),
    ("points", "points"),
    ("field_goals_made", "field_goals_made"),
    ("field_goals_attempted", "field_goals_attempted"),
    ("three_point_field_goals_made", "three_point_field_goals_made"),
    ("three_point_field_goals_attempted", "three_point_field_goals_attempted"),
    ("free_throws_made", "free_throws_made"),
    ("free_throws_attempted", "free_throws_attempted"),
    ("rebounds", "rebounds"),
    ("assists", "assists"),
    ("steals", "steals"),
    ("blocks", "blocks"),
    ("fouls", "fouls"),
    ("did_not_play", "did_not_play"),
]

TEAM_BRANDING = [
    "team_name",
    "team_location",
    "team_abbreviation",
    "team_display_name",
    "team_short_display_name",
    "team_uid",
    "team_slug",
    "team_color",
    "team_alternate_color",
    "team_logo",
]

TEAM_MEASURES = [
    "assists",
    "blocks",
    "defensive_rebounds",
    "fast_break_points",
    "field_goal_pct",
    "field_goals_made",
    "field_goals_attempted",
    "flagrant_fouls",
    "fouls",
    "free_throw_pct",
    "free_throws_made",
    "free_throws_attempted",
    "largest_lead",
    "offensive_rebounds",
    "points_in_paint",
    "steals",
    "team_turnovers",
    "technical_fouls",
    "three_point_field_goal_pct",
    "three_point_field_goals_made",
    "three_point_field_goals_attempted",
    "total_rebounds",
    "total_technical_fouls",
    "total_turnovers",
    "turnover_points",
    "turnovers",
]

# Raw team columns the staging model keeps (raw-table order), with renames.
_TEAM_RENAMES = {
    "team_display_name": "team_full_name",
    "team_home_away": "home_away",
    "team_winner": "is_winner",
}
TEAM_STAGE_COLUMNS = [
    (c, _TEAM_RENAMES.get(c, c))
    for c in (
        ["team_id", "game_id", "game_date"]
        + TEAM_BRANDING
        + ["season", "season_type", "team_home_away", "team_score", "team_winner"]
        + TEAM_MEASURES
    )
]

# Raw player table: every column a yearly load writes, in table order.
PLAYER_RAW_SCHEMA = StructType(
    [
        StructField("athlete_id", LongType()),
        StructField("game_id", LongType()),
        StructField("game_date", StringType()),
        StructField("athlete_display_name", StringType()),
        StructField("athlete_short_name", StringType()),
        StructField("athlete_position_name", StringType()),
        StructField("athlete_position_abbreviation", StringType()),
        StructField("athlete_headshot_href", StringType()),
        StructField("athlete_jersey", StringType()),
        StructField("team_id", LongType()),
        StructField("team_name", StringType()),
        StructField("team_location", StringType()),
        StructField("team_abbreviation", StringType()),
        StructField("home_away", StringType()),
        StructField("season", DoubleType()),
        StructField("season_type", DoubleType()),
    ]
    + [
        StructField(c, DoubleType())
        for c in [
            "minutes",
            "points",
            "field_goals_made",
            "field_goals_attempted",
            "three_point_field_goals_made",
            "three_point_field_goals_attempted",
            "free_throws_made",
            "free_throws_attempted",
            "offensive_rebounds",
            "defensive_rebounds",
            "rebounds",
            "assists",
            "steals",
            "blocks",
            "turnovers",
            "fouls",
            "plus_minus",
        ]
    ]
    + [
        StructField("starter", BooleanType()),
        StructField("did_not_play", BooleanType()),
        StructField("reason", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# Raw team table, in table order.
TEAM_RAW_SCHEMA = StructType(
    [
        StructField("team_id", LongType()),
        StructField("game_id", LongType()),
        StructField("game_date", StringType()),
    ]
    + [StructField(c, StringType()) for c in TEAM_BRANDING]
    + [
        StructField("season", DoubleType()),
        StructField("season_type", DoubleType()),
        StructField("team_home_away", StringType()),
        StructField("team_score", DoubleType()),
        StructField("team_winner", BooleanType()),
    ]
    + [StructField(c, DoubleType()) for c in TEAM_MEASURES]
    + [
        StructField("opponent_team_id", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def _staged_schema(raw: StructType, columns) -> StructType:
    types = {f.name: f.dataType for f in raw.fields}
    return StructType(
        [
            StructField(new, DateType() if new == "game_date" else types[old])
            for old, new in columns
        ]
    )


STG_PLAYER_SCHEMA = _staged_schema(PLAYER_RAW_SCHEMA, PLAYER_STAGE_COLUMNS)
STG_TEAM_SCHEMA = _staged_schema(TEAM_RAW_SCHEMA, TEAM_STAGE_COLUMNS)

PLAYER_AVERAGED = ["points", "rebounds", "assists", "steals", "blocks", "minutes"]

PLAYER_INFO_SCHEMA = StructType(
    [
        StructField("player_id", LongType()),
        StructField("player_name", StringType()),
        StructField("player_short_name", StringType()),
        StructField("player_position", StringType()),
        StructField("player_image", StringType()),
        StructField("team_name", StringType()),
        StructField("games_played", LongType()),
    ]
    + [StructField(f"avg_{c}", DoubleType()) for c in PLAYER_AVERAGED]
    + [
        StructField("career_fg_pct", DoubleType()),
        StructField("career_3pt_pct", DoubleType()),
        StructField("career_ft_pct", DoubleType()),
    ]
    + [StructField(f"total_{c}", DoubleType()) for c in PLAYER_AVERAGED]
    + [StructField("updated_at", TimestampType())]
)

TEAM_INFO_SCHEMA = StructType(
    [StructField("team_id", LongType())]
    + [
        StructField(c, StringType())
        for c in [
            "team_name",
            "team_location",
            "team_abbreviation",
            "team_full_name",
            "team_short_display_name",
            "team_slug",
            "team_logo",
        ]
    ]
    + [
        StructField(c, LongType())
        for c in ["games_played", "wins", "losses", "home_games", "away_games"]
    ]
    + [
        StructField(c, DoubleType())
        for c in [
            "win_percentage",
            "home_win_percentage",
            "away_win_percentage",
            "avg_points_scored",
            "avg_fg_pct",
            "avg_3pt_pct",
            "avg_ft_pct",
            "avg_assists",
            "avg_rebounds",
            "avg_steals",
            "avg_blocks",
            "avg_turnovers",
            "avg_fouls",
            "highest_points_scored",
            "lowest_points_scored",
            "largest_lead",
        ]
    ]
    + [StructField("updated_at", TimestampType())]
)
