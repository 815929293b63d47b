"""Staging models: one clean, typed row per entity and game.

Raw loads append without a key, so the same (entity, game) can appear many
times: a season loaded twice, exact repeats, late rows, and corrections a year
later. Staging keeps the newest version of each: latest game date, then latest
load, then the remaining columns, all descending with nulls last, so the
survivor is the same under any partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtside.functions.expressions import cast_game_date
from courtside.operators.ordering import newest_per_key
from courtside.schemas import PLAYER_STAGE_COLUMNS, TEAM_STAGE_COLUMNS

LOAD_SEQUENCE = "loaded_at"


def _project(raw: DataFrame, columns) -> list[Column]:
    out = []
    for old, new in columns:
        if new == "game_date":
            out.append(cast_game_date(old).alias("game_date"))
        else:
            out.append(F.col(old).alias(new))
    return out


def survivor_order(columns) -> list[Column]:
    rest = [new for _, new in columns if new != "game_date"]
    order = [F.col("game_date"), F.col(LOAD_SEQUENCE)] + [F.col(c) for c in rest]
    return [c.desc_nulls_last() for c in order]


def _stage(raw: DataFrame, columns, keys) -> DataFrame:
    names = [new for _, new in columns]
    projected = raw.select(*_project(raw, columns), F.col(LOAD_SEQUENCE))
    newest = newest_per_key(projected, keys, survivor_order(columns))
    return newest.select(*names)


def project_players(raw: DataFrame) -> DataFrame:
    """Raw player rows renamed and typed as staged, with their load time kept."""
    return raw.select(*_project(raw, PLAYER_STAGE_COLUMNS), F.col(LOAD_SEQUENCE))


def project_teams(raw: DataFrame) -> DataFrame:
    """Raw team rows renamed and typed as staged, with their load time kept."""
    return raw.select(*_project(raw, TEAM_STAGE_COLUMNS), F.col(LOAD_SEQUENCE))


def stage_players(raw: DataFrame) -> DataFrame:
    """Clean player-game facts, unique on (player_id, game_id).

    The six athlete_* columns are renamed player_*, game_date becomes a DATE,
    and other raw columns are dropped. Text is kept exactly as loaded.
    """
    return _stage(raw, PLAYER_STAGE_COLUMNS, ["player_id", "game_id"])


def stage_teams(raw: DataFrame) -> DataFrame:
    """Clean team-game facts, unique on (team_id, game_id).

    Keeps the 44 branding, result and measure columns, renaming
    team_display_name, team_home_away and team_winner to team_full_name,
    home_away and is_winner.
    """
    return _stage(raw, TEAM_STAGE_COLUMNS, ["team_id", "game_id"])


def _stage_twice(raw: DataFrame, columns, keys, known: Column) -> tuple[DataFrame, DataFrame]:
    names = [new for _, new in columns]
    newest_first = Window.partitionBy(*keys).orderBy(*survivor_order(columns))
    known_so_far = F.count(F.when(known, 1)).over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = raw.select(*_project(raw, columns), F.col(LOAD_SEQUENCE)).repartition(*keys)
    before = rows.withColumn("_place", known_so_far).where(known & (F.col("_place") == 1))
    now = rows.withColumn("_place", F.row_number().over(newest_first)).where("_place = 1")
    return before.select(*names), now.select(*names)


def stage_players_twice(raw: DataFrame, known: Column) -> tuple[DataFrame, DataFrame]:
    """stage_players over the known rows only, and over all rows.

    known is a condition on loaded_at. It is tested after the rows are dealt by key, so a
    query that uses both tables moves the rows once.
    """
    return _stage_twice(raw, PLAYER_STAGE_COLUMNS, ["player_id", "game_id"], known)


def stage_teams_twice(raw: DataFrame, known: Column) -> tuple[DataFrame, DataFrame]:
    """stage_teams over the known rows only, and over all rows, like stage_players_twice."""
    return _stage_twice(raw, TEAM_STAGE_COLUMNS, ["team_id", "game_id"], known)


def _dealt(rows: DataFrame, place: list[str], versions: DataFrame, key: str) -> DataFrame:
    """rows, all of them among versions, dealt by place without their texts.

    Names and links are most of a row but change little from game to game. Each
    wording that an id has had goes to every task once; rows carry only its hash.
    A hash passes over nulls, so their places are hashed too.
    """
    texts = [f.name for f in versions.schema.fields if isinstance(f.dataType, StringType)]
    digest = F.xxhash64(*texts, *[F.col(name).isNull() for name in texts])
    wordings = versions.select(F.col(key).alias("_id"), *texts).distinct().withColumn("_met", digest)
    dealt = rows.withColumn("_texts", digest).drop(*texts).repartition(*place)
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.col("_texts") == F.col("_met"))
    return dealt.join(F.broadcast(wordings), same)


def _newest_by_day(versions: DataFrame, columns, keys) -> DataFrame:
    dated = versions.select("game_id", F.col("game_date").alias("day")).groupBy("game_id")
    dated = dated.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.count("day").alias("n"), F.count("*").alias("rows"))
    moved = F.broadcast(dated.where("first != last or n between 1 and rows - 1").select(F.col("game_id").alias("_game")))
    met = F.col("game_id").eqNullSafe(F.col("_game"))

    order = survivor_order(columns)
    settled = newest_per_key(versions.join(moved, met, "left_semi"), keys, order)
    rows = versions.join(moved, met, "left_anti").unionByName(settled)
    # Games without a day have nothing to lie together by, so they are dealt one by one.
    rows = rows.withColumn("_undated", F.when(F.col("game_date").isNull(), F.col("game_id")))
    place = ["game_date", "_undated"]
    rank = F.row_number().over(Window.partitionBy(*place, *keys).orderBy(*order))
    newest = _dealt(rows, place, versions, keys[0]).withColumn("_rank", rank).where("_rank = 1")
    return newest.select(*[new for _, new in columns])


def stage_players_by_day(raw: DataFrame) -> DataFrame:
    """The rows of stage_players, lying together by day for a write by day.

    Only games whose rows disagree on the day are staged first; their list is short and
    goes to every task. All other versions of a game meet where its day is written, so
    most rows move once. Within a day, rows are sorted by player.
    """
    return _newest_by_day(project_players(raw), PLAYER_STAGE_COLUMNS, ["player_id", "game_id"])


def stage_teams_by_day(raw: DataFrame) -> DataFrame:
    """The rows of stage_teams, lying together by day and sorted by team, like stage_players_by_day."""
    return _newest_by_day(project_teams(raw), TEAM_STAGE_COLUMNS, ["team_id", "game_id"])


def merge_players_by_day(staged: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Staged player rows brought up to date with newer raw rows, lying together by day.

    Staged rows count as loaded before all new ones. Only days that a game with new rows
    has or had are decided again; their list is short and goes to every task, so the rows
    of all other days stay where they are.
    """
    new = project_players(new_raw)
    games = new.select(F.col("game_id").alias("_game")).distinct()
    held = staged.select("game_id", "game_date").distinct()
    held = held.join(games, F.col("game_id").eqNullSafe(F.col("_game")), "left_semi")
    days = new.select("game_date").union(held.select("game_date")).distinct()
    days = F.broadcast(days.select(F.col("game_date").alias("_day")))
    met = F.col("game_date").eqNullSafe(F.col("_day"))
    rivals = staged.join(days, met, "left_semi").withColumn(LOAD_SEQUENCE, F.lit(None).cast("timestamp"))
    decided = _newest_by_day(rivals.unionByName(new), PLAYER_STAGE_COLUMNS, ["player_id", "game_id"])
    merged = staged.join(days, met, "left_anti").unionByName(decided)
    return merged.sortWithinPartitions("game_date", "player_id")
