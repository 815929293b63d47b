"""Player impact: ratings that explain game margins by who played and for how long.

The ratings minimise a sum of squares with one unknown per player. Its matrix is
never formed: conjugate gradients need only its product with a vector, which is
one sum per game and one per player over the table of appearances. The appearances
are dealt by game once and stay so, and only sums per player move between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from courtside.plans.marts import played
from courtside.sources.scratch import Scratch

GAME_MINUTES = 48
RIDGE = 30.0
TOLERANCE = 5e-4

# Up to so many players, their step vector (16 bytes each) is sent to every task.
SENT_PLAYERS = 2_000_000


def appearances(stg_players: DataFrame, results: DataFrame) -> DataFrame:
    """(game_id, player_id, minutes, share, margin) of everyone who played in a decided match-up.

    share is the part of the game a player was on court, negative for the away
    side; margin is home minus away score. Id 0 stands for unidentified people and
    is left out, as are rows of a team that is not part of the game.
    """
    games = results.select(
        "game_id", "home_team_id", "away_team_id", (F.col("home_score") - F.col("away_score")).alias("margin")
    ).where("margin is not null")
    known = stg_players.where(played() & (F.col("minutes") > 0) & (F.col("player_id") != 0))
    known = known.select("game_id", "player_id", "team_id", "minutes")
    side = F.when(F.col("team_id") == F.col("home_team_id"), 1).when(F.col("team_id") == F.col("away_team_id"), -1)
    share = side * F.col("minutes") / GAME_MINUTES
    joined = known.join(games, "game_id").select("game_id", "player_id", "minutes", share.alias("share"), "margin")
    return joined.where("share is not null")


def _with_product(state: DataFrame, shares: DataFrame, ridge: float, players: int) -> DataFrame:
    """state with w, the matrix applied to its column u; shares lie together by game."""
    vector = state.select("player_id", "u")
    known = shares.join(F.broadcast(vector) if players <= SENT_PLAYERS else vector, "player_id")
    of_game = F.sum(F.col("share") * F.col("u")).over(Window.partitionBy("game_id"))
    sums = known.select("player_id", (F.col("share") * of_game).alias("part")).groupBy("player_id")
    sums = sums.agg(F.sum("part").alias("of_player"))
    return state.join(sums, "player_id").withColumn("w", F.col("of_player") + ridge * F.col("u")).drop("of_player")


def player_impact(
    stg_players: DataFrame, results: DataFrame, ridge: float = RIDGE, tolerance: float = TOLERANCE
) -> DataFrame:
    """(player_id, impact, games, minutes) of every player with an appearance.

    impact are the ratings r that minimise the sum over games of
    (margin - sum of share * r)^2 plus ridge times the sum of r^2. As no direction
    is weaker than the ridge, a residual below ridge * tolerance puts every rating
    within tolerance of the minimum. Each step is written before the next one starts,
    so a lost executor repeats one step at most. An empty table gives an empty one.
    """
    scratch = Scratch(stg_players.sparkSession, "player-impact")
    played_games = scratch.save(appearances(stg_players, results), "appearances")
    shares = played_games.select("game_id", "player_id", "share").repartition("game_id")
    shares = shares.sortWithinPartitions("game_id").persist()
    players = played_games.groupBy("player_id").agg(
        F.count("*").alias("games"),
        F.sum("minutes").alias("minutes"),
        (F.sum(F.col("share") * F.col("share")) + ridge).alias("diagonal"),
        F.sum(F.col("share") * F.col("margin")).alias("r"),
    )
    zero = F.lit(0.0)
    state = players.select(
        "*", zero.alias("impact"), (F.col("r") / F.col("diagonal")).alias("u"), zero.alias("p"), zero.alias("s")
    )
    state = scratch.save(state, "start")
    count = state.count()
    step, before, length = 0, None, None
    while True:
        # One pass computes the new product and the three sums that the next step needs.
        sums = Observation()
        state = _with_product(state, shares, ridge, count).observe(
            sums,
            F.sum(F.col("r") * F.col("u")).alias("ru"),
            F.sum(F.col("w") * F.col("u")).alias("wu"),
            F.sum(F.col("r") * F.col("r")).alias("rr"),
        )
        state = scratch.save(state, f"step-{step}")
        found = sums.get
        if (found["rr"] or 0.0) ** 0.5 <= ridge * tolerance:
            break
        turn = found["ru"] / before if step else 0.0
        length = found["ru"] / (found["wu"] - (turn * found["ru"] / length if step else 0.0))
        before, step = found["ru"], step + 1
        state = state.withColumn("p", F.col("u") + turn * F.col("p")).withColumn("s", F.col("w") + turn * F.col("s"))
        state = state.withColumn("impact", F.col("impact") + length * F.col("p"))
        state = state.withColumn("r", F.col("r") - length * F.col("s")).withColumn("u", F.col("r") / F.col("diagonal"))
        state = state.drop("w")
    shares.unpersist()
    return scratch.finish(state.select("player_id", "impact", "games", "minutes"))
