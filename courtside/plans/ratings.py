"""Team ratings from game results: Elo and the simple (margin) rating.

Ratings are sequential or coupled only within a group of teams that play
each other, which in practice is one league. The teams are first split into
connected groups of the schedule graph with an iterative label propagation
in Spark; each group's games are then handed to one pandas task through
applyInPandas. A group is one league's games (bounded by the league's
schedule), so groups stay small however many leagues the data holds, and
groups are rated in parallel.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from courtside.plans.games import team_sides
from courtside.session import checkpoint_dir

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) pairs.

    Every node starts with its own id as label and repeatedly takes the
    smallest label among itself and its neighbours, and then the label of that
    node, until no label changes. Following labels makes each step reach twice
    as far as the one before, so long chains need few rounds. Each round joins
    the edge list with the current labels and is checkpointed, so the lineage
    stays one round deep. Returns (node, group), where group is the smallest
    node id of the component.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("group", F.col("node"))
    labels = labels.checkpoint()
    while True:
        offered = both.join(labels, both["dst"] == labels["node"]).select(
            both["src"].alias("node"), F.col("group").alias("offer")
        )
        updated = (
            labels.join(offered, "node", "left")
            .groupBy("node")
            .agg(F.least(F.min("group"), F.min("offer")).alias("group"))
        )
        further = updated.select(F.col("node").alias("group"), F.col("group").alias("further"))
        updated = updated.join(further, "group").select("node", F.col("further").alias("group")).checkpoint()
        changed = updated.join(labels.withColumnRenamed("group", "old"), "node").where(
            F.col("group") != F.col("old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def _by_team_group(games: DataFrame) -> GroupedData:
    """Games grouped by the connected group of teams that they belong to."""
    groups = connected_groups(games.select(F.col("home_team_id").alias("src"), F.col("away_team_id").alias("dst")))
    return games.join(groups, games["home_team_id"] == groups["node"]).drop("node").groupBy("group")


class Elo(dict):
    """Current rating per team; a team without games has the starting rating."""

    def __missing__(self, team: int) -> float:
        return ELO_START

    def play(self, home: int, away: int, winner: int, k: float = ELO_K) -> None:
        """Move both sides' ratings by what the result differs from the expected one."""
        expected = 1.0 / (1.0 + 10.0 ** ((self[away] - self[home]) / ELO_SCALE))
        delta = k * (float(winner == home) - expected)
        self[home] += delta
        self[away] -= delta


def _elo(games: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values(["game_date", "game_id"], kind="mergesort")
    rating = Elo()
    rated: Counter[int] = Counter()
    for home, away, winner in zip(
        games["home_team_id"].to_numpy(), games["away_team_id"].to_numpy(), games["winner_team_id"].to_numpy()
    ):
        rating.play(home, away, winner)
        rated.update((home, away))
    return pd.DataFrame(
        {
            "team_id": np.array(list(rating.keys()), dtype="int64"),
            "rating": np.array(list(rating.values()), dtype="float64"),
            "games_rated": np.array([rated[t] for t in rating], dtype="int64"),
        }
    )


# Weight of the newest game in the exponentially weighted margin form.
MARGIN_FORM_WEIGHT = 0.1


def _form_before(games: pd.DataFrame, k: float) -> pd.DataFrame:
    """Pre-game Elo and margin form of both sides, replaying games in order.

    Margin form is an exponentially weighted, zero-sum running margin: after a
    game each side moves a tenth of the way towards the margin it achieved.
    """
    games = games.sort_values(["game_date", "game_id"], kind="mergesort")
    rating = Elo()
    form: dict[int, float] = {}
    out = {"home_elo": [], "away_elo": [], "home_form": [], "away_form": []}
    for home, away, winner, hs, as_ in zip(
        games["home_team_id"].to_numpy(),
        games["away_team_id"].to_numpy(),
        games["winner_team_id"].to_numpy(),
        games["home_score"].to_numpy(dtype="float64"),
        games["away_score"].to_numpy(dtype="float64"),
    ):
        fh, fa = form.get(home, 0.0), form.get(away, 0.0)
        out["home_elo"].append(rating[home])
        out["away_elo"].append(rating[away])
        out["home_form"].append(fh)
        out["away_form"].append(fa)
        if winner == home or winner == away:
            rating.play(home, away, winner, k)
        margin = hs - as_
        if not np.isnan(margin):
            w = MARGIN_FORM_WEIGHT
            form[home] = (1 - w) * fh + w * margin
            form[away] = (1 - w) * fa - w * margin
    frame = pd.DataFrame({name: np.array(v, dtype="float64") for name, v in out.items()})
    frame.insert(0, "game_id", games["game_id"].to_numpy(dtype="int64"))
    return frame


def form_before_games(results: DataFrame, k: float = ELO_K) -> DataFrame:
    """Both sides' Elo rating and margin form going into every game.

    Decided games move the Elo ratings (step k); every game with both scores
    moves the margin form. Replayed per connected team group in date order.
    """
    games = results.select(
        "game_id",
        "game_date",
        "home_team_id",
        "away_team_id",
        F.coalesce(F.col("winner_team_id"), F.lit(-1).cast("long")).alias("winner_team_id"),
        "home_score",
        "away_score",
    )
    return _by_team_group(games).applyInPandas(
        lambda g: _form_before(g, k),
        "game_id long, home_elo double, away_elo double, home_form double, away_form double",
    )


def team_elo_ratings(results: DataFrame) -> DataFrame:
    """Elo rating of every team after all its decided games, in date order.

    Every team starts at 1500; the home side's expected score is
    1 / (1 + 10^((away - home) / 400)) and it gains 20 * (actual - expected),
    which the away side loses.
    """
    decided = results.where(F.col("winner_team_id").isNotNull()).select(
        "game_id", "game_date", "home_team_id", "away_team_id", "winner_team_id"
    )
    return _by_team_group(decided).applyInPandas(_elo, "team_id long, rating double, games_rated long")


def _season_end_elo(games: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values(["game_date", "game_id"], kind="mergesort")
    rating = Elo()
    last: dict[tuple[float, int], float] = {}
    rated: Counter[tuple[float, int]] = Counter()
    for season, home, away, winner in zip(
        games["season"].to_numpy(dtype="float64"),
        games["home_team_id"].to_numpy(),
        games["away_team_id"].to_numpy(),
        games["winner_team_id"].to_numpy(),
    ):
        rating.play(home, away, winner)
        for team in (home, away):
            last[(season, team)] = rating[team]
            rated[(season, team)] += 1
    keys = list(last)
    return pd.DataFrame(
        {
            "season": np.array([k[0] for k in keys], dtype="float64"),
            "team_id": np.array([k[1] for k in keys], dtype="int64"),
            "rating": np.array([last[k] for k in keys], dtype="float64"),
            "games_rated": np.array([rated[k] for k in keys], dtype="int64"),
        }
    )


def team_season_elo(results: DataFrame) -> DataFrame:
    """Each team's Elo rating at the end of every season it played.

    The same replay as team_elo_ratings (decided games, date order, step 20,
    ratings carried across seasons), reporting the rating after the team's
    last decided game of each season and the season's number of rated games.
    """
    decided = results.where(F.col("winner_team_id").isNotNull()).select(
        "game_id", "game_date", "season", "home_team_id", "away_team_id", "winner_team_id"
    )
    return _by_team_group(decided).applyInPandas(
        _season_end_elo, "season double, team_id long, rating double, games_rated long"
    )


def _srs(games: pd.DataFrame) -> pd.DataFrame:
    teams = np.unique(np.concatenate([games["team_id"].to_numpy(), games["opponent_id"].to_numpy()]))
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    own = games["team_id"].map(index).to_numpy()
    opp = games["opponent_id"].map(index).to_numpy()
    margin = (games["points_for"] - games["points_against"]).to_numpy(dtype="float64")
    played = np.bincount(own, minlength=n).astype("float64")
    mov = np.bincount(own, weights=margin, minlength=n) / np.maximum(played, 1.0)
    schedule = np.zeros((n, n))
    np.add.at(schedule, (own, opp), 1.0)
    schedule /= np.maximum(played, 1.0)[:, None]
    system = np.vstack([np.eye(n) - schedule, np.ones((1, n))])
    target = np.concatenate([mov, [0.0]])
    rating, *_ = np.linalg.lstsq(system, target, rcond=None)
    return pd.DataFrame(
        {
            "season": np.full(n, games["season"].iloc[0], dtype="float64"),
            "team_id": teams.astype("int64"),
            "rating": rating,
        }
    )


def _season_node(team_col: str):
    """A team within one season as a graph node id."""
    return F.concat_ws("|", F.col("season").cast("string"), F.col(team_col).cast("string"))


def team_simple_ratings(results: DataFrame) -> DataFrame:
    """Margin-of-victory rating per team and season.

    The rating solves r_t = mean margin of t + mean rating of t's opponents
    (over t's games), with each connected group of teams in a season summing
    to zero; it is solved exactly per group as one small linear system.
    """
    sides = team_sides(results).where(F.col("points_for").isNotNull() & F.col("points_against").isNotNull())
    groups = connected_groups(
        sides.select(_season_node("team_id").alias("src"), _season_node("opponent_id").alias("dst"))
    )
    keyed = sides.withColumn("_node", _season_node("team_id")).join(
        groups, F.col("_node") == groups["node"]
    )
    return keyed.select(
        "season", "group", "team_id", "opponent_id", "points_for", "points_against"
    ).groupBy("season", "group").applyInPandas(_srs, "season double, team_id long, rating double")
