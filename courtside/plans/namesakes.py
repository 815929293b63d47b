"""Namesakes: people who may be in the tables under two ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtside.sources.scratch import Scratch


@F.pandas_udf(StringType())
def compared_name(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC and lower case, with single spaces between words."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()), na_action="ignore")


def close_names(names: DataFrame) -> DataFrame:
    """(name, other) of all distinct names one character apart, each pair in both orders.

    names has one column, name, without repeats. Every name is stored without each
    of its characters in turn. Names that differ in one place are equal without the
    character at that place, and a name with one character more is equal to the
    shorter one without it. So both kinds are found by joins on equal text that
    return no other pairs.
    """
    places = F.posexplode(F.sequence(F.lit(1), F.length("name"))).alias("place", "number")
    left_out = F.concat(F.expr("left(name, number - 1)"), F.expr("substring(name, number + 1)"))
    shorter = names.where("name != ''").select("name", places).select("name", "place", left_out.alias("rest"))
    replaced = shorter.join(shorter.withColumnRenamed("name", "other"), ["place", "rest"]).where("name != other")
    added = shorter.select("name", F.col("rest").alias("other")).distinct().join(
        names.select(F.col("name").alias("other")), "other", "left_semi"
    )
    added = added.select("name", "other")
    return replaced.select("name", "other").unionByName(added).unionByName(
        added.select(F.col("other").alias("name"), F.col("name").alias("other"))
    )


def match_player_names(stg_players: DataFrame, directory: DataFrame) -> DataFrame:
    """(player_id, other_id, player_name, other_name, edits) of people with nearly the same name.

    Compared names are equal (edits 0) or one character apart (edits 1). Two people
    who were listed for the same game are not the same person and are left out. Id 0
    stands for unidentified people; it takes no part, nor do missing or blank names.
    Every pair of a common name is returned, so the result grows with its square.
    """
    scratch = Scratch(stg_players.sparkSession, "namesakes")
    people = directory.where("player_id != 0 and player_name is not null")
    people = people.select("player_id", "player_name", compared_name("player_name").alias("name")).where("name != ''")
    people = scratch.save(people, "people")
    names = people.select("name").distinct()
    close = close_names(names).withColumn("edits", F.lit(1).cast("long"))
    close = close.unionByName(names.select("name", F.col("name").alias("other"), F.lit(0).cast("long").alias("edits")))
    others = people.select(
        F.col("player_id").alias("other_id"), F.col("player_name").alias("other_name"), F.col("name").alias("other")
    )
    pairs = people.join(close, "name").join(others, "other").where("player_id < other_id")
    pairs = scratch.save(pairs.select("player_id", "other_id", "player_name", "other_name", "edits"), "pairs")

    ids = pairs.select("player_id", "other_id")
    listed = stg_players.select("player_id", "game_id")
    together = ids.join(listed, "player_id").join(
        listed.withColumnRenamed("player_id", "other_id"), ["other_id", "game_id"], "left_semi"
    )
    return scratch.finish(pairs.join(together, ["player_id", "other_id"], "left_anti"))
