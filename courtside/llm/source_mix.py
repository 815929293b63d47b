"""Mixing the sources of a corpus to target weights, with whole documents.

Only DataFrame and SQL functions are used, so every step runs inside Spark's
generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.scratch import Scratch

# Rows of one lot, by expectation; a lot is the most that one task sorts together.
LOT_ROWS = 1000
# A source that is short of its target by no more than this share is left as it is.
CLOSE = 0.001
NO_LIMIT = 2**63 - 1
# Up to so many sources are sent to every task instead of bringing their rows together.
SENT_SOURCES = 10_000


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), percent: int = 150, max_epochs: int = 2
) -> DataFrame:
    """(source, source_size, target) of every source in sizes (source, size).

    Sources in code point order, null last, take the weights in turn and share
    percent / 100 of all sizes. A target stops at max_epochs times its source's
    size, and what is above is shared again by weight until no target is too
    large. That ends at one level: every source gets level * weight or its
    clamp. Sources are clamped in ascending order of clamp / weight, so running
    sums over the few rows of this table find the level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    clamp = (F.col("source_size") * max_epochs).alias("clamp")
    sources = sources.select("source", "source_size", weight.cast("double").alias("weight"), clamp)
    rest = Window.orderBy(F.col("clamp") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = rest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * (percent / 100)
    clamped = F.sum("clamp").over(everything) - F.sum("clamp").over(rest)
    level = (wanted - clamped) / F.sum("weight").over(rest)
    levels = sources.withColumn("level", level)
    # The first source that its own level does not clamp sets the level of all later ones.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("clamp"), F.struct(
        (F.col("clamp") / F.col("weight")).alias("order"), "level"
    ))).over(everything)
    target = F.least(F.coalesce(open_level["level"] * F.col("weight"), F.col("clamp")), F.col("clamp"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    docs: DataFrame, size: Column, seed: int = 7, source_col: str = "source", mix_col: str = "mix", **shares
) -> DataFrame:
    """How often a mix takes every row of docs: docs with a column mix_col added.

    That is a struct of size, source_size, target and times. A source is taken
    as often as its target holds it whole. For the rest of the target, its rows
    are dealt into lots of a seeded random order. All rows of the first lots are
    taken once more, and of the last lot those that still fit; what room is left
    then, because a long row did not fit, goes to the shorter rows of the lots
    after it. So a source of any size is spread over many tasks. Of equal rows,
    as many are taken once more as fit. A null source is a source of its own; an
    empty table gives an empty one. shares are the options of source_targets.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    order = _row_hash(docs, seed)
    rows = docs.select(docs[source_col].alias("source"), size.cast("long").alias("size"), order.alias("order"))
    groups = rows.groupBy("source", "order").agg(F.min("size").alias("size"), F.count("*").alias("copies"))
    groups = scratch.save(groups, "groups")
    counts = groups.groupBy(F.col("source").alias("same_source")).agg(F.ceil(F.count("*") / LOT_ROWS).alias("lots"))
    sizes = groups.select("source", (F.col("size") * F.col("copies")).alias("size"))
    sources = source_targets(sizes, **shares).join(counts, F.col("source").eqNullSafe(F.col("same_source")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select("source", "source_size", "target", "lots", whole.cast("long").alias("whole"))
    sources = sources.checkpoint()
    lots = scratch.finish(_lots(groups, sources))

    mix = sources.select(F.struct(*sources.columns).alias("_source"))
    deals = lots.select(F.struct(*lots.columns).alias("_lot"))
    placed = docs.join(mix, docs[source_col].eqNullSafe(F.col("_source.source")), "left")
    same_lot = F.col("_source.source").eqNullSafe(F.col("_lot.source")) & (
        _lot(order, F.col("_source.lots")) == F.col("_lot.lot")
    )
    once_more = (size <= F.col("_lot.limit")) | F.array_contains("_lot.taken", order)
    times = F.col("_source.whole") + F.coalesce(once_more, F.lit(False)).cast("long")
    columns = [
        *[docs[name] for name in docs.columns],
        F.struct(
            size.cast("long").alias("size"),
            F.col("_source.source_size").alias("source_size"),
            F.col("_source.target").alias("target"),
            times.alias("times"),
        ).alias(mix_col),
    ]
    placed = placed.join(deals, same_lot, "left")
    if lots.where("size(partly) > 0").isEmpty():
        return placed.select(*columns)
    fitting = F.get(F.filter("_lot.partly", lambda group: group["order"] == order), F.lit(0))
    mixed = placed.select(*columns, fitting.alias("_fitting"))
    some = _with_fitting_copies(mixed.where("_fitting is not null"), mix_col)
    return mixed.where("_fitting is null").drop("_fitting").unionByName(some)


def _row_hash(docs: DataFrame, seed: int) -> Column:
    """A seeded hash of whole rows, which tells nulls in different columns apart."""
    as_text = ("map", "variant")
    values = [F.to_json(docs[f.name]) if f.dataType.typeName() in as_text else docs[f.name] for f in docs.schema]
    nulls = [F.when(docs[name].isNull(), F.lit(place)) for place, name in enumerate(docs.columns)]
    return F.xxhash64(F.lit(seed), *values, *nulls)


def _lot(order: Column, lots: Column) -> Column:
    return F.pmod(F.xxhash64(order), lots)


def _lots(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, lot, limit, taken, partly) of the lots with rows that are taken once more.

    These are the rows no longer than limit, those whose hash is in taken, and
    of the equal rows listed in partly as many as stated there.
    """
    places = sources.withColumnRenamed("source", "same_source")
    same_source = F.col("source").eqNullSafe(F.col("same_source"))
    rows = groups.join(_sent(places), same_source)
    rows = rows.withColumn("lot", _lot(F.col("order"), F.col("lots")))
    room = F.col("target") - F.col("whole") * F.col("source_size")
    columns = ["source", "lot", "order", "size", "copies", "room", "longest"]
    found = _dealt(rows.withColumns({"room": room, "longest": F.lit(NO_LIMIT)}).select(*columns)).checkpoint()
    dealt = found
    while True:
        short = dealt.join(places, same_source).where(F.col("left") > CLOSE * F.col("target"))
        short = short.select(
            F.col("source").alias("open_source"),
            F.col("left").alias("room"),
            F.col("lot").alias("after"),
            F.floor("left").alias("longest"),
        )
        if short.isEmpty():
            break
        waiting = rows.join(_sent(short), F.col("source").eqNullSafe(F.col("open_source")))
        waiting = waiting.where("lot > after and size <= longest").select(*columns)
        if waiting.where("size > 0").isEmpty():
            break
        dealt = _dealt(waiting).checkpoint()
        found = found.unionByName(dealt)
    return found.drop("left")


def _sent(sources: DataFrame) -> DataFrame:
    """A table with one row per source, marked for broadcast if it is small."""
    return F.broadcast(sources) if sources.count() <= SENT_SOURCES else sources


def _dealt(waiting: DataFrame) -> DataFrame:
    """The lots that the room of their source takes, whole or, for the last one, in part.

    left is the room that remains after a source's last lot, null for the others.
    """
    lots = waiting.groupBy("source", "lot").agg(
        F.sum(F.col("size") * F.col("copies")).alias("lot_size"),
        F.first("room").alias("rest"),
        F.first("longest").alias("limit"),
    )
    earlier = Window.partitionBy("source").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.coalesce(F.sum("lot_size").over(earlier), F.lit(0))
    lots = lots.withColumn("open", room).where("open > 0")
    nothing = F.struct(
        F.col("open").alias("room"),
        F.array().cast("array<bigint>").alias("taken"),
        F.array().cast("array<struct<order:bigint,copies:bigint>>").alias("partly"),
    )
    full = lots.where("open >= lot_size").select(
        "source", "lot", "limit", nothing["taken"].alias("taken"), nothing["partly"].alias("partly"),
        F.lit(None).cast("double").alias("left"),
    )
    last = lots.where("open < lot_size")
    last = last.select(F.col("source").alias("last_source"), F.col("lot").alias("last_lot"), "open")
    same = F.col("source").eqNullSafe(F.col("last_source")) & (F.col("lot") == F.col("last_lot"))
    items = F.sort_array(F.collect_list(F.struct("order", "size", "copies"))).alias("items")
    last = waiting.join(last, same).groupBy("source", "lot").agg(items, F.first("open").alias("open"))
    filled = last.select("source", "lot", F.aggregate("items", nothing, _take).alias("filled"))
    return full.unionByName(
        filled.select(
            "source", "lot", F.lit(-1).cast("long").alias("limit"), "filled.taken", "filled.partly",
            F.col("filled.room").alias("left"),
        )
    )


def _take(state: Column, item: Column) -> Column:
    """Take as many copies of an item as the room holds."""
    fitting = F.when(item["size"] > 0, F.floor(state["room"] / item["size"])).otherwise(item["copies"])
    copies = F.least(item["copies"], fitting)
    part = F.struct(item["order"].alias("order"), copies.alias("copies"))
    every, some = copies == item["copies"], (copies > 0) & (copies < item["copies"])
    return F.struct(
        (state["room"] - copies * item["size"]).alias("room"),
        F.when(every, F.concat(state["taken"], F.array(item["order"]))).otherwise(state["taken"]).alias("taken"),
        F.when(some, F.concat(state["partly"], F.array(part))).otherwise(state["partly"]).alias("partly"),
    )


def _with_fitting_copies(mixed: DataFrame, mix_col: str) -> DataFrame:
    """Equal rows, of which only the first _fitting.copies are taken once more.

    They are numbered within the task that read them, and then by the counts of
    the tasks before, so no task has to hold all rows of a large group.
    """
    place = F.monotonically_increasing_id()
    rows = mixed.withColumn("_place", place).withColumn("_task", F.shiftright("_place", 33)).checkpoint()
    group = F.col("_fitting.order").alias("_group")
    tasks = rows.groupBy(group, F.col("_task").alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("_fitting.order", "_task").orderBy("_place"))
    rows = rows.withColumn("_number", within)
    rows = rows.join(tasks, (F.col("_fitting.order") == F.col("_group")) & (F.col("_task") == F.col("_part")))
    once_more = (F.col("_number") + F.col("_before") <= F.col("_fitting.copies")).cast("long")
    times = F.col(mix_col)["times"] + once_more
    names = [name for name in mixed.columns if name not in (mix_col, "_fitting")]
    return rows.select(*names, F.col(mix_col).withField("times", times).alias(mix_col))


def mixed_rows(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mix itself: every row of docs as often as mix_sources takes it, columns unchanged."""
    mixed = mix_sources(docs, size, mix_col="_mix", **options).where("_mix.times > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("_mix.times"))).alias("_copy")
    return mixed.select(*[mixed[name] for name in docs.columns], copies).drop("_copy")
