"""Mix sources to target weights by choosing how often each document is taken.

Every document of a source should be taken target / size times. The whole part is certain; the fraction is rounded by the
pivotal method. Two documents at a time, words are moved at random from one fraction to the other until one of the two is 0
or 1, so that the sum over both stays as it was and each keeps its expected value. The one left over goes on to the next
document. This runs in blocks of some dozen documents in parallel; what the blocks leave over meets in new blocks, level by
level, until each source has one fraction left. That one is rounded to the nearer side. If it belongs to a long document, the
source is then off its target by up to half of that document; a few others, each about half as long as what is missing at
that point, are rounded the other way to make up for it.

Everything is a DataFrame operation, and random numbers come from hashes, so a repeated run takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hospflow.llm.expressions import let, word_count
from hospflow.llm.tables import stored

#: Documents that one block rounds on average.
_BLOCK = 64
MOST_COPIES = 3


def source_targets(sizes: DataFrame, *, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = MOST_COPIES) -> DataFrame:
    """Add `target` to rows of `source` and `source_size`: words to take, in all as many as there are.

    Sources in order of their code points, null last, take the weights in turn. No target exceeds `most_copies` times the
    source; what that cuts off goes to the others by weight. There is one row per source, so this table is small.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn("limit", F.col("source_size") * float(most_copies))
    # All sources below their limit get the same multiple of their weight. Sources reach their limits in order of limit / weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    multiple = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("multiple", multiple).withColumn("place", F.row_number().over(by_limit))
    below = F.col("multiple") * F.col("weight") <= F.col("limit")
    level = F.min(F.when(below, F.struct("place", "multiple"))).over(everything)["multiple"]
    return rows.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def _chance(*columns: Column) -> Column:
    """An even random number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def _meet(state: Column, other: Column) -> Column:
    """Move words between the document carried so far and the next one until one of their fractions is 0 or 1."""
    held = state["held"]
    give = F.least(held["part"] * held["size"], (1 - other["part"]) * other["size"])
    take = F.least(other["part"] * other["size"], (1 - held["part"]) * held["size"])

    def settle(move: Column) -> Column:
        # Each direction is as likely as the other is long; that keeps the expected values.
        gives = _chance(held["mark"], other["mark"]) * (move["give"] + move["take"]) < move["take"]
        empties = F.when(gives, held["part"] * held["size"] <= move["give"]).otherwise(other["part"] * other["size"] <= move["take"])
        held_done = gives == empties
        words = F.when(gives, move["give"]).otherwise(-move["take"])
        left = F.when(held_done, other["part"] + words / other["size"]).otherwise(held["part"] - words / held["size"])
        stays = F.when(held_done, other).otherwise(held)
        return F.struct(
            _unit(stays, F.greatest(F.lit(0.0), F.least(F.lit(1.0), left))).alias("held"),
            F.array_append(state["done"], _unit(F.when(held_done, held).otherwise(other), F.when(empties, F.lit(0.0)).otherwise(F.lit(1.0)))).alias("done"))

    return let(F.struct(give.alias("give"), take.alias("take")), settle)


def _unit(unit: Column, part: Column) -> Column:
    return F.struct(unit["mark"].alias("mark"), unit["item"].alias("item"), unit["size"].alias("size"), part.alias("part"))


def _round_blocks(units: DataFrame, level: int) -> DataFrame:
    """Per block: `done`, the documents whose fraction became 0 or 1, and `held`, the one left over."""
    blocks = units.groupBy("source").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks")).withColumnRenamed("source", "of")
    placed = units.join(blocks, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", F.pmod(F.xxhash64("mark", F.lit(level)), F.col("blocks")))
    lists = placed.groupBy("source", "block", "blocks").agg(F.array_sort(F.collect_list(F.struct("mark", "item", "size", "part"))).alias("units"))
    folded = let(F.col("units"), lambda found: F.aggregate(
        F.slice(found, F.lit(2), F.size(found)), F.struct(found[0].alias("held"), F.slice(found, 1, 0).alias("done")), _meet))
    return lists.select("source", "blocks", folded.alias("out")).select("source", "blocks", "out.*")


def _settle(rounded: DataFrame) -> DataFrame:
    """Round a few documents of each source the other way, so that its words come as near the target as short documents allow.

    Up to eight documents of every eighth of an octave in length stand by, of those rounded up and of those rounded down
    alike, so a source has some hundred candidates however large it is. Going from long to short, each that fits into what is left of
    the difference is turned.
    """
    open_part = F.col("open") & (F.col("size") > 0)
    up = F.when(open_part, F.col("part") == 1)
    length = F.floor(F.log2("size") * 8) * 8 + F.pmod("mark", F.lit(8))
    taken = F.when(F.col("size") > 0, F.col("size") * (F.col("item.certain") + F.col("part"))).otherwise(0.0)
    classes = rounded.groupBy("source", up.alias("up"), F.when(open_part, length).alias("length")).agg(
        F.sum(taken).alias("taken"), F.max("item.target").alias("target"),
        F.min(F.when(open_part, F.struct("mark", "size"))).alias("one"))
    # Words that the source gains by rounding the candidate the other way.
    gain = F.when(F.col("up"), -F.col("one.size")).otherwise(F.col("one.size"))
    candidate = F.when(F.col("one").isNotNull(), F.struct(F.abs(gain).alias("size"), gain.alias("gain"), F.col("one.mark").alias("mark")))
    sources = classes.groupBy("source").agg((F.max("target") - F.sum("taken")).alias("missing"), F.sort_array(F.collect_list(candidate), asc=False).alias("candidates"))

    def turn(state: Column, one: Column) -> Column:
        fits = (one["gain"] * state["left"] > 0) & (one["size"] <= F.abs(state["left"]))
        return F.when(fits, F.struct((state["left"] - one["gain"]).alias("left"), F.array_append(state["turned"], one["mark"]).alias("turned"))).otherwise(state)

    start = F.struct(F.col("missing").alias("left"), F.array().cast("array<bigint>").alias("turned"))
    turned = sources.select(F.col("source").alias("of"), F.explode(F.aggregate("candidates", start, turn)["turned"]).alias("turned"))
    same = (F.col("mark") == F.col("turned")) & F.col("source").eqNullSafe(F.col("of"))
    part = F.when(F.col("turned").isNotNull(), 1 - F.col("part")).otherwise(F.col("part"))
    return rounded.join(turned, same, "left").withColumn("part", part).drop("of", "turned")


def plan_copies(items: DataFrame, *, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = MOST_COPIES) -> DataFrame:
    """How often to take each item: rows of `item`, `source` and `size` (words) get `source_size`, `target` and `copies`.

    Repeated rows are items of their own. Items without words are not taken. An empty table gives an empty result.
    """
    counted = items.groupBy("item", "source", "size").agg(F.count("*").alias("n"))
    each = counted.select("item", "source", "size", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("turn"))
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights=weights, most_copies=most_copies), "source-targets")
    times = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most_copies)))
    joined = each.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("times", times)
    whole = stored(joined.select(F.xxhash64("item", "size", "turn").alias("mark"), F.struct("item", "source_size", "target", F.floor("times").alias("certain")).alias("item"), "source", F.col("size").cast("double").alias("size"), (F.col("times") - F.floor("times")).alias("part")), "mix-items")

    open_part = (F.col("part") > 0) & (F.col("size") > 0)
    done = [whole.where(~open_part).select("source", "mark", "item", "size", F.lit(0.0).alias("part"), F.lit(False).alias("open"))]
    units, level = whole.where(open_part), 0
    while True:
        folded = stored(_round_blocks(units, level), "mix-blocks")
        done.append(folded.select("source", F.inline("done"), F.lit(True).alias("open")))
        units, level = folded.select("source", "held.*"), level + 1
        if folded.where("blocks > 1").isEmpty():
            break
    done.append(units.withColumn("part", F.when(F.col("part") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))).withColumn("open", F.lit(True)))
    rounded = done[0]
    for part in done[1:]:
        rounded = rounded.unionByName(part)
    copies = F.when(F.col("size") > 0, F.col("item.certain") + F.col("part")).otherwise(F.lit(0)).cast("int")
    return _settle(rounded).select("item.item", "source", F.col("size").cast("long").alias("size"), "item.source_size", "item.target", copies.alias("copies"))


def mix(docs: DataFrame, *, source: str = "source", text: str = "text", weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The documents as often as `plan_copies` takes them, each copy a row with all columns of the document.

    The size of a document is its number of words; null and empty texts have none and are never taken.
    """
    key = F.xxhash64(*[F.struct(F.col(f"`{name}`")) for name in docs.columns])
    rows = docs.select(key.alias("item"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    plan = plan_copies(rows, weights=weights).groupBy("item").agg(F.sum("copies").alias("copies"), F.count("*").alias("n")).where("copies > 0")
    # Equal rows share what was planned for them as evenly as whole numbers allow.
    turn = F.row_number().over(Window.partitionBy("item").orderBy("item"))
    joined = docs.select(key.alias("item"), F.struct(*[f"`{name}`" for name in docs.columns]).alias("row")).join(plan, "item")
    share = F.floor(F.col("copies") * F.col("turn") / F.col("n")) - F.floor(F.col("copies") * (F.col("turn") - 1) / F.col("n"))
    return joined.withColumn("turn", turn).select("row", F.explode(F.array_repeat(F.lit(1), share.cast("int")))).select("row.*")
