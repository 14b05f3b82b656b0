"""Mixing sources to target weights by pivotal rounding.

A source that should contribute 1.4 times its words wants 1.4 copies of each of
its documents. The whole copies are certain; the fractional ones are rounded by
the pivotal method. Two documents of a source meet, and words move from one's
fraction to the other's until one fraction is 0 or 1. The other goes on to meet
the next document. Which way the words move is drawn so that every document
keeps its expected number of copies, and each meeting keeps the expected words.

Documents meet in blocks of bounded size. Each block leaves one document with a
fraction, and these meet again in blocks, level by level, until every source has
a single one left, which takes the nearer whole number. So a source's words miss
its target by at most half of one document, and the work of a source of any size
is spread out.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.storage import row_key, stored, with_small

BLOCK = 256
MOST_COPIES = 3
UNIT = ("row_key", "doc_id", "size", "whole", "part")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words that each source should contribute: ``source``, ``source_size``, ``target``.

    Sources ordered by code point, null last, get the ``weights`` in turn, and
    share the words of all sources by weight. A source gives at most three
    times what it has; the excess goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    )
    # Sources reach their limit in order of limit / weight. Once the first k have, each unit of weight of
    # the others gets (all words - limits of the first k) / (their weight). The true share is the largest of these.
    ranked = table.withColumn("limit", F.col("source_size") * float(MOST_COPIES))
    earlier = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before("limit")) / (F.sum("weight").over(everything) - before("weight"))
    ranked = ranked.withColumn("level", level)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _chance(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def _meet(state: Column, new: Column) -> Column:
    """One step of the pivotal method: ``state.open`` meets ``new``; one of them is settled."""
    old = state["open"]
    give = F.least(old["size"] * old["part"], new["size"] * (1 - new["part"]))
    take = F.least(new["size"] * new["part"], old["size"] * (1 - old["part"]))
    gives = _chance(old["row_key"], new["row_key"]) * (give + take) < take
    moved = F.when(gives, -give).otherwise(take)
    old_part = old["part"] + moved / old["size"]
    new_part = new["part"] - moved / new["size"]
    # The words moved are what settles one of the two; compare them with what would settle the old one.
    old_settled = F.when(gives, old["size"] * old["part"] <= give).otherwise(old["size"] * (1 - old["part"]) <= take)
    settled = F.when(old_settled, old.withField("part", F.round(old_part))).otherwise(
        new.withField("part", F.round(new_part))
    )
    left = F.when(old_settled, new.withField("part", new_part)).otherwise(old.withField("part", old_part))
    return F.struct(left.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))


def _round_blocks(units: DataFrame) -> DataFrame:
    """Run the pivotal method in every block; ``open`` marks the one unit of a block that keeps a fraction."""
    blocks = units.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct(*UNIT))).alias("units"))
    start = F.struct(F.element_at("units", 1).alias("open"), F.slice("units", 1, 0).alias("settled"))
    end = F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, _meet)
    rows = blocks.select("source", "block", end.alias("end")).select(
        "source",
        "block",
        F.inline(
            F.concat(
                F.transform("end.settled", lambda u: F.struct(u.alias("unit"), F.lit(False).alias("open"))),
                F.array(F.struct(F.col("end.open").alias("unit"), F.lit(True).alias("open"))),
            )
        ),
    )
    return rows.select("source", "block", "unit.*", "open")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    seed: int = 11,
) -> DataFrame:
    """How often each document goes into the mix, so that every source's words come near its target.

    Returns a row for every input row: ``doc_id``, ``size`` (words; 0 for a null
    text), ``source_size``, ``target``, ``copies`` (0 to 3) and ``row_key``, a
    hash of id and text. Null is a source of its own. Documents without words
    are taken as often as their source's rate says, rounded. The same rows and
    seed give the same copies, however they are partitioned.
    """
    text, id_ = F.col(text_col), F.col(id_col).cast("long")
    sizes = stored(
        docs.select(
            id_.alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(text).alias("size"),
            row_key(id_, text).alias("row_key"),
        ),
        "mixing-sizes",
    )
    targets = stored(
        source_targets(sizes, weights).join(
            sizes.groupBy(F.col("source").alias("of")).count(), F.col("source").eqNullSafe(F.col("of"))
        ),
        "mixing-targets",
    ).drop("of")
    counts = F.col("source").eqNullSafe(F.col("of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    planned = (
        with_small(sizes, targets.withColumnRenamed("source", "of"), counts)
        .withColumn("rate", F.least(rate, F.lit(float(MOST_COPIES))))
        .withColumns({"whole": F.floor("rate"), "part": F.col("rate") - F.floor("rate")})
    )
    split = (F.col("size") > 0) & F.col("part").between(1e-9, 1 - 1e-9)
    blocks = F.ceil(F.col("count") / BLOCK)
    block = F.pmod(F.xxhash64("row_key", F.lit(seed)), blocks)
    units = planned.filter(split).select("source", block.alias("block"), *UNIT)
    done = [planned.filter(~split).select("source", *UNIT)]
    level = targets.agg(F.max(blocks)).first()[0] or 0
    while level:
        rounded = stored(_round_blocks(units), "mixing-rounded")
        done.append(rounded.filter("not open").select("source", *UNIT))
        units = rounded.filter("open").withColumn("block", F.floor(F.col("block") / BLOCK)).drop("open")
        level = 0 if level == 1 else -(-level // BLOCK)
    done.append(units.select("source", *UNIT))
    return with_small(reduce(DataFrame.union, done), targets.withColumnRenamed("source", "of"), counts).select(
        "doc_id",
        F.col("size").cast("long").alias("size"),
        "source_size",
        "target",
        (F.col("whole") + F.round("part")).cast("long").alias("copies"),
        "row_key",
    )
