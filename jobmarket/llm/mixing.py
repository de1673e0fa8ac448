"""Mixing of sources to target weights by packed blocks.

The words of a source form one stream that is cut into blocks of fixed length. Every output
shard draws how many blocks it takes from each source (a multinomial draw). The draws of a
source are numbered through all shards, a pseudorandom permutation maps the numbers to block
indexes, and a join by index fetches the blocks. A source is so gone through evenly: no block
is taken a second time before all were taken once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.common import WORD, document_key, running_total, stored, text_of

KEY = ["key_a", "key_b"]
TURNS_PER_TASK = 50_000


@dataclass(frozen=True)
class Recipe:
    """What a mix aims at.

    weights: of the sources in code-point order, null last, repeating.
    share: words of the mix as a multiple of all words.
    most: words taken from a source, and from each document, as a multiple of its size.
    block_words: length of a block. shard_blocks: blocks in an output shard.
    """

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most: int = 2
    block_words: int = 128
    shard_blocks: int = 4096
    seed: int = 29
    rounds: int = 24


def place_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """One narrow row per document with its words' place in the stream of its source."""
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), *document_key(id_col, text_col), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size")), "mix-sizes")
    sized = sized.withColumn("stream", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    return stored(running_total(sized, "stream", [*KEY, "size"], F.col("size"), "start"), "mix-placed")


def source_targets(placed: DataFrame, recipe: Recipe) -> DataFrame:
    """One row per source, few enough to broadcast: size, target in words, number of blocks and blocks to take.

    Words are shared by weight. A source that would pass ``most`` times its size stops there
    and the others share the excess. Sorted by limit over weight, the sources that stop come
    first; the level of the rest is what is left over their weights.
    """
    everything = Window.partitionBy(F.lit(0))  # one row per source
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(w)) for w in recipe.weights])
    sources = (placed.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(recipe.weights)))
               .withColumn("limit", F.col("source_size") * float(recipe.most))
               .withColumn("ratio", F.col("limit") / F.col("weight")))
    by_ratio = everything.orderBy("ratio", "stream")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * recipe.share
    level = (total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levelled = (sources.withColumn("level", level)
                .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "stream", "level")))
                            .over(everything)["level"]))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    blocks = F.ceil(F.col("source_size") / recipe.block_words)
    return (levelled.withColumn("target", target).withColumn("blocks", blocks)
            .withColumn("quota", F.coalesce(F.round(F.try_divide(F.col("target") * F.col("blocks"), F.col("source_size"))),
                                            F.lit(0)).cast("long"))
            .select("stream", "source_size", "target", "blocks", "quota"))


def unit(*columns: Column) -> Column:
    """Uniform in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def permuted(index: Column, size: Column, rounds: int, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1 at ``index``, by the swap-or-not shuffle.

    Each round pairs every index with another and swaps the pair or not by a hash of the pair.
    """
    def step(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - x, size)
        swap = F.pmod(F.xxhash64(F.greatest(x, partner), turn, *seed), F.lit(2)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, step)


def draw_blocks(targets: DataFrame, recipe: Recipe) -> DataFrame:
    """The blocks of the mix: ``shard, stream, block, turn``, one row for each time it is taken.

    The shards' draws sum to about the quota of a source. What a source was drawn too often
    goes to the sources drawn too rarely, so every quota is met.
    """
    spark = targets.sparkSession
    running = Window.partitionBy(F.lit(0)).orderBy("stream").rowsBetween(Window.unboundedPreceding, -1)  # one row per source
    shares = (targets.filter("quota > 0").withColumn("low", F.coalesce(F.sum("quota").over(running), F.lit(0)))
              .withColumn("high", F.col("low") + F.col("quota")))
    total = shares.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]

    # Each draw falls on a point below the total and so on a source. Cells turn this into an equi-join.
    cell = max(1, total // 1024)
    ranges = shares.select("stream", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))).alias("cell"))
    points = spark.range(total).select(
        F.floor(F.col("id") / recipe.shard_blocks).alias("shard"),
        F.least(F.floor(unit(F.col("id"), F.lit(recipe.seed)) * total), F.lit(total - 1)).alias("point"))
    counts = stored(points.withColumn("cell", F.floor(F.col("point") / cell)).join(ranges, "cell")
                    .filter("point >= low and point < high").groupBy("shard", "stream").count(), "mix-draws")

    drawn = counts.groupBy("stream").agg(F.sum("count").alias("drawn"))
    settled = (shares.join(drawn, "stream", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
               .withColumn("over", F.greatest(F.col("drawn") - F.col("quota"), F.lit(0)))
               .withColumn("under", F.greatest(F.col("quota") - F.col("drawn"), F.lit(0)))
               .withColumn("over_start", F.coalesce(F.sum("over").over(running), F.lit(0)))
               .withColumn("under_start", F.coalesce(F.sum("under").over(running), F.lit(0))))
    through = Window.partitionBy("stream").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    numbered = (counts.withColumn("first", F.coalesce(F.sum("count").over(through), F.lit(0)))
                .repartition(1 + total // TURNS_PER_TASK, "shard", "stream")
                .select("shard", "stream", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("count") - 1)).alias("turn"))
                .join(F.broadcast(settled.select("stream", "quota", "over_start")), "stream"))
    spare = numbered.filter("turn >= quota").select("shard", (F.col("over_start") + F.col("turn") - F.col("quota")).alias("spare"))
    wanted = (settled.filter("under > 0").select("stream", "drawn", "under_start",
                                                 F.explode(F.sequence(F.lit(0).cast("long"), F.col("under") - 1)).alias("extra"))
              .select("stream", (F.col("under_start") + F.col("extra")).alias("spare"),
                      (F.col("drawn") + F.col("extra")).alias("turn")))
    turns = (numbered.filter("turn < quota").select("shard", "stream", "turn")
             .unionByName(spare.join(wanted, "spare").select("shard", "stream", "turn")))
    lap = F.floor(F.col("turn") / F.col("blocks"))
    return (turns.join(F.broadcast(targets.select("stream", "blocks")), "stream")
            .select("shard", "stream", lap.alias("lap"),
                    permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), recipe.rounds,
                             F.col("stream"), lap, F.lit(recipe.seed)).alias("block")))


def mix_spans(placed: DataFrame, targets: DataFrame, recipe: Recipe) -> DataFrame:
    """What the mix is made of: runs of ``n_words`` words of a document from word ``first`` on.

    Columns: shard, stream, lap (0 for a block's first use), block, key_a, key_b, start, size,
    first, n_words.
    """
    length = recipe.block_words
    low = F.greatest(F.col("start"), F.col("block") * length)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length)
    pieces = (placed.filter("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length),
                                                        F.floor((F.col("start") + F.col("size") - 1) / length))))
              .select(*KEY, "stream", "start", "size", "block", (low - F.col("start")).alias("first"), (high - low).alias("n_words")))
    # Both sides are many times larger than the files they come from, by which Spark would judge whether to broadcast them.
    return draw_blocks(targets, recipe).join(pieces.hint("merge"), ["stream", "block"])


def words_taken(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                recipe: Recipe = Recipe()) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id, size, source_size, target, taken``, one row per document. Null texts are
    empty and are never taken; a null source is a source. An empty table gives an empty result.
    """
    placed = place_documents(docs, id_col, text_col, source_col)
    targets = stored(source_targets(placed, recipe), "mix-targets")
    taken = mix_spans(placed, targets, recipe).groupBy("stream", "start").agg(F.sum("n_words").alias("taken"))
    return (placed.join(taken, ["stream", "start"], "left").join(F.broadcast(targets), "stream")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  recipe: Recipe = Recipe()) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row for each time words are taken.

    A document that is taken whole keeps its text as it is. Of one taken in part the row holds
    the blocks' words in their order, with the white space before them. Rows that repeat id and
    text are taken alike.
    """
    placed = place_documents(docs, id_col, text_col, source_col)
    targets = stored(source_targets(placed, recipe), "mix-targets")
    spans = (mix_spans(placed, targets, recipe).groupBy(*KEY, "size", "start", "lap")
             .agg(F.array_sort(F.collect_list(F.struct("first", "n_words"))).alias("spans"))
             .groupBy(*KEY, "size").agg(F.min("start").alias("copy"), F.collect_list(F.struct("start", "spans")).alias("laps")))
    taken = spans.select(*KEY, "size", F.filter("laps", lambda x: x["start"] == F.col("copy")).alias("laps"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    whole = F.aggregate("lap.spans", F.lit(0).cast("long"), lambda n, x: n + x["n_words"]) == F.col("size")
    part = F.array_join(F.flatten(F.transform("lap.spans", lambda x: F.slice(F.col("words"), (x["first"] + 1).cast("int"), x["n_words"].cast("int")))), "")
    rows = docs.select(F.struct("*").alias("row"), *document_key(id_col, text_col), text_of(text_col).alias("text"))
    laps = rows.join(taken, KEY).withColumn("words", words).withColumn("lap", F.explode("laps"))
    text = F.when(whole, F.col("text")).otherwise(part)
    return laps.select(F.col("row").withField(f"`{text_col}`", text).alias("row")).select("row.*")
