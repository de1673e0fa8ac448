"""Merkle manifests: digests that prove which rows a dataset holds.

Every row has a digest, its leaf. The leaves of a group (a source, say) stand in the order of their
ids, and every three neighbours have a parent, whose digest is that of theirs put together. So it goes
on up to one digest for the group, and in the same way over all groups to the root. The manifest keeps
a record for each digest: its children. Whoever knows the root can check a single row with the few
digests beside its path; a changed, missing or added row gives another root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.common import stored

FAN = 3


@dataclass
class Manifest:
    """The nodes by height, leaves first: of the groups' trees, and of the tree over the groups.

    Nodes are ``tree, place, size, digest`` and, above the leaves, ``children``. ``size`` is the number
    of nodes of that tree at that height. The leaves also hold the columns that the caller carries.
    """

    groups: list[DataFrame]
    top: list[DataFrame]
    carried: list[str]

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset; none for an empty one."""
        row = self.top[-1].select("digest").first()
        return row.digest if row else None


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value, or a dash for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each leaf's ``place`` in its tree, from 0, and the tree's ``size``.

    All rows are sorted by ranges of ``tree`` and ``order``. A tree may spread over many ranges, so
    no task sees a whole one; its places go on from range to range.
    """
    ranges = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    starts = (ranges.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
              .select("tree", "_range", F.sum("_n").over(tree).alias("size"),
                      (F.sum("_n").over(tree.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift")))
    return (ranges.join(starts, ["tree", "_range"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_range", "_shift"))


def grown(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, one table for each height; trees that have their root stop there."""
    levels = [stored(leaves, "manifest-leaves")]
    widest = levels[0].agg(F.max("size")).first()[0] or 1
    while widest > 1:
        place = F.floor(F.col("place") / FAN)
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        parents = (levels[-1].filter("size > 1").groupBy("tree", place.alias("place"))
                   .agg(F.ceil(F.first("size") / FAN).alias("size"), children.alias("children"))
                   .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        levels.append(stored(parents, "manifest-nodes"))
        widest = -(-widest // FAN)
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, height, digest`` of the root of every tree."""
    found = [level.filter("size = 1").select("tree", F.lit(height).alias("height"), "digest") for height, level in enumerate(levels)]
    while len(found) > 1:
        found = [a.unionByName(b) for a, b in zip(found[::2], found[1::2])] + found[len(found) // 2 * 2:]
    return found[0]


def build(docs: DataFrame, digest: Column, group_col: str = "source", id_col: str = "doc_id",
          carry: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``docs``: trees of rows for each ``group_col``, ordered by ``id_col``.

    ``digest`` is the leaf of a row, an expression over ``docs`` such as ``row_digest``. ``carry``
    adds further expressions that ``proofs`` then returns. Groups are ordered by code point; a null
    group comes first, as does a null id. Rows with equal ids are ordered by digest. An empty table has
    no root.
    """
    carry = carry or {}
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(group.alias("tree"), F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), digest.alias("digest"),
                                *[value.alias(f"carried_{name}") for name, value in carry.items()]), "manifest-rows")
    groups = grown(placed(leaves, ["_id", "digest", "_row"]).drop("_row"))
    over = tops(groups).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "height", "digest")
    return Manifest(groups, grown(placed(over, ["group"])), list(carry))


def beside(children: Column, digit: Column) -> Column:
    """What stands before and after the child that was taken, each put together."""
    return F.struct(F.array_join(F.slice(children, 1, digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, FAN), "").alias("after"))


def descend(levels: list[DataFrame], starts: DataFrame, wanted: DataFrame, few: bool = False) -> DataFrame:
    """``wanted`` leaves with their ``path`` from the root on: at each node what stands beside the way.

    ``starts`` holds ``tree, height, digest, path`` where the trees are entered. Leaves go down
    together as long as their places share the leading digits to the base ``FAN``, so a node's
    record is read once, however many leaves lie below it. ``few`` leaves out the nodes without a
    wanted leaf below them.
    """
    entered = lambda height: starts.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
    parents = entered(0).select("tree", "place", "path", F.lit(None).cast("array<string>").alias("children"))
    ways = None
    for height in range(len(levels) - 1, 0, -1):
        ways = entered(height) if ways is None else ways.unionByName(entered(height))
        if few:
            asked = wanted.select("tree", F.floor(F.col("place") / FAN ** height).alias("place")).distinct()
            ways = ways.join(asked, ["tree", "place"], "left_semi")
        records = levels[height].select("digest", "children").dropDuplicates(["digest"])
        opened = ways.join(records, "digest").select("tree", "place", "path", "children")
        if height == 1:
            parents = parents.unionByName(opened)
        else:
            ways = (opened.select("*", F.posexplode("children").alias("digit", "digest"))
                    .select("tree", (F.col("place") * FAN + F.col("digit")).alias("place"), "digest",
                            F.concat("path", F.array(beside(F.col("children"), F.col("digit")))).alias("path")))
    last = F.array(beside(F.col("children"), (F.col("place") % FAN).cast("int")))
    return (wanted.withColumn("_parent", F.floor(F.col("place") / FAN))
            .join(parents.withColumnRenamed("place", "_parent"), ["tree", "_parent"])
            .withColumn("path", F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", last)))
            .drop("_parent", "children"))


def proofs(manifest: Manifest, ids: DataFrame | None = None) -> DataFrame:
    """For every row its ``leaf``, its group's ``subroot``, the ``root`` and the ``path`` between them.

    The path goes from the leaf to the root. Each step holds the digests before and after the node
    among its parent's children, put together. ``ids``, a table with one column, restricts the rows.
    Also returns ``id`` and the carried columns.
    """
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = tops(manifest.top).withColumn("path", nothing)
    subroots = stored(descend(manifest.top, root, manifest.top[0])
                      .select(F.col("group").alias("tree"), "height", "digest", "path"), "manifest-subroots")
    wanted = manifest.groups[0]
    if ids is not None:
        asked = ids.select(F.col(ids.columns[0]).alias("_asked")).distinct()
        wanted = stored(wanted.join(asked, F.col("_id").eqNullSafe(F.col("_asked")), "left_semi"), "manifest-wanted")
    leaves = (wanted.withColumnRenamed("digest", "leaf").drop("size")
              .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree"))
    return (descend(manifest.groups, subroots, leaves, few=ids is not None)
            .select(F.col("_id").alias("id"), "leaf", "subroot", F.lit(manifest.root).alias("root"), F.reverse("path").alias("path"),
                    *[F.col(f"carried_{name}").alias(name) for name in manifest.carried]))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests in a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path give; another root than the manifest's shows a changed row."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
