"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per source, and the sources' roots those of a last tree.
Trees are built level by level. The first node of every run asks for its siblings by their
computed places, an equijoin of the level with itself, and emits the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.tables import new_store
from ledgerframe.operators.keys import assign_keys
from ledgerframe.sources.store import TableStore

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of all parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(values: dict[str, Column]) -> Column:
    """The digest of a row: `-` for a null, else the value's length in bytes, `:` and the value."""
    texts = [v.cast("string") for v in values.values()]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _run(place: Column) -> Column:
    return F.floor(place / FANOUT).cast("long")


def join_siblings(nodes: DataFrame) -> DataFrame:
    """One row for each run of FANOUT neighbours in a tree: tree, run, size (nodes of this
    level) and `digests` in order. `nodes` has tree, place (from 0), size and digest."""
    asked = (nodes.where(F.col("place") % FANOUT == 0)
             .select("tree", "size", F.explode(F.sequence("place", F.least(F.col("place") + FANOUT, "size") - 1)).alias("place")))
    met = asked.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
    return (met.groupBy("tree", _run(F.col("place")).alias("run"), "size")
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("met"))
            .select("tree", "run", "size", F.col("met.digest").alias("digests")))


def build_trees(store: TableStore, leaves: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame]]:
    """The roots (tree, digest) of all trees and the runs of each level, leaves first.

    A level has a sixteenth of the rows below it. Trees whose root is found take no part in
    higher levels. The number of levels follows from the largest tree.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, roots, levels = leaves.select("tree", "place", "size", "digest"), [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        if largest <= 1:
            return reduce(DataFrame.unionByName, roots), levels
        levels.append(store.write(join_siblings(nodes.where("size > 1")), f"{name}_{len(levels)}"))
        nodes = levels[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FANOUT).cast("long").alias("size"),
                                  digest(F.array_join("digests", "")).alias("digest"))
        largest = -(-largest // FANOUT)


def _step(digests: Column, slot: Column) -> Column:
    """The siblings before and after the node in `slot` of a run, each as one text."""
    return F.array(F.struct(F.array_join(F.slice(digests, F.lit(1), slot), "").alias("left"),
                            F.array_join(F.slice(digests, slot + 2, F.lit(FANOUT)), "").alias("right")))


def run_paths(store: TableStore, roots: DataFrame, levels: list[DataFrame], name: str) -> DataFrame:
    """What each run of leaves needs for the proofs of its members: tree, run, digests and
    `path`, the siblings on every level above. `roots` has tree, height and the path above the
    root. Paths are handed down from run to run, so only runs, never leaves, are shuffled with them."""
    above = roots.select("tree", F.lit(0).cast("long").alias("place"), "height", "path")
    for level in range(len(levels) - 1, -1, -1):
        here = above.where(F.col("height") == level + 1)
        if level + 1 < len(levels):
            slots = F.sequence(F.lit(0), F.size("digests") - 1)
            lower = (upper.select("tree", "run", "digests", "path", F.explode(slots).alias("slot"))
                     .select("tree", (F.col("run") * FANOUT + F.col("slot")).alias("place"),
                             F.concat(_step(F.col("digests"), F.col("slot")), "path").alias("path")))
            here = here.drop("height").unionByName(lower)
        upper = store.write(levels[level].select("tree", "run", "digests").join(
            here.select("tree", F.col("place").alias("run"), "path"), ["tree", "run"]), f"{name}_{level}")
    return upper


def number_leaves(store: TableStore, docs: DataFrame) -> DataFrame:
    """Leaves with their tree (the number of its first leaf, so trees ascend by source), place and size."""
    own = {name: F.col(name) for name in FIELDS}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lower = own | {"text": F.translate("text", CAPITALS, SMALL)}
    rows = store.write(docs.select("doc_id", "source", leaf_digest(own).alias("digest"),
                                   F.when(tampered, leaf_digest(lower)).alias("tampered")), "leaves")
    placed = assign_keys(rows, ["source", "doc_id", "digest"], "number")
    trees = placed.groupBy(F.col("source").alias("_source")).agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    return store.write(placed.join(trees, F.col("source").eqNullSafe(F.col("_source")))
                       .withColumn("place", F.col("number") - F.col("tree"))
                       .select("doc_id", "digest", "tampered", "tree", "place", "size"), "numbered")


def dataset_manifest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    A leaf is the digest of doc_id, source, lang, n_chars and text; extra columns don't count.
    Per source, leaves in order of doc_id are joined sixteen at a time until one node is left,
    the subroot; the subroots in order of source give the root in the same way. The proof is the
    digest of all siblings on the way to the root. For a fixed fifth of the rows, chosen by a hash
    of the id, the text is lower-cased first, to show what the proof tells of a changed row:
    `folded_root` is worked out from that leaf and the siblings, and `verified` says whether it is
    the root. Null sources form a tree of their own and come first, as do null ids, whose rows
    stay unchanged; rows of equal source and id are ordered by their leaves. No rows, no manifest.
    """
    store = new_store(spark, "manifest")
    leaves = number_leaves(store, docs)
    subroots, levels = build_trees(store, leaves, "level")
    subroots = store.write(subroots, "subroots")
    ordered = assign_keys(subroots, ["tree"], "number")
    total = subroots.agg(F.count(F.lit(1))).scalar()
    sources = store.write(ordered.select("tree", "height", "digest", (F.col("number") - 1).alias("place"), total.alias("size")), "sources")
    top, top_levels = build_trees(store, sources.select(F.lit(0).cast("long").alias("tree"), "place", "size", "digest"), "top_level")
    top = store.write(top, "top")
    root = top.agg(F.first("digest")).scalar()

    def with_path(members: DataFrame, paths: DataFrame | None, direct: DataFrame) -> DataFrame:
        """Members of runs with the siblings on all levels; a tree of one leaf has only the path above it."""
        if paths is None:
            return direct
        slot = (F.col("place") % FANOUT).cast("int")
        return (members.where("size > 1").withColumn("run", _run(F.col("place"))).join(paths, ["tree", "run"])
                .withColumn("path", F.concat(_step(F.col("digests"), slot), "path")).drop("run", "digests")
                .unionByName(direct))

    nothing = F.array().cast(PATH)
    upper = run_paths(store, top.select("tree", "height", nothing.alias("path")), top_levels, "top_path") if top_levels else None
    members = sources.select(F.lit(0).cast("long").alias("tree"), "place", "size", "height", "digest", F.col("tree").alias("source_tree"))
    sources = store.write(with_path(members, upper, members.where("size = 1").withColumn("path", nothing))
                          .select(F.col("source_tree").alias("tree"), "height", F.col("digest").alias("subroot"), "path"), "source_paths")
    lower = run_paths(store, sources, levels, "path") if levels else None
    leaves = leaves.join(sources.select("tree", "subroot"), "tree")  # while rows are narrow
    direct = leaves.where("size = 1").join(sources.select("tree", "path"), "tree").select(*leaves.columns, "path")
    proved = with_path(leaves, lower, direct)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = F.aggregate("path", F.coalesce("tampered", "digest"), lambda node, step: digest(step["left"], node, step["right"]))
    return (proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"),
                          digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def dataset_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents with a check of every proof."""
    return dataset_manifest(spark, spark.read.parquet(f"{folder}/documents.parquet"))
