"""Similar documents by the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets become one node; each set gets signatures, of
   which two similar sets share at least one (see `shingles`).
2. Nodes that share signatures form groups of bounded size around the smallest node
   among them, and are linked within their group.
3. Links between groups: the union of all tokens of a group is its row of a token-group
   matrix. A set is compared with the groups it shares a signature with and isn't
   connected to yet. Where too few of its tokens lie in the union, no member can be
   similar, and the group stays closed. The others are opened and compared exactly.
   Sets that share a very common signature, such as a range that holds nothing but a
   widespread passage, are brought together by their rare tokens instead.

Before texts are moved to a group, the parities of its sets tell which of them may have
a similar one there. Most have none, and their texts stay where they are.

A large group of near copies is connected through its smallest node, so the work grows
with its size, not with its number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.components import connected_components
from ledgerframe.llm.shingles import (COUNTERS, PARITY_BITS, first_tokens, long_parity, parity, range_signatures, shingle_sets,
                                      signatures, similar, slots, slots_apart)
from ledgerframe.llm.tables import new_store, with_likely
from ledgerframe.llm.text import flat_bytes, mix, text_blocks
from ledgerframe.sources.store import TableStore

GROUP_SIZE = 128
COMMON = 64  # from so many sets on, a range is too common to bring them together
RANGES_FROM = 90
LINKS = "a long, b long"


def _node(tokens: np.ndarray) -> int:
    """The name of a set: a hash of all its tokens."""
    return int(mix(tokens).sum(dtype=np.uint64).astype(np.int64))


def _token_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many tokens of all documents fall in each of `COUNTERS` slots: a table of
    fixed size, whatever the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for block in text_blocks(batches):
            for tokens in shingle_sets(*flat_bytes(block.column("text")), words):
                np.add.at(counts, slots(tokens), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return counts


def _sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set), the set's parities and its signatures,
    which a task gives for the first of equal sets only.

    From `RANGES_FROM` percent on, ranges of a set hold so many tokens that they seldom
    agree by chance. Below, rare tokens bring fewer sets together. Neither misses a pair.
    """
    counts = _token_counts(docs, words) if percent < RANGES_FROM else None

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def marks(node: int, tokens: np.ndarray) -> np.ndarray:
            if node in seen:
                return np.zeros(0, np.int64)
            seen.add(node)
            found = range_signatures(tokens, percent) if counts is None else signatures(tokens, counts, percent)
            return found.view(np.int64)

        for block in text_blocks(batches):
            sets = shingle_sets(*flat_bytes(block.column("text")), words)
            nodes = [_node(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                pa.array([marks(n, s) for n, s in zip(nodes, sets)], pa.list_(pa.int64())),
                pa.array([parity(s) for s in sets], pa.list_(pa.int64())),
                pa.array([long_parity(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "signatures", "parity", "long_parity"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, signatures array<long>, parity array<long>, long_parity array<long>")


def _share(marks: DataFrame) -> DataFrame:
    """signature, node and pivot (the smallest node with that signature), for signatures
    that several nodes have. Rows pass in order, and only the last pivot is remembered."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            signature, node = (batch.column(k).to_numpy() for k in ("signature", "node"))
            start = np.append(True, signature[1:] != signature[:-1])
            pivots = node[start]
            if last is not None and last[0] == signature[0]:
                pivots = np.append(last[1], pivots[1:])
            pivot = pivots[np.cumsum(start) - 1]
            last = signature[-1], pivot[-1]
            other = node != pivot
            kinds, at = np.unique(signature[other], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(signature[other], kinds)), pa.array(np.append(node[other], pivot[other][at])),
                                              pa.array(np.append(pivot[other], pivot[other][at]))], ["signature", "node", "pivot"])

    return (marks.repartition("signature").sortWithinPartitions("signature", "node")
            .mapInArrow(share, "signature long, node long, pivot long"))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`doc_id` and `text` of the documents in `ids`, and of few others."""
    return with_likely(docs.select("doc_id", "text"), ids).where("likely").drop("likely")


def _may_link(places: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """The rows of `places(pivot, block, role, node, component)` that may be linked in their group.

    Each query (role 1) is compared with the group's members (role 0) of other components, by
    size and parity. These never rule out a similar pair. Rows without such a partner go."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, by_width, told = None, [], None, set()
        for batch in batches:
            chosen = []
            bounds, words = batch.column("long_parity").offsets.to_numpy(), batch.column("long_parity").values.to_numpy()
            columns = (batch.column(k).to_pylist() for k in ("pivot", "block", "role", "node", "component", "n_shingles"))
            for begin, end, pivot, block, role, node, component, size in zip(bounds.tolist(), bounds[1:].tolist(), *columns):
                if (pivot, block) != key:
                    key, members, by_width, told = (pivot, block), [], None, set()
                if role == 0:
                    members.append((node, component, size, words[begin:end].copy()))
                    continue
                if by_width is None:
                    by_width = [(*np.array([m[:3] for m in part], np.int64).T, np.stack([m[3] for m in part]))
                                for width in {len(m[3]) for m in members} for part in [[m for m in members if len(m[3]) == width]]]
                found = False
                for nodes, components, sizes, parities in by_width:
                    fit = np.flatnonzero((components != component) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)))
                    if len(fit):
                        apart = slots_apart(words[begin:end], parities[fit])
                        near = fit[(100 + percent) * apart <= (100 - percent) * (sizes[fit] + size)]
                        found = found or len(near) > 0
                        new = [(n, c) for n, c in zip(nodes[near].tolist(), components[near].tolist()) if n not in told]
                        told.update(n for n, _ in new)
                        chosen += [(pivot, block, 0, n, c) for n, c in new]
                if found:
                    chosen.append((pivot, block, 1, node, component))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in chosen], t) for k, t in enumerate(
                (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["pivot", "block", "role", "node", "component"])

    return (places.join(first.select("node", "n_shingles", "long_parity"), "node").repartition("pivot", "block")
            .sortWithinPartitions("pivot", "block", "role")
            .select("pivot", "block", "role", "node", "component", "n_shingles", "long_parity")
            .mapInArrow(choose, "pivot long, block long, role int, node long, component long"))


def _in_groups(docs: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found in each group of `places(doc_id, pivot, block, role, node, component)`.

    Role 0 rows come first and form the group. Without a known component they are
    compared with each other as they come. Role 1 rows are queries: each is compared
    with the members of other components, if the group's token union allows a match.
    One link to each component is enough, as more would connect nothing new.
    Rows bring their texts, which are shorter than their tokens.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, union = None, {}, None
        for block in text_blocks(batches):
            links = []
            sets = shingle_sets(*flat_bytes(block.column("text")), words)
            for row, tokens in zip(block.drop_columns(["text"]).to_pylist(), sets):
                node, component = row["node"], row["component"]
                if node != _node(tokens):
                    continue  # a doc_id may stand for several texts; only the node's own counts
                if (row["pivot"], row["block"]) != key:
                    key, parts, union = (row["pivot"], row["block"]), {}, None
                if row["role"] == 0 and component is not None:
                    parts.setdefault(component, []).append((node, tokens))
                    continue
                if row["role"] == 1:
                    if union is None:
                        union = np.unique(np.concatenate([t for part in parts.values() for _, t in part]))
                    if 100 * len(np.intersect1d(tokens, union, assume_unique=True)) < percent * len(tokens):
                        continue
                near = {name: hit for name, part in parts.items() if name != component
                        for hit in [next((other for other, t in part if similar(tokens, t, percent)), None)] if hit is not None}
                links += [(node, other) for other in near.values()]
                if row["role"] == 0:
                    parts[node] = [(node, tokens), *(x for name in near for x in parts.pop(name))]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (_texts_of(docs, places).join(places, "doc_id").repartition("pivot", "block")
            .sortWithinPartitions("pivot", "block", "role", "node")
            .select("pivot", "block", "role", "node", "component", "text").mapInArrow(link, LINKS))


def _groups(shared: DataFrame) -> DataFrame:
    """`pivot`, `block` and `node`: every node in the group of the smallest node it shares
    a signature with. That node stands in every block, so blocks connect through it."""
    home = shared.groupBy("node").agg(F.min("pivot").alias("pivot"))
    blocks = home.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / GROUP_SIZE).alias("blocks"))
    own = home.join(blocks, "pivot").select("pivot", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "node")
    return own.union(blocks.select("pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                                   F.col("pivot").alias("node"))).distinct()


def _mixed(known: DataFrame) -> DataFrame:
    """The rows of `known(signature, node, component)` whose signature several components have."""
    mixed = (known.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("signature"))
    return known.join(mixed, "signature", "left_semi")


def _rare_tokens(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """signature, node and `first`: the rare tokens of `nodes(doc_id, node)`, of which similar sets share one.

    Tokens are counted over these sets only, so what they all have in common comes last.
    The shared token is among the `first` ones of the smaller set (see `first_tokens`)."""
    texts = _texts_of(docs, nodes).join(nodes, "doc_id")
    counts = _token_counts(texts, words)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(*flat_bytes(block.column("text")), words)
            # A doc_id may stand for several texts; only the node's own counts.
            own = [(node, signatures(s, counts, percent), first_tokens(len(s), percent))
                   for node, s in zip(block.column("node").to_pylist(), sets) if node == _node(s)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.zeros(0, np.uint64), *[tokens for _, tokens, _ in own]]).view(np.int64)),
                pa.array(np.repeat(np.array([node for node, _, _ in own], np.int64), [len(tokens) for _, tokens, _ in own])),
                pa.array(np.concatenate([np.zeros(0, bool), *[np.arange(len(tokens)) < n for _, tokens, n in own]]))],
                ["signature", "node", "first"])

    return texts.select("text", "node").mapInArrow(mark, "signature long, node long, first boolean")


def _between_groups(store: TableStore, docs: DataFrame, shared: DataFrame, groups: DataFrame, first: DataFrame,
                    components: DataFrame, words: int, percent: int) -> DataFrame:
    """Queries (pivot, block, node, component): nodes and the groups in which they share
    a signature with a node of another component. The smaller component asks.

    If all signatures that two sets share are common, both have rare tokens put in their
    place. So no pair of similar sets is lost, and the many variants of one text that are
    not quite similar don't all meet."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    known = shared.select("signature", "node", F.lit(True).alias("first")).join(components, "node")
    open_rows = store.write(_mixed(known), "mixed")
    common = open_rows.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > COMMON).select("signature")
    common = store.write(common, "common")
    if percent >= RANGES_FROM and not common.isEmpty():
        nodes = open_rows.join(common, "signature", "left_semi").select("node").distinct().join(first.select("node", "doc_id"), "node")
        nodes = store.write(nodes, "of_common")
        rare = store.write(_rare_tokens(docs, nodes, words, percent), "rare").join(components, "node")
        open_rows = open_rows.join(common, "signature", "left_anti").unionByName(_mixed(rare).select(open_rows.columns))
    open_rows = store.write(open_rows.join(sizes, "component"), "asking")
    theirs = store.write(open_rows.join(groups, "node").groupBy(
        "signature", "pivot", "block", F.col("component").alias("theirs"), F.col("size").alias("their_size"))
        .agg(F.bool_or("first").alias("their_first")), "theirs")
    # Near copies share many signatures with the same groups: one of those is enough.
    reach = theirs.groupBy("signature").agg(F.bit_xor(F.xxhash64("pivot", "block", "theirs", "their_first")).alias("reach"), F.count(F.lit(1)).alias("n"))
    one = reach.groupBy("reach", "n").agg(F.min("signature").alias("shown"))
    shown = reach.join(one, ["reach", "n"]).select("signature", "shown")
    asking = open_rows.join(shown, "signature").groupBy("shown", "node", "component", "size").agg(F.bool_or("first").alias("first"))
    # Two sets without a component of their own are told apart by their parities, mostly.
    own = first.select("node", "n_shingles", "parity")
    other = own.toDF("theirs", "their_shingles", "their_parity")
    asking = asking.join(own, "node", "left")
    theirs = theirs.join(shown.select("shown").distinct(), theirs["signature"] == F.col("shown"), "left_semi").join(other, "theirs", "left")
    apart = " + ".join(f"bit_count(parity[{k}] ^ their_parity[{k}])" for k in range(PARITY_BITS // 64))
    # 100 * shared >= percent * (all - shared), with at least `apart` tokens in one set only
    near = (f"their_size > 1 or {100 + percent} * ({apart}) <= {100 - percent} * (n_shingles + their_shingles) and "
            f"{percent} * greatest(n_shingles, their_shingles) <= 100 * least(n_shingles, their_shingles)")
    return (asking.join(theirs.withColumnRenamed("signature", "shown"), "shown")
            .where("(first or their_first) and component != theirs and (size < their_size or size = their_size and component > theirs)")
            .where(near).select("pivot", "block", "node", "component").distinct())


def _of_fitting_size(queries: DataFrame, groups: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """The queries whose group has a range of set sizes that allows a similar set."""
    sizes = first.select("node", "n_shingles")
    spans = groups.join(sizes, "node").groupBy("pivot", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    return (queries.join(sizes, "node").join(spans, ["pivot", "block"])
            .where(f"{percent} * least <= 100 * n_shingles and {percent} * n_shingles <= 100 * most").select(queries.columns))


def link_similar(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles and component_id.

    Two documents are linked when the shingle sets of their whole texts, in words of
    any characters but ASCII white space with A-Z as a-z, are at least `percent` percent
    similar. component_id is the smallest doc_id reachable by links. Null, empty and
    blank texts have no shingles and stand alone. Repeated rows are linked like other
    equal texts. Other columns are ignored.
    """
    store = new_store(spark, "similar-documents")
    sketch = store.write(_sketch(docs, words, percent), "sketch")
    filled = sketch.where("n_shingles > 0")
    first = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                        F.first("parity").alias("parity"), F.first("long_parity").alias("long_parity"))
    shared = store.write(_share(filled.select("node", F.explode("signatures").alias("signature"))), "shared")
    groups = store.write(_groups(shared), "groups")
    first = store.write(first.join(groups, "node", "left_semi"), "first")
    alone = groups.withColumn("component", F.col("node"))
    members = _may_link(alone.withColumn("role", F.lit(0)).unionByName(alone.withColumn("role", F.lit(1))), first, percent)
    members = members.where("role = 0").withColumn("component", F.lit(None).cast("long"))
    members = store.write(members.join(first.select("node", "doc_id"), "node"), "members")
    links = store.write(_in_groups(docs, members, words, percent), "links")
    components = connected_components(store, links, "near")
    everyone = first.select("node").join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    everyone = store.write(everyone, "everyone")
    queries = store.write(_of_fitting_size(_between_groups(
        store, docs, shared, groups, first, everyone, words, percent), groups, first, percent), "queries")
    if not queries.isEmpty():
        asked = groups.join(queries.select("pivot", "block").distinct(), ["pivot", "block"], "left_semi")
        places = asked.join(everyone, "node").withColumn("role", F.lit(0)).unionByName(queries.withColumn("role", F.lit(1)))
        places = store.write(_may_link(places, first, percent).join(first.select("node", "doc_id"), "node"), "places")
        links = links.union(store.write(_in_groups(docs, places, words, percent), "far_links"))
        components = connected_components(store, links, "all")
    named = (sketch.select("doc_id", "n_shingles", "node").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_similar(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs`, all columns, with the smallest doc_id of each group of similar
    documents. Rows that share an id stay or go together, and rows without one stay."""
    found = link_similar(spark, docs, words, percent)
    dropped = new_store(spark, "dropped").write(found.where("component_id != doc_id").select("doc_id").distinct(), "ids")
    marked = with_likely(docs, dropped)
    return (marked.where("not likely").select(docs.columns)
            .union(marked.where("likely").join(dropped, "doc_id", "left_anti").select(docs.columns)))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of documents that share 90 % of their three-word shingles."""
    return link_similar(spark, spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
