"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is the ``k``
smallest hashes of its set. The inverted lists of the retained values name the
documents that may overlap, the union of two sketches estimates their
similarity, and the full sets decide.

How pairs are found without comparing everyone in a long list:

1. Documents with equal sets are one node from the start, so exact copies cost
   nothing further.
2. Each document of a list is compared with the list's hub only, and confirmed
   links are joined to components. A group of near copies is one component
   after this, however large it is.
3. Lists that still hold several components name the documents that may miss a
   link. Their full sets are listed by their rarest shingles only: as many as it
   takes for two similar sets to meet in one. What many documents share, such as
   a licence or a template, is then in no list, and no similar pair is missed.
   Here too, lists meet their hubs first, so that few pairs of a family are left.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedstats.llm.components import connected_components
from feedstats.llm.storage import RunTables, read_corpus_table
from feedstats.llm.words import blocks, mix, split_words, window_starts, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.75
SKETCH_SIZE = 128
# So many of a sketch's values are put in inverted lists. Two similar documents share three
# quarters of them on average, and less than a fifth with odds below one in a million.
LISTED = 16
LEAST_SHARED = 0.2
# Lists up to this length hold few documents.
FEW = 12
# Values are ordered by how many fall into the same one of so many classes by hash.
CLASSES = 1 << 18
# So many members stand for a list's largest component before all pairs are looked at.
RARE_HUBS = 16


def shingle_sets(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text with fewer words has its whole sequence as one."""
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    at = window_starts(words, size)
    found = windows(hashes, size)[at].view(np.int64)
    bounds = np.searchsorted(at, words.first)
    out = []
    for i, (a, b) in enumerate(itertools.pairwise(bounds)):
        if a < b:
            values = np.sort(found[a:b])
            out.append(values[np.concatenate([[True], values[1:] != values[:-1]])])
            continue
        own = hashes[words.first[i]:words.first[i + 1]]
        out.append(mix(windows(own, len(own)) + np.uint64(len(own))).view(np.int64) if len(own) else np.empty(0, dtype=np.int64))
    return out


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values) if values else np.empty(0, np.int64)))


def sketch_documents(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id, n_shingles, set_key`` (equal for equal sets, null for empty ones) ``, sketch`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            sets = shingle_sets(texts)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), _lists([s[:k] for s in sets])],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return _doc_texts(docs).mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def _full_sets(docs: DataFrame) -> DataFrame:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column(0), _lists(shingle_sets(texts))], ["node", "shingles"])

    return _doc_texts(docs).mapInArrow(full, "node long, shingles array<long>")


def _doc_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY, k: int = SKETCH_SIZE) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles (A-Z as a-z) is at least ``similarity``. A component's
    id is its smallest ``doc_id``, and that document is kept.

    A null or empty text, or one of white space only, has an empty set: it is
    linked with nothing and kept. Rows that repeat a ``doc_id`` count as one
    document that holds each of their texts. A null ``doc_id`` is grouped by
    its text, and is never the kept one. Other columns are not read.
    """
    tables = RunTables(spark, "near-duplicates")
    sketches = tables.keep(sketch_documents(docs, k), "sketches")
    nodes = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")).where("node is not null")
    lists = _inverted_lists(nodes, tables)
    links = _find_links(lists, nodes, docs, tables, similarity, k)
    same = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    # A repeated doc_id joins the groups of its texts.
    twice = sketches.join(same, "set_key").where("doc_id != node").groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    own = sketches.join(same, "set_key").where("doc_id = node").select("doc_id").distinct()
    links = links.union(twice.where("a != b").select("a", "b")).union(twice.join(own, "doc_id", "left_semi").select("doc_id", "a"))
    roots = connected_components(links, tables, "components")
    groups = same.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def _inverted_lists(nodes: DataFrame, tables: RunTables) -> DataFrame:
    """Retained values that several nodes hold: ``value, node, length, own``.

    ``length`` is the length of the value's list; ``own`` orders the
    nodes of a list by how many values they have that no or few others hold, smaller sets first. Nodes of which too few values are shared
    for any link are left out, see ``LEAST_SHARED``.
    """
    listed = F.slice("sketch", 1, LISTED)
    entries = nodes.select("node", F.size(listed).alias("size"), F.explode(listed).alias("value"))
    lengths = entries.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    shared = tables.keep(entries.join(lengths, "value"), "shared")
    per_node = (
        shared.groupBy("node").agg(F.first("size").alias("size"), F.count("*").alias("n"), F.count_if(F.col("length") > FEW).alias("common"))
        .where(F.col("n") >= F.col("size") * LEAST_SHARED).select("node", F.struct((F.col("size") - F.col("common")).alias("values"), "size").alias("own"))
    )
    return tables.keep(shared.join(per_node, "node").select("value", "node", "length", "own"), "lists")


def _find_links(lists: DataFrame, nodes: DataFrame, docs: DataFrame, tables: RunTables, similarity: float, k: int) -> DataFrame:
    members = lists.select("node").distinct()
    sets = tables.keep(_full_sets(docs.join(members, docs["doc_id"] == members["node"], "left_semi")), "sets")
    sketches = tables.keep(nodes.join(members, "node", "left_semi").select("node", "sketch"), "member-sketches")
    rank = F.struct("own", F.xxhash64("node"), "node")

    hubs = lists.groupBy("value").agg(F.min_by("node", rank).alias("hub"))
    pairs = lists.join(hubs, "value").where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    likely = tables.keep(_likely(pairs.distinct(), sketches, similarity, k), "pairs-hubs")
    links = tables.keep(_confirm(likely, sets, similarity), "links-hubs")

    roots = connected_components(links, tables, "groups")
    placed = tables.keep(lists.select("value", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    mixed = placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("value")
    open_nodes = placed.join(mixed, "value").select("node", "root").distinct()
    rare = _rare_shingles(sets.join(open_nodes, "node"), tables, similarity)
    links = links.union(tables.keep(_confirm(tables.keep(_pairs_with_hubs(rare, similarity), "pairs-rare-hubs"), sets, similarity), "links-rare-hubs"))
    roots = connected_components(links, tables, "groups-rare")
    rare = rare.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    pairs = tables.keep(_sharing_rare_shingles(rare, tables, similarity), "pairs-rare")
    likely = tables.keep(_likely(pairs, sketches, similarity, k), "pairs-mixed")
    return links.union(tables.keep(_confirm(likely, sets, similarity), "links-mixed"))


def _rare_shingles(sets: DataFrame, tables: RunTables, similarity: float) -> DataFrame:
    """The rarest shingles of ``sets`` (``node, shingles, root``): ``shingle, node, root, size, left``.

    All shingles have one order, rarest first, and ``left`` counts those of the
    set from this one on. Each set lists as many as it takes for two similar
    ones to share one.
    """
    percent = round(100 * similarity)
    sets = tables.keep(sets.select("node", "root", "shingles"), "open")
    counts = sets.select(F.explode("shingles").alias("s")).groupBy(F.col("s").bitwiseAND(CLASSES - 1).alias("class")).count().toArrow()
    held = np.zeros(CLASSES, dtype=np.int64)
    held[counts["class"].to_numpy()] = counts["count"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shingles in batch.column(2):
                values = shingles.values.to_numpy()
                order = np.lexsort((values, held[values & (CLASSES - 1)]))
                found.append(values[order[:len(values) - -(-percent * len(values) // 100) + 1]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(batch.column(2).value_lengths(), pa.int64()), _lists(found)], ["node", "root", "size", "rare"])

    listed = sets.mapInArrow(rarest, "node long, root long, size long, rare array<long>").select("node", "root", "size", F.posexplode("rare").alias("at", "shingle"))
    return tables.keep(listed.select("shingle", "node", "root", "size", (F.col("size") - F.col("at")).alias("left")), "rare")


def _may_be_similar(x: str, y: str, similarity: float) -> Column:
    """Whether what follows a shared shingle in two sets is enough for them to be similar."""
    percent = round(100 * similarity)
    return F.least(f"{x}.left", f"{y}.left") * (100 + percent) >= percent * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def _pairs_with_hubs(entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of a list's members with up to ``RARE_HUBS`` of its largest component, others in each list.

    A family of near copies has many lists, so most of its members meet one
    that they are linked with, and fewer pairs within the family are left.
    """
    chance = F.xxhash64("node", "shingle")
    some = entries.groupBy("shingle", "root", F.pmod(chance, F.lit(RARE_HUBS)).alias("part")).agg(F.count("*").alias("n"), F.max_by(F.struct("node", "size", "left"), chance).alias("y"))
    components = some.groupBy("shingle", "root").agg(F.sum("n").alias("n"), F.collect_list("y").alias("hubs"))
    largest = components.groupBy("shingle").agg(F.max_by(F.struct("root", "hubs"), F.struct("n", "root")).alias("top"), F.count("*").alias("roots")).where("roots > 1")
    met = entries.join(largest, "shingle").where(F.col("root") != F.col("top.root")).select(F.struct("node", "size", "left").alias("x"), F.explode("top.hubs").alias("y"))
    pairs = met.where(_may_be_similar("x", "y", similarity))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _sharing_rare_shingles(entries: DataFrame, tables: RunTables, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of nodes with different roots, all similar ones among them, from their ``_rare_shingles``.

    The first shingle that two sets share bounds their overlap by what follows
    it in either. So it stands near the start of both, and the nearer the more
    alike their sizes are.
    """
    # Pairs within a list's largest component are left out from the start.
    largest = entries.groupBy("shingle", "root").count().groupBy("shingle").agg(F.count("*").alias("roots"), F.max_by("root", F.struct("count", "root")).alias("largest")).where("roots > 1")
    shared = tables.keep(entries.join(largest.drop("roots"), "shingle").withColumn("inside", F.col("root") == F.col("largest")).drop("largest"), "rare-shared")

    # Similar sets are in the same band of sizes or in neighbouring ones.
    band = F.floor(F.ln("size") / -np.log(similarity)).cast("int")
    entry = F.struct("node", "root", "size", "left")
    smaller = shared.select("shingle", band.alias("band"), "inside", entry.alias("y"))
    larger = shared.select("shingle", F.explode(F.array(band, band - 1)).alias("band"), F.col("inside").alias("x_inside"), entry.alias("x"))
    apart = ~(F.col("x_inside") & F.col("inside")) & (F.col("x.root") != F.col("y.root"))
    pairs = larger.join(smaller, ["shingle", "band"]).where(apart & (F.col("y.size") <= F.col("x.size")) & _may_be_similar("x", "y", similarity))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _least_estimate(similarity: float, k: int) -> float:
    """The estimate from ``k`` values that similar documents reach but for odds below one in a million."""
    return similarity - 5 * (similarity * (1 - similarity) / k) ** 0.5


def _side(frame: DataFrame, node: str, column: str) -> DataFrame:
    return frame.select(F.col("node").alias(node), F.col(column).alias(f"{column}_{node}"))


def _likely(pairs: DataFrame, sketches: DataFrame, similarity: float, k: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) that may be similar enough.

    The ``k`` smallest values of both sketches together are a random draw from
    the union of the sets, so the share of them that both sketches hold
    estimates the similarity.
    """
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, k)
    both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    joined = pairs.join(_side(sketches, "a", "sketch"), "a").join(_side(sketches, "b", "sketch"), "b")
    return joined.where(both >= F.lit(_least_estimate(similarity, k)) * F.size(union)).select("a", "b")


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full sets are similar enough."""
    joined = pairs.join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
    joined = joined.withColumn("both", F.size(F.array_intersect("shingles_a", "shingles_b")))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("both")
    return joined.where(100 * F.col("both") >= round(100 * similarity) * union).select("a", "b")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``: one row per document."""
    return near_duplicates(spark, read_corpus_table(spark, root, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, of each near-duplicate group only those of the kept document.

    Rows that repeat a ``doc_id`` stay or go together, and rows without one stay.
    """
    gone = RunTables(spark, "duplicates").keep(near_duplicates(spark, docs).where("not kept").select("doc_id").distinct(), "ids")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
