"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

1. Documents with equal shingle sets are one node, so thousands of exact copies cost one comparison.
2. Nodes that agree in a band of their signatures share a bucket.  In a small bucket all pairs are
   candidates.
3. In a crowded bucket, nodes that agree in a second band too are compared with one of them.  These few
   links already tie most large groups together, and what is tied needs no further comparison.
4. A crowded bucket that still holds several components has a hub, a node of the largest of them.  Every
   member is kept as its difference from the hub's set.  Members close to the hub are linked through it.
   For any member x and any member y that is neither close to the hub nor tied to it, a link needs more
   than about half of x's differences in common, so it is enough to look up the rarer half of them: no
   link between components is lost and no group is compared pair by pair.
5. Two sets differ in at least as many items as their parity sketches differ in bits, which rules out
   most candidates for certain.  The others are confirmed on their full shingle sets, and links are
   merged into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components
from gradewise.llm.shingles import band_keys, mix, shingle_sets, signatures, text_slices
from gradewise.llm.storage import stored

WORDS = 5
BANDS = 28
ROWS = 5
#: Buckets up to this size compare all their pairs; larger ones work through a hub.
SMALL_BUCKET = 6
#: Bits of a set's parity sketch: bit i tells whether an odd number of its items fall on i.
PARITY_BITS = 512
#: Up to this many ids are sent to all tasks to choose texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _longs(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per row: set size, a 128-bit fingerprint of the set, band keys, and a parity sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                values, at = shingle_sets(texts, words)
                registers = signatures(values, at, BANDS * ROWS)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (values, mix(values ^ np.uint64(0x5555555555555555)))]
                low, high = (_longs(s[at[1:]] - s[at[:-1]]) for s in sums)
                keys = pa.array(_longs(band_keys(registers, ROWS)).ravel())
                bits = np.repeat(np.arange(len(texts)), np.diff(at)) * PARITY_BITS + (values % np.uint64(PARITY_BITS)).astype(np.int64)
                odd = (np.bincount(bits, minlength=len(texts) * PARITY_BITS) & 1).astype(np.uint8)
                parity = pa.array(np.packbits(odd).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.diff(at)), pa.array(low), pa.array(high),
                     pa.FixedSizeListArray.from_arrays(keys, BANDS).cast(pa.list_(pa.int64())), pa.FixedSizeListArray.from_arrays(parity, PARITY_BITS // 64).cast(pa.list_(pa.int64()))],
                    ["id", "n_shingles", "low", "high", "bands", "parity"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    return stored(rows.mapInArrow(sketch, "id long, n_shingles long, low long, high long, bands array<long>, parity array<long>"), "sketches")


def _sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """node and its full shingle set, for the nodes in ``wanted``."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                values, at = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(_longs(values)))], ["node", "items"])

    wanted = stored(wanted, "nodes-to-compare")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    rows = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col)).join(wanted, "node", "left_semi")
    return stored(rows.mapInArrow(shingle, "node long, items array<long>"), "shingle-sets")


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether the parity sketches and sizes of two sets (structs a and b) allow the similarity."""
    differing = F.aggregate(F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return differing * (100 + percent) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with 100 * |intersection| >= percent * |union|."""
    joined = pairs.join(sets.toDF("a", "items_a"), "a").join(sets.toDF("b", "items_b"), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return joined.select("a", "b", "items_a", "items_b").mapInArrow(verify, "a long, b long")


def _close_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of a node with one of those that agree with it in two neighbouring bands: a few for each node."""
    after = F.concat(F.slice("bands", 2, BANDS - 1), F.slice("bands", 1, 1))
    keyed = nodes.select("sketch", F.explode(F.arrays_zip("bands", after.alias("after"))).alias("k")).select("sketch", F.xxhash64("k.bands", "k.after").alias("key"))
    # A centre of its own for every key, so that the pairs do not all meet in the same few nodes.
    centres = keyed.groupBy("key").agg(F.min_by("sketch", F.xxhash64("key", "sketch.node")).alias("x"), F.count("*").alias("size")).where("size > 1")
    pairs = keyed.withColumnRenamed("sketch", "y").join(centres, "key").where((F.col("x.node") != F.col("y.node")) & _possible("x", "y", percent))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _stars(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """(hub, node, tied) for the members of every crowded bucket with several components; ``tied`` ones are in the hub's."""
    company = crowded.groupBy("node").agg(F.sum("size").alias("company"))
    placed = stored(crowded.join(company, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed-members")
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.max_by("node", F.struct("company", -F.col("node"))).alias("hub"))
    hubs = (parts.groupBy("key").agg(F.count("*").alias("parts"), F.max_by(F.struct("hub", "component"), F.struct("n", -F.col("component"))).alias("most"))
            .where("parts > 1").select("key", "most.hub", F.col("most.component").alias("main")))
    return placed.join(hubs, "key").where("node <> hub").select("hub", "node", (F.col("component") == F.col("main")).alias("tied")).distinct()


def _differences(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per (hub, node): whether they are linked or tied, the node's difference from the hub, and the number
    of rarest differences that must be looked up."""
    apart = (100 - percent) / (100 + percent)
    joined = stars.join(sets.toDF("hub", "hub_items"), "hub").join(sets.toDF("node", "items"), "node").select("hub", "node", "hub_items", "items", "tied")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, looked_up, rest = [], [], []
            for x, y, tied in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist(), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                rest.append(np.setxor1d(x, y, assume_unique=True))
                both = (len(x) + len(y) - len(rest[-1])) // 2
                linked.append(tied or 100 * both >= percent * (len(x) + len(y) - both))
                # Rounded down a little further, so that rounding never shortens the list.
                needed = int(np.floor((len(rest[-1]) + apart * (len(x) - len(y))) / 2 - 1e-6)) + 1
                looked_up.append(len(rest[-1]) - max(needed, 1) + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(looked_up, pa.int64()),
                                              pa.array(rest, pa.list_(pa.int64()))], ["hub", "node", "linked", "looked_up", "rest"])

    return stored(joined.mapInArrow(compare, "hub long, node long, linked boolean, looked_up long, rest array<long>"), "hub-differences")


def _around_hubs(differences: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of different components inside crowded buckets that their hubs do not link."""
    items = differences.select("hub", "node", "linked", F.explode("rest").alias("item"))
    counts = items.groupBy("hub", "item").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("loose"))
    shared = stored(items.join(counts.where("n > 1 and loose > 0"), ["hub", "item"]), "shared-differences")
    # Items that no other unlinked node has are looked up first: they meet nobody, but count.
    alone = F.size("rest") - F.size("known")
    length = F.greatest(F.col("looked_up") - alone, F.lit(0)).cast("int")
    looked_up = (shared.groupBy("hub", "node").agg(F.collect_list(F.struct("loose", "item")).alias("known"))
                 .join(differences.select("hub", "node", "looked_up", "rest"), ["hub", "node"]).join(sketches, "node")
                 .select("hub", F.col("sketch").alias("x"), F.explode(F.slice(F.array_sort("known"), F.lit(1), length)).alias("found"))
                 .select("hub", "x", F.col("found.item").alias("item")))
    loose = shared.where(~F.col("linked")).join(sketches, "node").select(F.col("hub").alias("hub_y"), F.col("item").alias("item_y"), F.col("sketch").alias("y"))
    met = looked_up.join(loose, (F.col("hub") == F.col("hub_y")) & (F.col("item") == F.col("item_y")) & (F.col("x.component") != F.col("y.component")) & _possible("x", "y", percent))
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and ``kept`` of every row of ``docs``.

    Two documents are linked if their shingle sets have 100 * |intersection| >= ``percent`` * |union|.
    ``component_id`` is the least id reachable over links, the document itself included, and ``kept``
    marks the document with that id.  Texts without words, nulls among them, are linked with nothing.
    Rows that repeat an id are one document with several texts.  Rows without an id are linked with
    nothing, have no component, and are kept.

    A pair at the threshold is missed with a chance below 1 in 10,000 (80 percent) or 1 in 10 million
    (85 percent); more similar pairs far less often.
    """
    rows = _sketches(docs, id_col, text_col, words)
    nodes = (rows.where((F.col("n_shingles") > 0) & F.col("id").isNotNull()).groupBy("low", "high")
             .agg(F.min(F.struct("id", "bands", "parity", "n_shingles")).alias("x"))
             .select("low", "high", F.col("x.id").alias("node"), "x.bands", F.struct(F.col("x.id").alias("node"), F.col("x.n_shingles").alias("n"), "x.parity").alias("sketch")))
    nodes = stored(nodes, "distinct-sets")
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    crowds = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keyed.join(crowds, "key"), "buckets")

    sketches = nodes.select("node", "sketch")
    small = members.where(F.col("size") <= SMALL_BUCKET).join(sketches, "node")
    pairs = (small.select(F.col("key").alias("key_x"), F.col("sketch").alias("x")).join(
        small.select(F.col("key").alias("key_y"), F.col("sketch").alias("y")),
        (F.col("key_x") == F.col("key_y")) & (F.col("x.node") < F.col("y.node")) & _possible("x", "y", percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    crowded = members.where(F.col("size") > SMALL_BUCKET)
    pairs = pairs.union(_close_pairs(nodes.join(crowded.select("node").distinct(), "node", "left_semi"), percent))

    alike = stored(pairs.distinct(), "candidates")
    wanted = alike.select("a").union(alike.select("b")).union(crowded.select("node")).toDF("node").distinct()
    sets = _sets(docs, wanted, id_col, text_col, words)
    # Rows that repeat an id tie the sets of its texts together.
    own = rows.where((F.col("n_shingles") > 0) & F.col("id").isNotNull()).select("id", "low", "high").join(nodes.select("low", "high", "node"), ["low", "high"])
    own = stored(own.select("id", "low", "high", "node"), "documents-of-sets")
    several = own.groupBy("id").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("least", "id")
    several = own.join(several, "id").select(F.col("node").alias("a"), F.col("least").alias("b"))
    groups = connected_components(_confirmed(alike, sets, percent).union(several))

    stars = stored(_stars(crowded, groups), "hubs")
    if not stars.isEmpty():
        differences = _differences(stars, sets, percent)
        found = differences.select("node").distinct().join(sketches, "node").join(groups, "node", "left")
        found = found.select("node", F.struct("sketch.*", F.coalesce("component", "node").alias("component")).alias("sketch"))
        around = _confirmed(_around_hubs(differences, found, percent), sets, percent)
        groups = connected_components(groups.toDF("a", "b").union(differences.where("linked").select("hub", "node")).union(around))
    placed = own.join(groups, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    found = rows.select("id", "n_shingles").join(placed, "id", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one with the least id.

    Exact repeats of a row's id and text are dropped too.  Rows without an id stay.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, percent=percent)
    copies = found.where(~F.col("kept")).select(F.col("doc_id").alias(id_col)).distinct()
    left = docs.join(copies, id_col, "left_anti").withColumn("__text", F.xxhash64(text_col))
    return left.dropDuplicates([id_col, "__text"]).select(*(F.col(f"`{c}`") for c in docs.columns))
