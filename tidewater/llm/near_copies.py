"""Documents whose word shingles overlap by a Jaccard threshold, exactly.

A document's set holds its distinct shingles.  Two sets that reach the
threshold must share a shingle among the first few of each under any common
order of all shingles (prefix filtering).  Here several different orders are
used, and a pair is compared in full only if it shares a prefix shingle under
every one of them.  All orders put shingles seen in many documents last, so
that common passages bring no candidates.

Documents with equal sets are one class from the start, so exact copies cost
nothing.  Classes that share a prefix shingle form groups; a group is compared
in blocks of bounded size, and of its links only a spanning forest is kept.
Blocks of a large group are packed before each two of them meet: sorted sets of
near copies are alike for long stretches and compress well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.scratch import Scratch
from tidewater.llm.text_batches import bounded, texts_of, words_of

ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
MAX_FREQUENT = 400_000  # shingles known as frequent: a few MB in every task
MIN_FREQUENT = 16
BLOCK = 512  # sets; larger blocks are sent less often and take more memory
BLOCK_SHINGLES = 8_000_000  # of all sets of a block, 8 bytes each
SLOTS = 1 << 24
PART_BYTES = 2 << 20  # of texts cut into words at a time; that takes many times their size


def mix(x: np.ndarray) -> np.ndarray:
    """A good 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z as a-z, and where each text's words begin."""
    import xxhash

    words, offsets = words_of(pc.ascii_lower(texts))
    known = words.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in known), np.uint64, len(known))
    return hashes[words.indices.to_numpy()], offsets


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``size``-word shingles of each text.

    A text with fewer words has its whole sequence as its one shingle, and a
    text without words has none.
    """
    words, offsets = word_hashes(texts)
    count = max(0, len(words) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for i in range(size):
        rolled = mix(rolled + words[i:i + count])
    sets = []
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - begin >= size:
            sets.append(np.unique(rolled[begin:end - size + 1]))
        elif end > begin:
            whole = np.full(1, end - begin, np.uint64)
            for word in words[begin:end]:
                whole = mix(whole + word)
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> tuple[int, int]:
    """Two numbers that only equal sets share."""
    sums = np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(ORDERS[1])).sum()], np.uint64)
    return tuple(sums.view(np.int64).tolist())


def needed(count, percent: int):
    """Common shingles without which a set of ``count`` has no link."""
    return -(-percent * count // 100)


def surplus(count, percent: int):
    """How many shingles longer than necessary a posted prefix is.

    Linked sets share that many posted shingles and one, not just one.
    """
    return count * (100 - percent) // 100


def prefix(shingles: np.ndarray, order: int, frequent: np.ndarray, percent: int,
           extra: int = 0) -> np.ndarray:
    """The first shingles under an order, as many as the threshold asks for
    and ``extra`` more; two linked sets share ``extra + 1`` of them."""
    place = np.searchsorted(frequent, shingles)
    common = frequent[np.minimum(place, len(frequent) - 1)] == shingles if len(frequent) else False
    rank = (mix(shingles ^ np.uint64(order)) >> np.uint64(1)) | (
        np.asarray(common, np.uint64) << np.uint64(63))
    keep = len(shingles) - needed(len(shingles), percent) + 1 + extra
    return shingles[np.argsort(rank)[:keep]]


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that many different texts have, sorted; at most ``MAX_FREQUENT``.

    Every batch of texts reports what occurs in it more than once.  The result
    only shapes the orders: whatever it misses costs time, never a link.
    """
    def repeated(batches):
        for batch in bounded(batches, "text", 8 << 20):
            sets = {s.tobytes() for part in bounded([batch], "text", PART_BYTES)
                    for s in shingle_sets(texts_of(part, "text"), size)}
            if sets:
                shingles, counts = np.unique(np.frombuffer(b"".join(sets), np.uint64),
                                             return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"shingle": shingles[counts > 1].view(np.int64), "n": counts[counts > 1]})

    top = (docs.select("text").mapInArrow(repeated, "shingle long, n long")
           .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_FREQUENT)
           .orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle"))
    return np.sort(top.toArrow()["shingle"].to_numpy().view(np.uint64))


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], frequent: np.ndarray,
                   percent: int, split: int = 0) -> list[tuple[int, int]]:
    """Links among some sets, as few as connect all that are connected.

    With ``split``, only links between the first ``split`` sets and the others.
    """
    sizes = np.array([len(s) for s in sets])
    left, right = slice(0, split or None), slice(split, None)

    def shared(parts: list[np.ndarray]) -> np.ndarray:
        """How many elements each two of the parts have in common."""
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        _, column, counts = np.unique(np.concatenate(parts), return_inverse=True,
                                      return_counts=True)
        several = counts[column] > 1
        owner, column = owner[several], column[several]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        total = np.zeros((len(parts[left]), len(parts[right])), np.float32)
        begin = 0
        while begin < len(column):  # 4,096 elements at a time
            end = int(np.searchsorted(column, column[begin] + 4096))
            table = np.zeros((len(parts), 4096), np.float32)
            table[owner[begin:end], column[begin:end] - column[begin]] = 1
            total += table[left] @ table[right].T
            begin = end
        return total

    candidates = np.ones((len(sets[left]), len(sets[right])), bool)
    if not split:
        candidates = np.triu(candidates, 1)
    for order in ORDERS:
        candidates &= shared([prefix(s, order, frequent, percent) for s in sets]) > 0
        if not candidates.any():
            return []
    common = shared(sets).astype(np.int64)
    linked = candidates & (100 * common >= percent * (sizes[left, None] + sizes[right] - common))
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i, j in zip(*np.nonzero(linked), strict=True):
        a, b = root(int(i)), root(int(j) + split)
        if a != b:
            parent[b] = a
            links.append((int(nodes[i]), int(nodes[j + split])))
    return links


def pack(sets: list[np.ndarray]) -> bytes:
    """Sets as compressed bytes; the level's window spans several long sets."""
    return pa.Codec("zstd", compression_level=3).compress(
        np.concatenate(sets).tobytes(), asbytes=True)


def unpack(packed: bytes, sizes: np.ndarray) -> list[np.ndarray]:
    """The sets that :func:`pack` was given, from their sizes."""
    whole = pa.decompress(packed, int(sizes.sum()) * 8, codec="zstd", asbytes=True)
    return np.split(np.frombuffer(whole, np.uint64), np.cumsum(sizes)[:-1])


def row_key(id_col: str, text_col: str) -> Column:
    """A number for a document that equal rows share."""
    return F.xxhash64(F.col(id_col), F.lit("|"), F.col(text_col))


def meeting_points(classes: DataFrame, percent: int) -> DataFrame:
    """``head, node``: linked classes meet under a head in common.

    ``classes`` has ``node``, its number of shingles ``n`` and its posted prefix
    ``first``.  Classes that share a shingle meet under the smallest of them.
    One common passage isn't enough to take part: linked classes share more
    than ``spare`` posted shingles, whichever of the two it is counted for.  So
    each can leave out the heads it has least in common with, up to half of
    ``spare`` shingles, and still meets every partner.  That keeps chance
    matches, which grow with the corpus, from tying unlike classes together.
    """
    spare = F.floor(F.ceil(F.col("n") * percent / 100) * (100 - percent) / 100)
    sharing, of_node = Window.partitionBy("shingle"), Window.partitionBy("node")
    met = (classes.select("node", F.explode("first").alias("shingle"))
           .select("node", F.min("node").over(sharing).alias("head"),
                   F.count("*").over(sharing).alias("m")).where("m > 1"))
    return (met.groupBy("node", "head").agg(F.count("*").alias("common"))
            .withColumn("shared", F.sum("common").over(of_node))
            .withColumn("least", F.sum("common").over(of_node.orderBy("common", F.desc("head"))))
            .join(classes.select("node", "n"), "node")
            .where((F.col("shared") > spare) & (F.col("least") > F.floor(spare / 2)))
            .select("head", "node"))


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, row_key, component`` for every row.

    Two documents are linked if 100 times their common shingles reach
    ``percent`` times all their shingles.  ``component_id`` is the smallest id
    reachable over links.  A text without words, or null, is linked with
    nothing.  Repeated rows and ids each keep their row; a null id takes part
    but never names a component unless all its members are null.  ``component``
    numbers the groups, also where ids repeat; null for a text without words.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       row_key(id_col, text_col).alias("key"))
    scratch = Scratch(spark, "near_copies")
    known = spark.sparkContext.broadcast(frequent_shingles(docs, size))

    def describe(batches):
        # Copies met in the same task carry their prefix once.
        met: set[tuple[int, int]] = set()
        for batch in bounded(batches, "text", PART_BYTES):
            rows = []
            for s in shingle_sets(texts_of(batch, "text"), size):
                one, two = signature(s)
                new = len(s) > 0 and (one, two) not in met
                met.add((one, two))
                rows.append((len(s), one, two, prefix(
                    s, ORDERS[0], known.value, percent, surplus(len(s), percent))
                    .view(np.int64) if new else None))
            n, one, two, first = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], pa.array(n, pa.int64()),
                 pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(first, pa.list_(pa.int64()))],
                ["id", "key", "n", "one", "two", "first"])

    schema = "id long, key long, n long, one long, two long, first array<long>"
    described = scratch.store("described", docs.mapInArrow(describe, schema))
    documents = scratch.store("documents", described.drop("first"))
    # One class for each distinct set, numbered as it is written.
    full = scratch.store("prefixes", described.where("n > 0").groupBy("one", "two").agg(
        F.min("id").alias("id"), F.first("n").alias("n"),
        F.first("first", ignorenulls=True).alias("first"))
        .withColumn("node", F.monotonically_increasing_id()))
    classes = scratch.store("classes", full.drop("first"))
    scratch.remove("described")

    members = scratch.store("met", meeting_points(full, percent))
    scratch.remove("prefixes")
    # Similar classes meet under several heads.  Groups with a member in common
    # are merged, so that a set is sent to few groups.
    for turn in range(2):
        least = members.groupBy("node").agg(F.min("head").alias("least"))
        merged = members.join(least, "node").groupBy("head").agg(F.min("least").alias("least"))
        members = scratch.store(f"members{turn}", members.join(merged, "head").select(
            F.col("least").alias("head"), "node").distinct())
    # A large group is dealt into blocks.
    members = members.join(classes, "node")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    groups = (members.groupBy("head").agg(F.count("*").alias("members"),
                                          blocks.cast("int").alias("blocks"))
              .where("members > 1").drop("members"))
    members = scratch.store("members", members.join(groups, "head").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))

    # A table of fixed size tells most other texts apart, so that no text is
    # shuffled; however full it gets, the join leaves only members.
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).cast("int").alias("slot")
    taken = np.zeros(SLOTS, bool)
    taken[members.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
    filled = spark.sparkContext.broadcast(np.packbits(taken))

    def attach(batches):
        for batch in batches:
            slots = batch["slot"].to_numpy()
            marked = filled.value[slots >> 3] >> (7 - (slots & 7)) & 1
            chosen = batch.filter(pa.array(marked.astype(bool)))
            for part in bounded([chosen], "text", PART_BYTES):
                sets = shingle_sets(texts_of(part, "text"), size)
                one, two = zip(*map(signature, sets), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["one", "two", "shingles"])

    sets = (docs.select("text", slot)
            .mapInArrow(attach, "one long, two long, shingles binary")
            .dropDuplicates(["one", "two"]))

    def table_of(links: list[tuple[int, int]]) -> dict:
        a, b = zip(*links, strict=True) if links else ((), ())
        return {"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())}

    def compare_block(group: pa.Table) -> pa.Table:
        """Links within a block, and the block itself if its group has others."""
        nodes = group["node"].to_numpy()
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        found = table_of(spanning_links(nodes, shingles, known.value, percent))
        count, several = len(found["a"]), group["blocks"][0].as_py() > 1
        rows = pa.table(found | {
            "head": pa.nulls(count, pa.int64()), "block": pa.nulls(count, pa.int32()),
            "blocks": pa.nulls(count, pa.int32()), "nodes": pa.nulls(count, pa.list_(pa.int64())),
            "sizes": pa.nulls(count, pa.list_(pa.int64())), "packed": pa.nulls(count, pa.binary())})
        if not several:
            return rows
        return pa.concat_tables([rows, pa.Table.from_pylist([{
            "head": group["head"][0].as_py(), "block": group["block"][0].as_py(),
            "blocks": group["blocks"][0].as_py(), "nodes": nodes.tolist(),
            "sizes": [len(s) for s in shingles], "packed": pack(shingles)}], rows.schema)])

    def compare_two(pair: pa.Table) -> pa.Table:
        """Links between two blocks of a group."""
        if len(pair) < 2:  # the other block got no members
            return pa.table(table_of([]))
        nodes = [np.array(x) for x in pair["nodes"].to_pylist()]
        shingles = [unpack(packed, np.array(sizes)) for packed, sizes in zip(
            pair["packed"].to_pylist(), pair["sizes"].to_pylist(), strict=True)]
        return pa.table(table_of(spanning_links(
            np.concatenate(nodes), shingles[0] + shingles[1], known.value, percent,
            len(nodes[0]))))

    compared = scratch.store("compared", (
        sets.join(members, ["one", "two"])
        .select("head", "block", "blocks", "node", "shingles")
        .groupBy("head", "block")
        .applyInArrow(compare_block, "a long, b long, head long, block int, blocks int, "
                                     "nodes array<long>, sizes array<long>, packed binary")))
    pairs = (compared.where("packed is not null")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("other <> block")
             .select("head", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j"), "nodes", "sizes", "packed"))
    grouped = connected_components(
        compared.where("a is not null").select("a", "b").union(
            pairs.groupBy("head", "i", "j").applyInArrow(compare_two, "a long, b long")))
    scratch.remove("met", "members0", "members1", "members", "compared")
    labelled = (classes.join(grouped, "node", "left")
                .select("one", "two", "id", F.coalesce("component", "node").alias("component")))
    names = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = labelled.join(names, "component").select("one", "two", "component", "component_id")
    return (documents.join(labels, ["one", "two"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"), F.col("key").alias("row_key"),
        "component"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, unchanged.

    The row with the group's smallest id stays, of several such rows one.
    Texts without words form no group and all stay.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "kept_of_near_copies")
    groups = scratch.store("groups", near_copy_groups(docs, size, percent, id_col, text_col)
                           .where("component is not null")
                           .select(F.col(id_col).alias("id"), "row_key", "component"))
    first = groups.groupBy("component").agg(F.min(F.struct(
        F.col("id").isNull(), "id", "row_key")).alias("first"))
    # Stored first, so that short lists are broadcast and the texts stay put.
    dropped = scratch.store("dropped", groups.join(first, "component")
                            .where("row_key <> first.row_key").select("row_key").distinct())
    repeated = scratch.store("repeated", groups.groupBy("row_key").count().where("count > 1")
                             .select("row_key"))
    keyed = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row_key"))
    kept = keyed.join(dropped, "row_key", "left_anti")
    if not repeated.isEmpty():  # rows that are equal in id and text
        kept = kept.join(repeated, "row_key", "left_anti").unionByName(
            kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept.select("doc.*")
