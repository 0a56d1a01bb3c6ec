"""Near duplicates: an exact Jaccard join on word shingles, size-aware.

Two documents link when their shingle sets overlap by THRESHOLD percent of their union.
Such sets share at least one of the first few shingles of each, in any order common to all
sets, and at least k of slightly longer prefixes.  That is used three times:

1. Screening.  In hash order, only documents that share enough of their prefix with others
   stay.  Most documents end here.
2. Candidates.  Among the rest shingles are ordered by how many sets hold them, rarest first.
   Small sets enumerate the two-element subsets of their prefix and meet others on a whole
   subset; large sets meet on single shingles, through inverted lists.  The boundary is the
   size at which the two ways cost least.  Sets that meet form families.
3. Verification.  Within a family, inverted lists are scanned to count exact overlaps.
   Documents already connected are not compared again, so a family of copies costs about one
   scan for each member and never lists its pairs.  Families too large for one task are cut
   into blocks, which are joined through a few pivots and then through the documents that are
   still apart from the largest component.

Documents with equal sets are one set from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from factorlab.llm.batches import map_batches, result_schema
from factorlab.llm.components import connected_components
from factorlab.storage import run_folder, write_table

SHINGLE_WORDS = 5
THRESHOLD = 80  # percent
#: Shingles of one family that one task compares.
BLOCK_SHINGLES = 4_000_000
PIVOTS = 32
#: Bits of the filter that marks screened documents: 4 MB, whatever the number of documents.
FILTER_BITS = 1 << 25
MAX_WORDS = 600_000


class WordHashes(dict):
    """64-bit hashes by word, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        self[word] = h = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return h


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """The hashes known to this Python worker."""
    return WordHashes()


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `size` words, A-Z in lower case.  A text
    with fewer words has its whole sequence as one; a text without words has none."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.int64)
    hashed = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[k:len(hashed) - width + 1 + k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64))


def least_overlap(n: int, threshold: int) -> int:
    """Shingles that a set of n must share with any set it links to."""
    return -(-threshold * n // 100)


def screen(docs: DataFrame, threshold: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n, digest, live): set size, digest of the set, and whether a partner may exist.

    Each document sends the first shingles of its set in hash order: as many as a partner may
    lack, and k more, of which a partner must hold k.  A shingle that repeats within a batch is
    sent once and on behalf of nobody, so one held by very many documents stays small."""

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for all_ids, all_texts in batches:
            for at in range(0, len(all_ids), 4000):
                ids, sets = all_ids[at:at + 4000], [shingle_set(t) for t in all_texts[at:at + 4000]]
                starts = [s[:len(s) - least_overlap(len(s), threshold) + max(1, len(s) // 10)] for s in sets]
                owner = np.repeat(np.arange(len(sets)), [len(s) for s in starts])
                sent, first, place, times = np.unique(
                    np.concatenate(starts), return_index=True, return_inverse=True, return_counts=True)
                shared = np.bincount(owner, times[place] > 1, len(sets)).astype(int).tolist()
                info = [{"n": len(s), "needed": max(1, least_overlap(len(s), threshold) // 10) - held,
                         "digest": hashlib.blake2b(s.tobytes(), digest_size=16).digest()} for s, held in zip(sets, shared)]
                yield {"id": ids, "shingle": [None] * len(ids), "info": info}
                senders = [ids[o] if n == 1 else None for o, n in zip(owner[first].tolist(), times.tolist())]
                yield {"id": senders, "shingle": sent, "info": pa.nulls(len(sent), arrow_info)}

    schema = result_schema(docs, "shingle long, info struct<n: int, needed: int, digest: binary>", id_col)
    schema = StructType([StructField("id", schema[id_col].dataType), *schema.fields[1:]])
    arrow_info = to_arrow_schema(schema).field("info").type
    sent = map_batches(docs, [id_col, text_col], run, schema)
    meeting = sent.withColumn("at", F.coalesce("shingle", F.xxhash64("id")))
    met = meeting.withColumn("senders", F.count("*").over(Window.partitionBy("at"))).where(
        F.col("info").isNotNull() | (F.col("id").isNotNull() & (F.col("senders") > 1)))
    found = met.groupBy("id").agg(F.max("info").alias("info"), F.count("shingle").alias("met"))
    return found.select(F.col("id").alias("doc_id"), "info.n", "info.digest",
                        (F.col("id").isNotNull() & (F.col("info.n") > 0) & (F.col("met") >= F.col("info.needed"))).alias("live"))


def sets_of(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n, shingles) of the documents whose id is in `wanted`, and possibly of a few more.

    The ids travel as a bit filter of fixed size, so texts are not shuffled."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    pages = wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for r in pages:
        bits[r.page - 1] = np.frombuffer(r.bits, np.uint8)
    marked = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        for ids, texts, slots in batches:
            at = np.array(slots, np.int64) - 1
            chosen = np.flatnonzero(marked.value[at >> 3] >> (at & 7).astype(np.uint8) & 1)
            sets = [shingle_set(texts[i]) for i in chosen]
            yield {"doc_id": [ids[i] for i in chosen], "n": [len(s) for s in sets], "shingles": sets}

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("slot", slot)
    return map_batches(named, ["doc_id", "text", "slot"], run, result_schema(named, "n int, shingles array<long>"))


def rare_prefixes(sets: DataFrame, threshold: int) -> DataFrame:
    """(doc_id, n, take, prefix): the shingles that other sets hold too and on which a set must
    meet any partner, rarest first.  A partner shares one of the first `take` and two of all;
    sets that cannot have a partner are left out."""
    held = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    known = held.join(common, "shingle").groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("known"))
    least = F.ceil(F.col("n") * threshold / 100).cast("int")
    return known.withColumn("take", F.size("known") - least + 1).where("take > 0").select(
        "doc_id", "n", "take", F.slice("known", F.lit(1), F.col("take") + 1).alias("prefix"))


def boundary(prefixes: DataFrame, threshold: int) -> int:
    """The largest size of a small set: where the rows for all sets cost least.  A small set sends
    a row for each subset.  A large set, and a small one that may meet it, sends a row for each
    shingle and gets a candidate to verify from its list.  Sizes are summed in classes a tenth
    apart, of which there are a few hundred at most."""
    classes = prefixes.groupBy(F.floor(F.log(1.1, "n")).alias("class")).agg(
        F.max("n").alias("n"), F.sum(F.col("take") * (F.col("take") + 1) / 2).alias("subsets"), F.sum(2 * F.col("take")).alias("lists"))
    rows = classes.orderBy("n").collect()
    cost = {b: sum(r.subsets for r in rows if r.n <= b) + sum(r.lists for r in rows if 100 * r.n > threshold * b)
            for b in [0, *(r.n for r in rows)]}
    return min(cost, key=lambda b: (cost[b], b))


def candidate_edges(prefixes: DataFrame, small: int, threshold: int) -> DataFrame:
    """(a, b): each set with the smallest id among those it meets on a subset or a shingle."""
    subsets = F.flatten(F.transform("prefix", lambda x, i: F.transform(
        F.filter("prefix", lambda y, j: j > i), lambda y: F.xxhash64(x["shingle"], y["shingle"]))))
    single = F.transform(F.slice("prefix", F.lit(1), F.col("take")), lambda x: x["shingle"])
    none = F.array().cast("array<long>")
    keys = F.concat(F.when(F.col("n") <= small, subsets).otherwise(none),
                    F.when(100 * F.col("n") > threshold * small, single).otherwise(none))
    meetings = prefixes.select("doc_id", F.explode(keys).alias("key"))
    heads = meetings.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("sets")).where("sets > 1")
    return meetings.join(heads, "key").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()


def link_sets(sets: list[np.ndarray], joined: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Links, as positions, that connect all sets connected by overlap.

    `joined` numbers sets already known to be connected alike.  Each set reached scans the
    inverted lists of its shingles for sets not reached yet; lists are thinned as sets are reached."""
    sizes, owner = np.array([len(s) for s in sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, numbers, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    own = [x[times[x] > 1] for x in np.split(numbers, np.cumsum(sizes)[:-1])]
    order = np.argsort(numbers, kind="stable")
    order = order[times[numbers[order]] > 1]
    listed, holders = numbers[order], owner[order]
    ends = np.searchsorted(listed, np.arange(len(times) + 1))
    by_group = np.argsort(joined, kind="stable")
    group_ends = np.searchsorted(joined[by_group], np.arange(joined.max(initial=0) + 2))
    waiting, links, left, thinned = np.ones(len(sets), bool), [], len(sets), len(sets)

    def reach(found: np.ndarray) -> list[int]:
        groups = [by_group[group_ends[g]:group_ends[g + 1]] for g in np.unique(joined[found])]
        together = np.concatenate(groups)
        waiting[together] = False
        return together.tolist()

    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        queue = reach(np.array([seed]))
        left -= len(queue)
        while queue and left:
            at = queue.pop()
            if left * 2 < thinned:
                keep = waiting[holders]
                listed, holders, thinned = listed[keep], holders[keep], left
                ends = np.searchsorted(listed, np.arange(len(times) + 1))
            lists = [holders[ends[t]:ends[t + 1]] for t in own[at] if ends[t] < ends[t + 1]]
            if not lists:
                continue
            others, overlap = np.unique(np.concatenate(lists), return_counts=True)
            enough = waiting[others] & (100 * overlap >= threshold * (sizes[at] + sizes[others] - overlap))
            if enough.any():
                found = others[enough]
                links += [(at, int(f)) for f in found]
                new = reach(found)
                left -= len(new)
                queue += new
    return links


def link_members(members: DataFrame, place: Column, threshold: int) -> DataFrame:
    """(a, b): links among the members (doc_id, component, shingles) that share a place."""
    schema = StructType([StructField(c, members.schema["doc_id"].dataType) for c in "ab"])
    arrow = to_arrow_schema(schema)

    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_pylist()
        _, joined = np.unique(np.array(table["component"].to_pylist()), return_inverse=True)
        flat = table["shingles"].combine_chunks()
        flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
        sets = np.split(flat.flatten().to_numpy(), np.cumsum(flat.value_lengths().to_numpy())[:-1])
        links = link_sets(sets, joined, threshold)
        return pa.Table.from_pydict({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, schema=arrow)

    placed = members.select(place.alias("place"), "doc_id", "component", "shingles")
    return placed.groupBy("place").applyInArrow(link, schema)


def link_families(families: DataFrame, sets: DataFrame, folder: str, threshold: int, block_shingles: int) -> DataFrame:
    """(node, component) of all sets that link, from families (node, component) of candidates."""
    family = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    sizes = family.join(sets.select("doc_id", "n"), "doc_id").groupBy("family").agg(
        F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    members = write_table(
        sets.join(family, "doc_id").join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("component", F.col("doc_id")), f"{folder}/members")
    packs = 1 + (members.agg(F.sum("n")).first()[0] or 0) * 16 // block_shingles
    own = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(packs))).otherwise(F.xxhash64("family", "block"))
    links = write_table(link_members(members, own, threshold), f"{folder}/links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return connected_components(links, f"{folder}/linked")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")

    def across(turn: str, known: DataFrame, asked: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
        """Link the `asked` documents, in `parts` parts, to all blocks of their families."""
        labels = known.select(F.col("node").alias("doc_id"), F.col("component").alias("known"))
        now = large.join(labels, "doc_id", "left").withColumn("component", F.coalesce("known", "doc_id"))
        columns = ["doc_id", "component", "shingles", "family", "block", "part"]
        part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).alias("part")
        sent = now.join(asked, "doc_id", "left_semi").select("doc_id", "component", "shingles", "family", part, every_block)
        there = now.select("doc_id", "component", "shingles", "family", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        met = link_members(sent.select(columns).union(there.select(columns)), F.xxhash64("family", "block", "part"), threshold)
        more = write_table(met.union(known.select("node", "component").where("node != component")), f"{folder}/{turn}")
        return more, connected_components(more, f"{folder}/{turn}-linked")

    rank = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id"))
    pivots = large.select("family", "doc_id").withColumn("rank", rank).where(F.col("rank") <= PIVOTS).select("doc_id")
    _, known = across("pivots", connected_components(links, f"{folder}/linked"), pivots, 1)
    labelled = large.select("doc_id", "family", "n").join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    largest = labelled.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", "count").alias("largest"))
    apart = write_table(labelled.join(largest, "family").where("component != largest").select("doc_id", "n"), f"{folder}/apart")
    parts = 1 + (apart.agg(F.sum("n")).first()[0] or 0) // block_shingles
    return across("apart", known, apart, parts)[1]


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD, block_shingles: int = BLOCK_SHINGLES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id: n_shingles and component_id, the smallest id reachable by links.

    Null text and texts without words have no shingles and link with nothing.  Rows that
    repeat an id are one document that links wherever one of its texts does; a null id links
    with nothing."""
    folder = run_folder(docs.sparkSession, "similarity-join")
    screened = write_table(screen(docs, threshold, id_col, text_col), f"{folder}/screened")
    same = screened.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("rep"), F.max("live").alias("live"))
    sets = write_table(sets_of(docs, same.where("live").select(F.col("rep").alias("doc_id")), id_col, text_col), f"{folder}/sets")
    prefixes = write_table(rare_prefixes(sets, threshold), f"{folder}/prefixes")
    edges = candidate_edges(prefixes, boundary(prefixes, threshold), threshold)
    families = connected_components(edges, f"{folder}/families")
    linked = link_families(families, sets, folder, threshold, block_shingles)
    reached = same.select("digest", "rep").join(linked.withColumnRenamed("node", "rep"), "rep", "left").select(
        "digest", F.coalesce("component", "rep").alias("component"))
    return screened.join(reached, "digest", "left").select(
        F.col("doc_id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one document of each group of near duplicates, that with the smallest id; all columns kept."""
    found = near_duplicates(docs, threshold, id_col=id_col, text_col=text_col)
    return docs.join(found.where(F.col("component_id").eqNullSafe(F.col(id_col))).select(id_col), id_col, "left_semi").select(docs.columns)
