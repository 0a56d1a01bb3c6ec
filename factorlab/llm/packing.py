"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces; everything else stays whole.
Packing is hierarchical: groups of pieces are packed best-fit on their own, sequences
that are nearly full are final, and the underfull ones travel on as single items that a
smaller number of groups packs again, until one group is left.  A group's size is
bounded, so no task ever holds the whole corpus.
"""

from __future__ import annotations

import gc
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from factorlab.llm.batches import map_batches, result_schema, worker_cache
from factorlab.storage import run_folder, write_table

SEQUENCE_TOKENS = 4096
#: Items packed together by one task.
GROUP_ITEMS = 50_000
#: Groups whose underfull sequences meet in one group of the next round.
FAN_IN = 8
#: A sequence with at most this many free tokens is final.
SLACK_TOKENS = 8
#: Words, and parts of words, whose ids a worker keeps.
MAX_WORDS = 900_000


#: Letters that lower-case one by one, and punctuation that the tokenizer splits from them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([-,.;:!?%&#*$()]*)")


class WordIds(dict):
    """Token ids by word, as little-endian unsigned 32-bit integers.

    The tokenizer must drop white space and case, split letters from punctuation, and never
    look across these borders.  `parts` holds the ids of what the tokenizer itself was asked."""

    def __init__(self, tokenizer_json: str):
        super().__init__({"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.parts = {"": b""}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; parts of words not met before are encoded in one call."""
        for kept in (self, self.parts):
            if len(kept) > MAX_WORDS:
                kept.clear()
                kept[""] = b""
        split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        known = [list(map(self.get, words)) for words in split]
        new = {}
        for word in {w for words, ids in zip(split, known) for w, found in zip(words, ids) if found is None}:
            plain = PLAIN_WORD.fullmatch(word)
            start = plain[1].lower() if plain else word
            new[word] = (word if start == word else start, plain[2] if plain else "")  # one string serves both tables
        asked = list({part for pair in new.values() for part in pair if part not in self.parts})
        for part, found in zip(asked, self.tokenizer.encode_batch_fast(asked, add_special_tokens=False)):
            ids = found.ids
            self.parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        for word, (start, end) in new.items():
            self[word] = self.parts[start] + self.parts[end]
        return (b"".join([self[w] if found is None else found for w, found in zip(words, ids)]) for words, ids in zip(split, known))


@worker_cache
def word_ids(tokenizer_json: str) -> WordIds:
    """The ids known to this Python worker."""
    return WordIds(tokenizer_json)


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of the documents' token ids, each document closed by end_id.

    Columns: doc_id, piece (from 0), start, length, ids_crc32.  Null text counts as empty,
    which leaves the end id alone."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[list[list]]) -> Iterable[dict]:
        gc.disable()  # the words kept hold no cycles, and looking through them again and again is slow
        encoder = word_ids(tokenizer_json)
        for all_ids, all_texts in batches:
            for k in range(0, len(all_ids), 1000):
                out = {c: [] for c in (id_col, "piece", "start", "length", "ids_crc32")}
                texts = [t or "" for t in all_texts[k:k + 1000]]
                for doc, tokens in zip(all_ids[k:k + 1000], encoder.encode(texts)):
                    tokens += end
                    for piece, at in enumerate(range(0, len(tokens), 4 * sequence_tokens)):
                        part = tokens[at:at + 4 * sequence_tokens]
                        for name, value in zip(out, (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                            out[name].append(value)
                yield out

    return map_batches(docs, [id_col, text_col], run,
                       result_schema(docs, "piece int, start long, length long, ids_crc32 long", id_col))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: item positions by bin, each item in the fullest bin that takes it."""
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = {}  # bins by free space
    spaces = 0  # bit s is set when a bin with s free tokens is open
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = spaces >> lengths[item]
        if fitting:
            space = lengths[item] + (fitting & -fitting).bit_length() - 1
            at = open_bins[space].pop()
            if not open_bins[space]:
                spaces ^= 1 << space
            bins[at].append(item)
        else:
            space, at = capacity, len(bins)
            bins.append([item])
        left = space - lengths[item]
        if left:
            if not open_bins.setdefault(left, []):
                spaces |= 1 << left
            open_bins[left].append(at)
    return bins


def _pack_groups(items: DataFrame, groups: int, capacity: int) -> DataFrame:
    """One round: items (used, members) dealt into `groups` groups, each packed on its own."""
    arrow = to_arrow_schema(items.schema)

    def pack(table: pa.Table) -> pa.Table:
        used, members = table["used"].to_pylist(), table["members"].to_pylist()
        out = {"used": [], "members": []}
        for chosen in best_fit(used, capacity):
            offset, merged = 0, []
            for item in chosen:
                merged += [m | {"offset": m["offset"] + offset} for m in members[item]]
                offset += used[item]
            out["used"].append(offset)
            out["members"].append(merged)
        return pa.Table.from_pydict(out, schema=arrow)

    dealt = items.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, items.schema)


def pack_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_items: int = GROUP_ITEMS,
                   fan_in: int = FAN_IN, slack: int = SLACK_TOKENS) -> DataFrame:
    """`pieces` (with a `length` of 1 to sequence_tokens) plus sequence_id and offset.

    Sequences are gapless from offset 0.  Columns of those two names are replaced.
    An empty table gives no rows."""
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    folder = run_folder(spark, "packing")
    member = F.struct(*columns, F.lit(0).cast("long").alias("offset"))
    items = write_table(pieces.select(F.col("length").cast("long").alias("used"), F.array(member).alias("members")), f"{folder}/items")
    final = items.where(F.col("used") >= sequence_tokens - slack)
    open_items = items.where(F.col("used") < sequence_tokens - slack)
    count = open_items.count()
    groups, level = ceil(count / group_items), 0
    while groups:
        packed = write_table(_pack_groups(open_items, groups, sequence_tokens), f"{folder}/round-{level}")
        full = F.col("used") >= sequence_tokens - slack
        left = packed.where(~full).count()
        if groups == 1 or left == count:
            final = final.unionByName(packed)
            break
        final, open_items = final.unionByName(packed.where(full)), packed.where(~full)
        count, groups, level = left, max(ceil(groups / fan_in), ceil(left / group_items)) if left else 0, level + 1
    numbered = final.withColumn("sequence_id", F.monotonically_increasing_id())
    placed = numbered.select("sequence_id", F.explode("members").alias("m"))
    return placed.select(*[F.col("m").getField(c).alias(c) for c in columns], "sequence_id", F.col("m.offset").alias("offset"))
