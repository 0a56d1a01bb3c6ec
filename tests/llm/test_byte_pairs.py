import base64
import hashlib
import os
import random

import pytest
import tiktoken

from factorlab.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def ranks():
    return jobs.tokenizer_file(jobs.BYTE_RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    rank_of = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=rank_of, special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(make_docs, ranks, library, odd_rows, odd_texts):
    texts = odd_rows + odd_texts
    encoded = byte_pairs.encode_documents(make_docs(texts), ranks, chunk_chars=2000)
    decoded = {r.doc_id: r.decoded for r in byte_pairs.decode_documents(encoded, ranks).collect()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {i: bytes(b).decode() for i, b in decoded.items()} == {i: t or "" for i, t in enumerate(texts)}


@pytest.mark.parametrize("letters", ["ab ", "a'sre \n", "  \n\tx", "日é1!' ", "a"])
def test_chunks_stitch_anywhere(ranks, library, letters, monkeypatch):
    monkeypatch.setattr(byte_pairs, "UNSURE", 4)
    pairs, rng, seams = byte_pairs.byte_pairs(ranks), random.Random(letters), 0
    for size in (20, 33, 64):
        text = "".join(rng.choice(letters) for _ in range(1500))
        starts = range(0, len(text), size)
        chunks = [{"text": text[a:a + size]} | pairs.encode_chunk(text[a:a + 2 * size], size if a != starts[-1] else None) for a in starts]
        seams += sum(c["seam"] is not None for c in chunks)
        assert pairs.stitch(chunks) == pairs.encode(text)
        assert pairs.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
    assert (seams > 0) == (len(set(letters)) > 1)


def test_repeated_rows_missing_ids_and_long_runs(spark, ranks, library):
    rows = [(1, "one two " * 900), (1, "one two " * 900), (None, "x" * 9000), (2, " " * 9000 + "y"), (3, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ids string")
    got = byte_pairs.encode_documents(docs, ranks, chunk_chars=2048).collect()
    assert sorted(map(repr, got)) == sorted(repr(type(got[0])(doc_id=i, ids=library.encode_ordinary(t or ""))) for i, t in rows)
    assert byte_pairs.encode_documents(docs.limit(0), ranks).collect() == []


def test_digests_of_a_folder(spark, test_data_root, library, odd_texts):
    rows = jobs.byte_pair_digests(spark, os.path.join(test_data_root, "odd")).collect()
    want = sorted((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
                  for t in odd_texts for ids in [library.encode_ordinary(t or "")])
    assert sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows) == want
