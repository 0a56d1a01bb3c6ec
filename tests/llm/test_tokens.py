import itertools
import os
import random
import time
import zlib
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from factorlab.llm import jobs, packing, segmentation, token_counts


def test_token_counts_match_the_library(make_docs, piece_model, odd_rows, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    rng = random.Random(1)
    noise = ["".join(rng.choice("aeinrst .,▁\n\t日é0$") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts = odd_rows + noise + odd_texts[:400]
    got = token_counts.count_tokens(make_docs(texts), piece_model, max_tokens=50).collect()
    want = {i: (len((t or "").encode()), n := len(library.encode(t or "")), n > 50) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == want


def test_state_maps_compose_in_any_grouping(piece_model):
    counter = token_counts.token_counter(piece_model)
    text = "the  quick brown\nfox jumpsoverthelazydog   and\n\n runs" * 3
    for size in (1, 2, 5, 17, 1000):
        assert counter.count(text, chunk_chars=size) == counter.count(text)
    spaced = token_counts.SPACE + text.replace(" ", token_counts.SPACE)
    maps = [counter.state_map(spaced[k:k + 7]) for k in range(0, len(spaced), 7)]
    right = reduce(lambda done, m: counter.compose(m, done), reversed(maps))
    assert right == reduce(counter.compose, maps)


@pytest.fixture(scope="module")
def lattice():
    """A small made-up model: a few pieces, and a byte piece for every value."""
    plain = {"▁": -4.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -3.0, "ba": -3.5, "aba": -4.5, "▁ab": -5.5}
    pieces = [*plain, *(f"<0x{b:02X}>" for b in range(256))]
    return segmentation.PieceLattice(pieces, [*plain.values()] + [0.0] * 256, {b: len(plain) + b for b in range(256)}, list(range(len(plain))))


def every_path(lattice, text):
    """Scores of all segmentations, by enumeration."""
    text = "▁" + text.replace(" ", "▁")

    def walk(at):
        if at == len(text):
            yield 0.0
        else:
            for end, score, _ in lattice.edges(text, at):
                for rest in walk(end):
                    yield score + rest

    return sorted(walk(0), reverse=True)


def test_n_best_matches_enumeration(lattice):
    for letters in itertools.product("ab \nz", repeat=5):
        text = "".join(letters)
        for n in (1, 2, 5):
            found = lattice.n_best(text, n)
            assert np.allclose([s for s, _ in found], every_path(lattice, text)[:n])
            assert len({ids for _, ids in found}) == len(found)
            assert all(lattice.decode(ids) == text for _, ids in found)


def test_decoding_costs_less_than_a_python_step_for_each_piece(lattice):
    text = "ab ba " * 20_000
    ids = lattice.n_best(text, 1)[0][1]
    pieces = {int.from_bytes(number, "little"): piece.replace("▁", " ") for piece, (_, number) in lattice.piece.items()}

    def piece_by_piece():
        return "".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:]

    def seconds(decode):
        start = time.process_time()
        assert decode() == text
        return time.process_time() - start

    fast, slow = (min(seconds(f) for _ in range(7)) for f in (lambda: lattice.decode(ids), piece_by_piece))
    assert fast < 0.7 * slow


def test_texts_split_alike_with_and_without_runs_of_blanks():
    for letters in itertools.product("a \n\0", repeat=6):
        text = "".join(letters)
        assert [s for s in segmentation.split_segments(text) if s] == segmentation.SEGMENTS.findall(text)


def test_full_worker_keeps_early_segments_and_the_same_results(lattice, monkeypatch):
    texts = ["".join(letters) for letters in itertools.product("ab z", repeat=5)]
    lattice.clear()
    want = [lattice.n_best(text, 3) for text in texts]
    early = list(lattice)[:20]
    monkeypatch.setattr(segmentation, "MAX_SEGMENTS", 30)
    monkeypatch.setattr(segmentation, "LASTING_SEGMENTS", 20)
    lattice.clear()
    assert [lattice.n_best(text, 3) for text in texts] == want
    assert list(lattice)[:20] == early and len(lattice) <= 31


def test_new_words_are_searched_together_with_the_same_paths(lattice, monkeypatch):
    words = ["".join(letters) for size in (3, 6) for letters in itertools.product("ab" if size == 6 else "abz", repeat=size)]
    lattice.clear()
    want = {" " + word: lattice[" " + word] for word in words}
    lattice.clear()
    alone, forward = [], lattice.forward
    monkeypatch.setattr(lattice, "forward", lambda text: alone.append(text) or forward(text))
    lattice.n_best(" ".join(words), 1)
    assert all("z" in text for text in alone if text)  # no piece has this letter
    assert {segment: lattice[segment] for segment in want} == want


def test_texts_of_any_total_length_are_segmented_alike(lattice, monkeypatch):
    texts = ["", "ab ba", "", "a  b\nz", "ab " * 50, "ba"]
    want = [lattice.n_best(text, 3) for text in texts]
    assert list(lattice.n_best_of_each(texts, 3)) == want
    monkeypatch.setattr(segmentation, "MAX_BLOCK_CHARS", 8)
    assert list(lattice.n_best_of_each(texts, 3)) == want


def test_segmentations_decode_to_the_text(make_docs, piece_model, odd_rows, odd_texts):
    texts = odd_rows + odd_texts[:60]
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    rows = segmentation.segment_documents(make_docs(texts), piece_model).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.round_trip == ("▁" not in text)
        assert r.n_pieces == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        if r.rank == 1 and "\x00" not in text:
            assert library.decode(r.ids) == text.replace("▁", " ")


def test_every_segmentation_is_returned_with_its_pieces(spark, make_docs, scratch_dir, piece_model, odd_rows):
    make_docs(odd_rows).write.parquet(f"{scratch_dir}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    rows = jobs.piece_segmentations(spark, scratch_dir).collect()
    assert {r.doc_id for r in rows} == set(range(len(odd_rows)))
    assert all(library.decode(r.ids) == (odd_rows[r.doc_id] or "").replace("▁", " ") for r in rows if "\x00" not in (odd_rows[r.doc_id] or ""))
    assert len({(r.doc_id, *r.ids) for r in rows}) == len(rows)


@pytest.fixture(scope="module")
def word_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_packed_pieces_hold_every_token_once(make_docs, word_tokenizer, odd_rows, odd_texts):
    texts, limit = odd_rows + odd_texts[:300], 512
    pieces = packing.cut_documents(make_docs(texts), word_tokenizer, 1, limit)
    got = packing.pack_sequences(pieces, limit, group_items=40, fan_in=2, slack=2).collect()
    library = Tokenizer.from_str(word_tokenizer)
    want = set()
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        want |= {(i, k // limit, k, len(p := ids[k:k + limit]), zlib.crc32(np.array(p, "<u4").tobytes())) for k in range(0, len(ids), limit)}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got} == want and len(got) == len(want)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= limit
    assert len(sequences) <= 1.02 * -(-sum(sequences.values()) // limit) + 1
    assert packing.pack_sequences(pieces.limit(0), limit).count() == 0


def test_best_fit_uses_the_fullest_bin():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    assert packing.best_fit([], 10) == []


def test_long_texts_without_blanks_need_memory_in_proportion(lattice):
    import tracemalloc

    peaks = []
    for size in (20_000, 80_000):
        tracemalloc.start()
        assert len(lattice.n_best("ab" * (size // 2), 3)) == 3
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 5 * peaks[0] and peaks[1] < 1000 * 80_000
