import hashlib
import random
import re
from collections import Counter, defaultdict

from factorlab.llm import exact_dedup, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_duplicates_match_a_plain_grouping(make_docs, odd_rows):
    texts = odd_rows + odd_rows[3:9] + ["same"] * 40 + ["Same", "same ", "same\n"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for capacity in (1, 100):  # one entry a bucket splits the directory to its full depth
        got = exact_dedup.exact_duplicates(make_docs(texts), capacity=capacity, bits=6)
        assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
        assert {tuple(r) for r in got.collect()} == want
    kept = exact_dedup.drop_exact_duplicates(make_docs(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_directory_splits_only_overfull_buckets(spark):
    rows = [(k << 60,) for k in (0, 0, 0, 1, 5)]  # leading bits 0000, 0001 and 0101
    got = {r.cell: (r.bucket, r.depth) for r in exact_dedup.directory(spark.createDataFrame(rows, "key long"), 3, 4).collect()}
    assert got == {0: (0, 4), 1: (1, 4), 5: (1, 2)}


def test_texts_that_share_a_key_stay_apart(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (3, "a", 7)], "doc_id long, content string, key long")
    got = exact_dedup.build_index(rows, scratch_dir).orderBy("keep_id").collect()
    assert [(r.keep_id, r.group_size) for r in got] == [(2, 1), (3, 2)]
    assert sorted(r.chain for r in got) == [0, 1]


def test_the_directory_assigns_texts_to_buckets_of_its_capacity(make_docs, scratch_dir):
    rows = exact_dedup.keyed(make_docs([f"text {i % 700}" for i in range(900)]))
    index = exact_dedup.build_index(rows, scratch_dir, capacity=50).collect()
    held = Counter((r.bucket, r.depth) for r in index)
    assert len(index) == 700 and max(held.values()) <= 50 and len(held) > 700 / 50
    for r in index:  # a bucket's number is the leading bits of its keys
        assert r.bucket == (r.key % 2**64) >> (64 - r.depth)


def test_empty_tables(make_docs):
    none = make_docs(["x"]).limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert quality_rules.judge_documents(none).count() == 0


def base_by_hand(text):
    """The base measures by plain Python."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    seen, dups = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dups += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dups, len(repeated), failed)


def test_base_measures_match_plain_python(make_docs, odd_rows, odd_texts):
    rng = random.Random(3)
    loops = [" ".join(rng.choice("ab") for _ in range(n)) for n in (7, 8, 9, 30, 200)]  # windows recur and overlap
    texts = odd_rows + loops + odd_texts[:300]
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.base_measures(make_docs(texts)).collect()}
    assert got == {i: base_by_hand(t) for i, t in enumerate(texts)}


def test_documents_left_with_little_beside_boilerplate_are_rejected(make_docs):
    rng = random.Random(5)
    own = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    menu = "Home  about contact terms privacy careers press help login search news sport weather travel food shop jobs cars maps tv"
    texts = [own(40) + "\n" + menu.upper() for _ in range(30)] + [menu + "\n" + own(1)] + [own(30)] * 30
    got = {r.doc_id: (r.boilerplate_words, r.kept) for r in quality_rules.judge_documents(make_docs(texts)).collect()}
    assert all(got[i] == (20, True) for i in range(30))
    assert got[30] == (20, False)
    assert all(got[i] == (0, True) for i in range(31, 61)), "copies of one text are not boilerplate"


def test_template_pages_are_rejected_in_hosts_of_any_size(make_docs):
    rng = random.Random(7)
    own = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    template = "\n".join(own(20) for _ in range(4))
    for others in (10, 4000):
        texts = [f"{template}\n{own(15)}" for _ in range(30)] + [own(30) for _ in range(others)]
        got = {r.doc_id: r.kept for r in quality_rules.judge_documents(make_docs(texts)).collect()}
        assert [got[i] for i in range(len(texts))] == [False] * 30 + [True] * others


def test_boilerplate_lines_are_removed_from_texts(make_docs):
    texts = [f"Own line {i}\n\n  HOME  about\nlast {i}" for i in range(30)] + ["home about", "Home\nabout", None, ""]
    docs = make_docs(texts)
    cleaned = quality_rules.remove_boilerplate(docs)
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.schema == docs.schema
    assert [got[i] for i in range(34)] == [f"Own line {i}\n\nlast {i}" for i in range(30)] + ["", "Home\nabout", None, ""]
    judged = quality_rules.judge_documents(docs).collect()
    assert all(r.n_words - r.boilerplate_words == len(WORD.findall(got[r.doc_id] or "")) for r in judged)
