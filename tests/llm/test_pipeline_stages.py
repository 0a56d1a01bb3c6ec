"""Each stage of the document pipeline on small tables, some without optional columns or labels."""

import random

import pytest

import corpus_pipeline
from factorlab.llm import language_id, samples
from factorlab.llm.personal_data import find_spans, redact

ENGLISH = "the cat sat on the mat and then it went away with the other one "
GERMAN = "der hund und die katze sind nicht mehr in dem haus, aber das ist gut "


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_unknown_languages_go(spark):
    rows = [(i, (GERMAN if i % 2 else ENGLISH) + f"{i}", "de" if i % 2 else "en", 7) for i in range(60)]
    rows += [(100, "12 34", None, 1), (101, None, "en", 1), (102, "", None, 1), (103, ENGLISH, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(4)
    kept = stage("language identification")(spark, docs, "")
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {*range(60), 103}


def test_without_labels_only_texts_without_letters_go(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None), (2, "?!", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in stage("language identification")(spark, docs, "").collect()] == [1]
    assert stage("language identification")(spark, docs.limit(0), "").collect() == []


def test_copies_and_near_copies_go(spark):
    words = [f"w{i}" for i in range(60)]
    near = " ".join(words[:-1] + ["end"])
    docs = spark.createDataFrame([(1, " ".join(words), "x"), (2, " ".join(words), "y"), (3, near, None), (4, None, "z")], "doc_id long, text string, kept string")
    assert sorted(r.doc_id for r in stage("exact deduplication")(spark, docs, "").collect()) == [2, 3, 4]
    left = stage("near-duplicate removal")(spark, docs, "").collect()
    assert len(left) == 2 and {r.doc_id for r in left} > {4}


def test_personal_data_is_replaced_with_or_without_a_length_column(spark):
    docs = spark.createDataFrame([(1, "write to a@b.org", 16), (2, None, 0)], "doc_id long, text string, n_chars int")
    clean = stage("personal data")(spark, docs, "")
    assert clean.schema == docs.schema and sorted(map(tuple, clean.collect())) == [(1, "write to <email>", 16), (2, None, None)]
    assert stage("personal data")(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text"]


def test_everything_left_is_packed(spark):
    docs = spark.createDataFrame([(1, ENGLISH), (2, None)], "doc_id long, text string")
    assert {r.doc_id for r in stage("sequence packing")(spark, docs, "").collect()} == {1, 2}


@pytest.mark.parametrize("spelling", [str, str.upper, str.title, str.capitalize])
def test_planted_secrets_and_accounts_are_found(spelling):
    """Recall over made-up secrets and accounts behind every spelling of their cues."""
    rng, found, planted = random.Random(3), 0, 0
    cues = ["password", "passwd", "api-key", "api_key", "apiKey", "token", "secret", "customer id", "user id", "iban", "passport", "account number"]
    for cue in cues:
        for between in (": ", "=", ' = "'):
            value = "".join(rng.choice("abcdef0123456789") for _ in range(20)) + "7"
            text = f"İstanbul and {spelling(cue)}{between}{value}" + '"' * between.count('"') + " then prose"
            planted += 1
            found += value not in redact(text, find_spans(text)) and text[:12] == redact(text, find_spans(text))[:12]
    assert found >= 0.9 * planted


def test_cue_without_a_digit_after_it_is_prose():
    assert find_spans("a token: yesterday, PassWord: required") == []


def test_sample_is_bounded_and_the_same_as_ranking_everything(spark, monkeypatch):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat('a', int(id % 50)) AS text", "CAST(id % 3 = 0 AS string) AS label")
    few = samples.labelled_sample(docs, docs, "label", 20)
    monkeypatch.setattr(samples, "_low_hashes", lambda thin, n: thin)
    assert few == samples.labelled_sample(docs, docs, "label", 20)
    assert len(few) == 40


def test_kernel_is_the_share_of_common_n_grams():
    """The similarity of hashed presence vectors against sets of n-grams."""
    def grams(text, n):
        return {text[k:k + n] for k in range(len(text) - n + 1)}

    texts = ["abcab", "bcabd", "xyz"]
    rows = language_id.presence(texts)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            want = sum(len(grams(a, n) & grams(b, n)) / (len(grams(a, n)) * len(grams(b, n))) ** 0.5 for n in (1, 2, 3))
            assert abs(float(rows[i] @ rows[j]) - want) < 1e-5
