import os

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, or from (doc_id, text) pairs; the columns beside
    the text carry names that operators also use for their results."""

    def make(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        schema = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, component string"
        return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", None, "y") for i, t in pairs], schema).repartition(3)

    return make


@pytest.fixture(scope="session")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="session")
def odd_texts(test_data_root):
    """The texts of the small table with nulls, repeated rows and very long documents."""
    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(test_data_root, "odd", "documents.parquet"), columns=["text"])["text"].to_pylist()


#: Made-up texts: empty, blank, unusual white space, characters of several bytes, repeats, long words.
ODD = [None, "", " ", "\n\n", "one", "a  b\t c\x0bd\x0ce\rf\n", "▁▁ x", "日本語 と émoji 🙂🙂 <s> </s>", "ab " * 400, "x" * 3000,
       "Ab " * 400, "the cat\nthe cat\n \nthe dog", "été NULL\x00 end", "  nbsp wide", "<|endoftext|> tail"]


@pytest.fixture()
def odd_rows():
    return ODD
