from itertools import permutations

from factorlab.llm.filter_audit import FILTERS, audit_filters

LONG = " ".join(f"w{i}" for i in range(100))

#: Made-up texts with the filters that they fail.
ROWS = [
    (1, LONG, "en", ""), (2, LONG, "en", "E"), (3, "", "en", "A"), (4, None, None, "AE"), (5, "a a a $", "en", "ABD"),
    (6, LONG.upper(), None, "C"), (7, "\x0b  ONE", "en", "AC"), (8, LONG + " |", "en", "D"), (None, LONG, "en", ""),
]


def expected(labels):
    """Every document through every order, one at a time."""
    out = {}
    for part in {lang or "" for _, _, lang, _ in ROWS}:
        for order in permutations(FILTERS):
            left = [(i, fails) for i, _, lang, fails in ROWS if (lang or "") == part]
            everyone = list(left)
            for step, letter in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if letter in fails]
                left = [x for x in left if x not in gone]
                failing = [fails for _, fails in everyone if letter in fails]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), failing.count(letter),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)]
    for part, order, step in list(out):
        same = [v[1] for (p, o, s), v in out.items() if p == part and o[s - 1] == order[step - 1]]
        out[part, order, step].append(sum(same))
    return out


def test_every_order_matches_brute_force(spark):
    labels = {2: (1, 0), 3: (0, 1), 5: (1, 1), 8: (None, 1), 99: (1, 1)}
    docs = spark.createDataFrame([(i, t, lang, "clash", "clash") for i, t, lang, _ in ROWS], "doc_id long, text string, lang string, part string, filter string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2, "doc_id long, quality int, toxic int")
    rows = audit_filters(docs.repartition(4), marks).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows} == expected(labels)
    assert len(rows) == 2 * 120 * 5


def test_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
