"""Near-duplicate groups against a comparison of every pair."""

import re

from feedstats.llm.near_duplicates import near_duplicate_documents, near_duplicates
from feedstats.llm.storage import read_corpus_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def every_pair(rows):
    """doc_id -> (set size, smallest doc_id reachable), comparing all documents that share a shingle."""
    sets, root, holders = {d: shingles(t) for d, t in rows}, {d: d for d, _ in rows}, {}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for d, own in sets.items():
        for other in {o for s in own for o in holders.get(s, ())}:
            both = len(own & sets[other])
            if 100 * both >= 75 * (len(own) + len(sets[other]) - both):
                a, b = sorted((top(d), top(other)))
                root[b] = a
        for s in own:
            holders.setdefault(s, []).append(d)
    return {d: (len(sets[d]), top(d)) for d in sets}


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_equals_every_pair_on_the_documents(spark, sf01):
    rows = [tuple(r) for r in read_corpus_table(spark, sf01, "documents").select("doc_id", "text").collect()]
    assert found(near_duplicate_documents(spark, sf01)) == every_pair(rows)


def test_groups_larger_than_a_short_list_and_common_passages(spark):
    word = lambda i: f"w{i * 7919 % 100003}"
    text = lambda start, n: " ".join(word(i) for i in range(start, start + n))
    rows = [(i, text(0, 60 + i % 12)) for i in range(60)]  # a chain of near copies, each length several times
    rows += [(100 + i, text(5000, 60) + " " + text(10000 + 50 * i, 12 + i)) for i in range(40)]  # one passage, other ends
    rows += [(200 + i, text(5000, 60) + " " + text(10000 + 50 * i, 12 + i) + " end") for i in range(40)]  # near copies of those
    rows += [(300 + i, text(20000 + 200 * i, 80)) for i in range(20)]
    assert found(near_duplicates(spark, spark.createDataFrame(rows, SCHEMA))) == every_pair(rows)


def test_pairs_within_a_large_template_family(spark):
    template, words = " ".join(f"t{i}" for i in range(84)), lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(i, f"{template} {words(f'p{i // 2}', 6)} {words(f'd{i}', 14)}") for i in range(600)]  # 80 shingles of all, 6 of a pair, 14 own
    expected = every_pair(rows)
    assert len({root for _, root in expected.values()}) == 300
    assert found(near_duplicates(spark, spark.createDataFrame(rows, SCHEMA))) == expected


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE\ntwo"), (6, "one two three"), (7, "Éa b c d e"), (8, "éa b c d e"), (9, "x " * 50_000), (10, "X x x x x x")]
    docs = spark.createDataFrame([(d, t, "a", 1, "s") for d, t in rows], SCHEMA + ", node string, value int, sketch string")
    assert found(near_duplicates(spark, docs)) == every_pair(rows)
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    a, b = "a b c d e f g", "h i j k l m n"
    rows = near_duplicates(spark, spark.createDataFrame([(3, a), (3, b), (2, a), (5, b), (None, a), (None, "z")], SCHEMA)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(3, 2, False), (2, 2, True), (5, 2, False), (None, 2, False), (None, None, False)}
