"""Credential findings on made-up texts."""

from feedstats.llm.secret_findings import find_candidates, find_secrets, judge_findings

# All strings below are made up for the test.
HEX = "24be64439e3e49cf46b2d0a1f3602a3d0b907ff1"
FINDING = "label int, before string, value string, after string, path string"


def labelled(spark):
    digits = lambda i: str(10**15 + i * 7_777_777_777)
    value = lambda i: f"{i * 0x9E3779B97F4A7C15 % 2**160:040x}"
    return spark.createDataFrame([(1, 'the token = "', value(i), "and", None) for i in range(1, 80)] + [(0, "card ", digits(i), "and", None) for i in range(80)] + [(0, "commit ", value(i), "into", None) for i in range(1, 80)], FINDING)


def test_candidates_with_their_neighbours(spark):
    docs = spark.createDataFrame([(1, f' a b token = "{HEX}"\nend'), (2, None), (3, ""), (4, "longwordwithoutanydigits x"), (5, f"k={HEX};{HEX}")], "doc_id long, text string")
    rows = find_candidates(docs, ["doc_id"]).orderBy("doc_id").collect()
    assert [(r.doc_id, r.word, r.before, r.value, r.after) for r in rows] == [(1, 4, 'token = "', HEX, "end"), (4, 0, "", "longwordwithoutanydigits", "x"), (5, 0, "k=", HEX, ""), (5, 0, "k=", HEX, "")]


def test_candidates_without_digits_and_short_passwords(spark):
    texts = ['password = "hunter!" and', "db_password: s3$cr!t", "PWD=ab!c;x=1", "Authorization: Bearer a.b.c", "key QwErTyUiOpAsDfGh end", "a short text: none"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.word, r.value) for r in find_candidates(docs, ["doc_id"]).collect()}
    assert found == {(0, 2, "hunter!"), (1, 1, "s3$cr!t"), (2, 0, "ab!c"), (3, 1, "Bearer"), (3, 2, "a.b.c"), (4, 1, "QwErTyUiOpAsDfGh")}


def test_forest_removes_false_positives(spark):
    docs = spark.createDataFrame([(1, f'text the token = "{HEX}" and so on'), (2, f"merged commit {HEX} into main"), (3, "card 4785380592391139 and")], "doc_id long, text string")
    assert {r.doc_id: r.is_secret for r in find_secrets(docs, labelled(spark)).collect()} == {1: True, 2: False, 3: False}


def test_without_labels_or_candidates(spark):
    docs = spark.createDataFrame([(1, HEX), (2, "x")], "doc_id long, text string")
    assert [(r.doc_id, r.probability, r.is_secret) for r in find_secrets(docs, labelled(spark).limit(0)).collect()] == [(1, None, True)]
    assert find_secrets(docs.where("doc_id = 2"), labelled(spark)).count() == 0
    odd = spark.createDataFrame([(None, None, HEX, None, None), (1, None, None, None, None), (1, "", HEX, "", "")], FINDING)
    assert judge_findings(odd.drop("label"), odd).count() == 2
