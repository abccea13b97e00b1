"""Benchmark items in documents: whole copies, changed questions and odd rows."""

import re

from feedstats.llm.decontaminate import find_contaminated_documents, find_contamination
from feedstats.llm.storage import read_corpus_table

# Made-up questions.
ITEM = "When Alice walks 12 km to the old mill and Bob walks 7 km from there, how far apart are Alice and Bob after 3 hours of rest by the river?"
OTHER = ITEM.replace("Alice", "Carol").replace("12", "31").replace("Bob", "Dave")
MIXED = ITEM.replace("Alice walks", "Carol walks").replace("7 km", "12 km")
SHORT = "Alice gave 5 red apples to Bob and then Alice gave 5 more to Carol"
UNSTEADY = "Erin gave 7 red apples to Dave and then Frank gave 3 more to Dave"


def test_finds_the_documents_with_whole_items(spark, sf01):
    words = lambda t: " " + " ".join(re.findall(r"\w+", (t or "").lower())) + " "
    items = [words(r.text) for r in read_corpus_table(spark, sf01, "benchmark").collect()]
    expected = {r.doc_id for r in read_corpus_table(spark, sf01, "documents").collect() if any(i in words(r.text) for i in items)}
    assert expected and {r.doc_id for r in find_contaminated_documents(spark, sf01).collect()} == expected


def test_changed_names_and_numbers_must_be_consistent(spark):
    docs = spark.createDataFrame([(1, f"so: {ITEM} yes"), (2, f"so: {OTHER} yes"), (3, MIXED), (4, None), (5, ""), (6, "1 2 3 " * 20_000), (7, ITEM[:30])], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (4, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r.n_changed for r in find_contamination(spark, docs, items).collect()}
    # Most of the third copy is as in the item, whatever its changed values.
    assert rows == {(1, 1): 0, (2, 1): 3, (3, 1): 2}
    assert find_contamination(spark, docs.limit(0), items).count() == 0 and find_contamination(spark, docs, items.limit(0)).count() == 0


def test_inconsistent_values_remove_only_their_windows(spark):
    docs = spark.createDataFrame([(1, ITEM.replace("are Alice", "are Carol")), (2, UNSTEADY)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, SHORT)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(spark, docs, items).collect()} == {(1, 1)}


def test_copies_in_another_case(spark):
    text = "Then Alice met Bob near Paris while Carol and Dave went to Rome with Erin and Frank"
    docs = spark.createDataFrame([(1, text.lower()), (2, text.upper())], "doc_id long, text string")
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert {r.doc_id for r in find_contamination(spark, docs, items).collect()} == {1, 2}


def test_items_of_numbers_and_names_and_short_items(spark):
    texts = ["12 + 7 - 3 + 44 - 9 + 15 - 2 + 31 - 6 =", "Alice Bob Carol Dave Erin Frank Grace Heidi Ivan Judy", "Who wrote Emma?"]
    docs = spark.createDataFrame([(i, f"so {t} yes") for i, t in enumerate(texts)] + [(9, "1 2 3 4 5 6 7 8 9 10 11 12 who wrote it")], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(spark, docs, items).collect()} == {(0, 0), (1, 1), (2, 2)}
