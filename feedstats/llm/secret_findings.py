"""Find credentials in texts, and sort out false positives with a random forest.

Any long run of key characters is a candidate, and so is any value, however
short, that is assigned to a name with a credential word in it. What tells a
credential from a checksum, an order number or a file name is how it looks and
where it stands: its length, how often it changes between letters, digits and
other characters, how much of it is made of ordinary words, the path of the
text, and the words around it. A forest learns that from labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

KEY_RUN = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
SPACE = r"[\x20\x09-\x0D]+"

# At most so many labelled findings are learnt from, chosen by hash.
MAX_LABELLED = 20_000
TREES = 40
DEPTH = 8

# Ordinary words that file names, addresses and identifiers are made of.
DICTIONARY = """
about account address api app archive asset base blob book build chapter class client code commit common config content core
css data date default demo dist doc docs document download draft edition error example export feature file final font form
guide help home html http https image img import index info item java lib license link list local log mail main master media
menu model module name news note number object order page part photo picture post print product public readme record release
report review sample script search section service session setup site source static style table tag template test text theme
title tool type update upload user util value version video view web week work www year
""".split()

# Words that introduce a credential.
CREDENTIAL_WORDS = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
# A name with such a word and the sign that assigns to it.
ASSIGNMENT = rf"(?:{CREDENTIAL_WORDS})[\w.\-]{{0,64}}[\"'`\])]{{0,3}}\s{{0,3}}(?:=>|:=|[=:])"
# The value after it, if no line end follows: quoted up to the quote, else up to a separator.
ASSIGNED = ASSIGNMENT + r"\s{0,3}(?:(?i:bearer|basic)\s{1,3})?[\"'`]?((?<=[\"'`])[^\s\"'`]+|(?<![\"'`])[^\s\"'`&;,]+)(?![^\n]*\n)"
# Paths of texts that hold examples rather than live credentials.
EXAMPLE_PATHS = r"(?i)(^|[/_.\-])(tests?|examples?|samples?|fixtures?|docs?|mocks?)([/_.\-]|$)|\.lock$"

FINDING = ["before", "value", "after", "path"]


def find_candidates(texts: DataFrame, keep: list[str], path: Column | None = None) -> DataFrame:
    """One row per candidate in the column ``text``: the columns ``keep``, ``word`` (its word's number, from 0) and ``FINDING``.

    ``before`` holds the two words before it and what precedes it in its own word.
    Of an assigned value with white space in it, the first word is the candidate.
    """
    assigns = F.col("text").rlike(ASSIGNMENT)
    words = texts.where(F.col("text").rlike(KEY_RUN) | assigns).select(*keep, F.split("text", SPACE).alias("_words"), assigns.alias("_assigns"), (path if path is not None else F.lit(None).cast("string")).alias("path"))
    runs = lambda w: F.regexp_extract_all(w, F.lit(KEY_RUN), F.lit(0))
    # Words hold no line end, so one marks where the word itself begins.
    line = lambda w, i: F.concat(F.concat_ws(" ", F.get("_words", i - 2), F.get("_words", i - 1)), F.lit("\n"), w)
    assigned = lambda w, i: F.array_except(F.regexp_extract_all(line(w, i), F.lit(ASSIGNED), F.lit(1)), runs(w))
    found_in = lambda values: F.flatten(F.transform("_words", lambda w, i: F.transform(values(w, i), lambda v: F.struct(i.alias("word"), v.alias("value")))))
    of_runs = found_in(lambda w, i: runs(w))
    found = words.select("*", F.explode(F.when(F.col("_assigns"), F.concat(of_runs, found_in(assigned))).otherwise(of_runs)).alias("_f"))
    at = F.col("_f.word")
    own = F.call_function("substring_index", F.element_at("_words", at + 1), F.col("_f.value"), F.lit(1))
    before = F.concat_ws(" ", F.try_element_at("_words", F.when(at >= 2, at - 1)), F.try_element_at("_words", F.when(at >= 1, at)), own)
    # Word numbers count words only, so an empty first piece before leading white space does not.
    first = F.when(F.element_at("_words", 1) == "", 1).otherwise(0)
    return found.select(*keep, (at - first).alias("word"), before.alias("before"), F.col("_f.value").alias("value"), F.coalesce(F.try_element_at("_words", at + 2), F.lit("")).alias("after"), "path")


def finding_features() -> dict[str, Column]:
    """What the forest looks at, from the columns ``FINDING``."""
    value, size = F.col("value"), F.length("value").cast("double")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    before, flag = F.coalesce("before", F.lit("")), lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return {
        "length": size,
        "letter_digit_changes": count(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])") / size,
        "case_changes": count(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])") / size,
        "separators": count(r"[+/_=\-]") / size,
        "digits": count("[0-9]") / size,
        "beyond_hexadecimal": count("[g-zG-Z]") / size,
        "ordinary_words": 1 - F.length(F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / size,
        "example_path": flag(F.col("path").rlike(EXAMPLE_PATHS)),
        "credential_word": flag(before.rlike(CREDENTIAL_WORDS)),
        "assigned": flag(before.rlike(r"[=:]\s*[\"'`]?$")),
        "quoted": flag(before.rlike(r"[\"'`]$")),
        "in_address": flag(before.rlike(r"(?i)://|www\.|[/@.]$")),
        "sentence_goes_on": flag(F.col("after").rlike("^[a-z]+[,.]?$")),
    }


def _with_features(findings: DataFrame) -> DataFrame:
    features = {f"_{name}": column for name, column in finding_features().items()}
    rows = findings.where("length(value) > 0").select("*", *(c.alias(n) for n, c in features.items()))
    return VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows).drop(*features)


def judge_findings(candidates: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to ``candidates``, both as by ``FINDING``.

    ``labelled`` has a ``label`` of 1 for credentials and 0 for false positives;
    other labels are left out. With no findings to learn from, every candidate
    counts as a secret and ``probability`` is null.
    """
    known = _with_features(labelled.where("label in (0, 1)").orderBy(F.xxhash64(*FINDING), *FINDING).limit(MAX_LABELLED)).select("_features", F.col("label").cast("double").alias("label"))
    if known.isEmpty():
        return candidates.withColumns({"probability": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    forest = RandomForestClassifier(featuresCol="_features", numTrees=TREES, maxDepth=DEPTH, seed=0, probabilityCol="_probability", predictionCol="_prediction", rawPredictionCol="_raw")
    judged = forest.fit(known).transform(_with_features(candidates))
    chance = vector_to_array("_probability")
    return judged.select(*candidates.columns, F.coalesce(F.get(chance, F.lit(1)), F.lit(0.0)).alias("probability")).withColumn("is_secret", F.col("probability") >= threshold)


def find_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The candidates in the texts of ``docs``: ``doc_id, word, value, probability, is_secret``.

    Null and empty texts have none; repeated rows give repeated findings.
    """
    return judge_findings(find_candidates(docs, ["doc_id"]), labelled).select("doc_id", "word", "value", "probability", "is_secret")
