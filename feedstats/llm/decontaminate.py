"""Find benchmark items in documents, also with other numbers, names and units.

Each text becomes a template: numbers, capitalised words and units after a
number are replaced by typed placeholders (slots), the other words count
without case or punctuation. Windows of a document's template are joined with
those of the benchmark by hash. A changed window then needs consistent slots:
within one copy, each of its values in the item stands for one value in the
document and the other way round, as when one name is swapped for another
throughout. Windows with the item's own values always count, and as names are
known by their capitals, windows of the plain lower-cased words are joined too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedstats.llm.storage import RunTables, read_corpus_table
from feedstats.llm.words import blocks, mix, split_words, window_starts, windows

WINDOW_WORDS = 8
MAX_SLOTS = 4
MIN_WINDOWS = 6

UNITS = """
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers
mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
ml cl l litre litres liter liters gallon gallons cup cups
s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degree degrees mph kmh
""".split()

_NUMBER, _NAME, _UNIT = np.random.default_rng(7).integers(1, 2**63, 3, dtype=np.uint64)

_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[list(b"0123456789")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True

SIEVE_BITS = 1 << 22


def _between(buf: np.ndarray) -> np.ndarray:
    """Bytes between words: all but letters and digits, and points or commas between two digits."""
    separator = _SEPARATOR[buf]
    digit = _DIGIT[buf]
    inner = np.flatnonzero(digit[:-2] & digit[2:] & ((buf[1:-1] == ord(".")) | (buf[1:-1] == ord(",")))) + 1
    separator[inner] = False
    return separator


_UNIT_HASHES = np.sort(split_words([u.encode() for u in UNITS], _between).hashes())


def template_windows(texts: list[bytes | None], size: int = WINDOW_WORDS) -> tuple[np.ndarray, ...]:
    """Windows of all texts: number of the text, word position, hash, the slot values by word (0: no slot), and whether few words there are slots.

    A window with placeholders is there a second time by its plain words, without slots.
    Windows of mostly placeholders are there by their plain words only: any list of numbers has the same placeholders.
    """
    words = split_words(texts, _between)
    exact = words.hashes(lower=True)
    template = exact.copy()
    first = words.buf[words.start]
    number = _DIGIT[first]
    name = _CAPITAL[first] & ~_CAPITAL[words.buf[words.start + 1]]
    unit = np.zeros(len(exact), dtype=bool)
    after = np.flatnonzero(number[:-1]) + 1
    unit[after] = np.isin(exact[after], _UNIT_HASHES)
    template[number], template[name], template[unit] = _NUMBER, _NAME, _UNIT
    slot = number | name | unit
    at = window_starts(words, size)
    slots = np.concatenate([[0], np.cumsum(slot)])
    n_slots = slots[at + size] - slots[at] if len(at) else at
    few = np.concatenate([np.ones(np.count_nonzero(n_slots <= MAX_SLOTS), dtype=bool), n_slots[n_slots > 0] <= MAX_SLOTS])
    at, plain = at[n_slots <= MAX_SLOTS], at[n_slots > 0]
    values = np.where(slot, exact, np.uint64(0))[at[:, None] + np.arange(size)]
    hashes = np.concatenate([windows(template, size)[at], windows(exact, size)[plain]])
    at = np.concatenate([at, plain])
    text = words.text_of[at]
    return text, at - words.first[text], hashes, np.concatenate([values, np.zeros((len(plain), size), dtype=np.uint64)]), few


def short_sequences(texts: list[bytes | None], sizes: list[int] | None = None) -> tuple[np.ndarray, ...]:
    """Sequences of fewer than ``WINDOW_WORDS`` plain words: number of the text and hash.

    Those of the given ``sizes`` anywhere in the texts, or else the texts that are so short, as a whole.
    """
    words = split_words(texts, _between)
    exact, counts = words.hashes(lower=True), np.diff(words.first)
    found = [np.empty((0, 2), dtype=np.uint64)]
    for size in range(1, WINDOW_WORDS) if sizes is None else sizes:
        at = window_starts(words, size) if sizes is not None else words.first[:-1][counts == size]
        if len(at):
            found.append(np.stack([words.text_of[at].astype(np.uint64), mix(windows(exact, size)[at] + np.uint64(size))], axis=1))
    text, sequence = np.concatenate(found).T
    return text.astype(np.int64), sequence


def _windows_of(rows: DataFrame, key: str, sieve: bytes | None = None, sizes: list[int] | None = None) -> DataFrame:
    """``key, at, window, slots, template`` of the windows and short sequences of ``rows`` (``key, text``) that are in the sieve."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sieve, dtype=np.uint8) if sieve is not None else None
        for batch, texts in blocks(batches, "text"):
            text, at, window, slots, few = template_windows(texts)
            short, sequence = short_sequences(texts, sizes)
            text, at, window = np.concatenate([text, short]), np.concatenate([at, np.zeros_like(short)]), np.concatenate([window, sequence])
            slots = np.concatenate([slots, np.zeros((len(short), WINDOW_WORDS), dtype=np.uint64)])
            few = np.concatenate([few, np.ones(len(short), dtype=bool)])
            if bits is not None:
                place = window & np.uint64(SIEVE_BITS - 1)
                hit = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                text, at, window, slots, few = text[hit], at[hit], window[hit], slots[hit], few[hit]
            offsets = pa.array(np.arange(len(text) + 1, dtype=np.int32) * WINDOW_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(at, pa.int64()), pa.array(window.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(slots.ravel().view(np.int64))), pa.array(few)],
                [key, "at", "window", "slots", "template"],
            )

    rows = rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(cut, f"{key} long, at long, window long, slots array<long>, template boolean")


def _sieve(items: DataFrame) -> bytes:
    """A bit map of the window hashes modulo ``SIEVE_BITS``: half a megabyte, whatever the benchmark's size."""
    place = F.col("window").bitwiseAND(SIEVE_BITS - 1) + 1
    parts = items.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = bytearray(SIEVE_BITS // 8)
    for row in parts:
        out[(row.part - 1) * 4096:row.part * 4096] = row.bits
    return bytes(out)


def _short_sizes(benchmark: DataFrame) -> list[int]:
    """Numbers of words that items too short for a window have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches, "text"):
            sizes = np.unique(np.diff(split_words(texts, _between).first))
            yield pa.RecordBatch.from_arrays([pa.array(sizes[(sizes > 0) & (sizes < WINDOW_WORDS)], pa.int64())], ["size"])

    return [r.size for r in benchmark.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "size long").distinct().collect()]


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, n_windows, item_windows, n_changed``.

    One row per document and item. An item counts as found if at least
    ``MIN_WINDOWS`` of its windows, or half of them if it has few, are in the
    document, unchanged or with consistent slots; ``n_changed`` is the number of its slot
    values that differ there. Items of fewer than ``WINDOW_WORDS`` words are
    found where all their words follow each other. Null or empty texts hold
    nothing, repeated rows count once, and other columns are not read.
    """
    tables = RunTables(spark, "decontaminate")
    items = tables.keep(_windows_of(benchmark, "item_id"), "items")
    found = _windows_of(docs, "doc_id", _sieve(items), _short_sizes(benchmark))
    copy = ["doc_id", "item_id", "shift"]
    hits = tables.keep(
        found.drop("template").withColumnsRenamed({"at": "doc_at", "slots": "doc_slots"}).join(items, "window")
        .select("doc_id", "item_id", "at", "template", (F.col("doc_at") - F.col("at")).alias("shift"), F.arrays_zip(F.col("slots").alias("item"), F.col("doc_slots").alias("doc")).alias("slots")),
        "hits",
    )
    differs = F.exists("slots", lambda s: s["item"] != s["doc"])
    slots = hits.select(*copy, F.explode(F.filter("slots", lambda s: s["item"] != 0)).alias("s")).select(*copy, "s.item", "s.doc").distinct()
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(name).alias("value"))
    sides = F.explode(F.array(side("item"), side("doc")))
    unsteady = slots.select(*copy, sides.alias("s")).groupBy(*copy, "s").count().where("count > 1").select(*copy, "s")
    held = hits.where(differs).select(*copy, "at", F.explode(F.filter("slots", lambda s: s["item"] != 0)).alias("v")).select(*copy, "at", "v.item", "v.doc")
    doubtful = held.select(*copy, "at", sides.alias("s")).join(unsteady, [*copy, "s"], "left_semi").select(*copy, "at").distinct()
    counted = hits.where(~differs).drop("slots").union(hits.where(differs).drop("slots").join(doubtful, [*copy, "at"], "left_anti").select(hits.drop("slots").columns))
    changed = slots.where("item != doc").groupBy("doc_id", "item_id").agg(F.count_distinct("item").alias("n_changed"))
    # Windows of mostly placeholders are found unchanged only, so a changed copy needs enough of the others.
    changeable = F.count_distinct(F.when(F.col("template"), F.col("at")))
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("item_windows"), changeable.alias("item_templates"))
    enough = lambda n, size: F.col(n) >= F.least(F.lit(MIN_WINDOWS), F.ceil(F.col(size) / 2))
    return (
        counted.groupBy("doc_id", "item_id").agg(F.count_distinct("at").alias("n_windows"), changeable.alias("n_templates"))
        .join(sizes, "item_id").where(enough("n_windows", "item_windows") | ((F.col("n_templates") > 0) & enough("n_templates", "item_templates")))
        .join(changed, ["doc_id", "item_id"], "left")
        .select("doc_id", "item_id", "n_windows", "item_windows", F.coalesce("n_changed", F.lit(0)).alias("n_changed"))
    )


def find_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Items of the table ``benchmark`` found in the table ``documents``."""
    return find_contamination(spark, read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose ``doc_id`` holds a benchmark item."""
    found = RunTables(spark, "contaminated").keep(find_contamination(spark, docs, benchmark).select("doc_id").distinct(), "ids")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
