"""Class-based bigram language model (Brown clustering) over whole corpora.

A word's probability is that of its class after the context class of the word before it, times that of the word in its
class. Parts of the model that grow with the corpus stay distributed:

- Context classes are those of a bounded number of units: the most frequent words, and endings for all other words. Spark
  counts how often each unit follows each other unit, and units change classes on that square table until no move gains.
- Every word of the corpus has a class of its own choice. Spark counts the context classes before each word; then all words
  move at once to the class whose contexts are most like theirs, and the classes are summed up again. A pass shares only
  the small table of contexts by class. A word's ending adds a little to what was counted, which decides for rare words.
- Scoring looks up frequent words in a broadcast table of bounded size. Only the occurrences of rarer words are
  shuffled to their counts and classes. Words never seen have the class of their ending.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordweave.llm.columns import utf8
from recordweave.session import cut_lineage

# The end of a text is a word of its own; no other word is empty.
END = b""
# Words that are looked up without a shuffle: how many, their bytes together, and the longest one's.
FREQUENT_WORDS = 200_000
FREQUENT_BYTES = 12 << 20
FREQUENT_LENGTH = 4096
# Units of the clustering: frequent words of their own, groups of endings, and the classes they form.
OWN_UNITS = 1024
ENDINGS = 256
CLASSES = 64
PASSES = 12
# Passes in which all words move, and the occurrences that an ending adds to a word's contexts.
WORD_PASSES = 5
ENDING_OCCURRENCES = 3.0
# A word never seen in training counts as this many occurrences; all words get as many on top of theirs.
EXTRA = 0.5
# Weight of the plain class frequencies in the class transitions.
PRIOR = 50.0
# Distinct words that a task counts before it hands on partial sums, and word occurrences that it adds up at a time.
COUNTED_WORDS = 400_000
ADDED_AT_ONCE = 1 << 20


def words_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def ending_unit(word: bytes) -> int:
    return OWN_UNITS + zlib.crc32(word[-3:]) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in utf8(batch.column(0)):
            counts.update(words_of(text))
            if len(counts) >= COUNTED_WORDS:
                yield flushed()
                counts.clear()
    yield flushed()


class Slots(dict):
    """Place of a frequent word in the model's arrays; other words share a place by their ending."""

    def __init__(self, words: list[bytes]) -> None:
        super().__init__((w, i) for i, w in enumerate(words))
        self.shared = len(words) - OWN_UNITS

    def __missing__(self, word: bytes) -> int:
        return self.shared + ending_unit(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def exchange_classes(follows: np.ndarray, classes: int, passes: int = PASSES) -> np.ndarray:
    """Assign units to classes so that the classes of neighbours tell most about each other.

    ``follows[a, b]`` says how often unit b comes right after unit a. Each unit in turn moves to the class that
    raises the likelihood of the class bigrams most, until a pass moves none.
    """
    units = len(follows)
    order = np.argsort(-follows.sum(0), kind="stable")
    label = np.empty(units, np.int64)
    label[order] = np.arange(units) % classes
    member = np.eye(classes)[label]
    after, before = follows @ member, follows.T @ member  # by unit: classes of its right and left neighbours
    table = member.T @ after

    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(passes):
        moved = 0
        for u in order:
            old, own = label[u], follows[u, u]
            right, left = after[u].copy(), before[u].copy()
            if not right.any() and not left.any():
                continue
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            # Pairs with this unit count for their other class wherever the unit goes.
            rows, columns = table.sum(1) + left, table.sum(0) + right
            gain = (h(table + right) - h(table)).sum(1) + (h(table + left[:, None]) - h(table)).sum(0)
            # The class's own cell is in both sums; it takes both changes and the unit's own pairs at once.
            own_cell = np.diag(table)
            gain += (h(own_cell + right + left + own) - h(own_cell + right) - h(own_cell + left) + h(own_cell))
            gain -= h(rows + right.sum() + own) - h(rows) + h(columns + left.sum() + own) - h(columns)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                label[u] = new
                after[:, old] -= follows[:, u]
                after[:, new] += follows[:, u]
                before[:, old] -= follows[u]
                before[:, new] += follows[u]
        if not moved:
            break
    return label


class Numbered(dict):
    """Numbers words as they turn up and keeps the context class of each."""

    def __init__(self, context_class: list[int], slots: Slots) -> None:
        super().__init__()
        self.context_class, self.slots, self.contexts = context_class, slots, []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.contexts.append(self.context_class[self.slots[word]])
        return number


def _count_contexts(unit_words: tuple[bytes, ...], context_class: np.ndarray):
    """How often each word follows each context class: ``word, context, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, class_of_unit = _unit_slots(unit_words), context_class.tolist()
        words, waiting, size = Numbered(class_of_unit, slots), [], 0
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def add_up() -> None:
            nonlocal pairs, counts, waiting, size
            at = np.concatenate([np.zeros((2, 0), np.int64), *waiting], axis=1)
            new, n = np.unique(at[1] * CLASSES + np.array(words.contexts, np.int64)[at[0]], return_counts=True)
            both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
            pairs, waiting, size = both, [], 0

        def flushed() -> Iterator[pa.RecordBatch]:
            add_up()
            names = pa.array(list(words), pa.binary())
            for at in range(0, len(pairs), COUNTED_WORDS):
                part = pairs[at:at + COUNTED_WORDS]
                yield pa.RecordBatch.from_arrays([names.take(pa.array(part // CLASSES)), pa.array(part % CLASSES, pa.int32()),
                                                  pa.array(counts[at:at + COUNTED_WORDS])], ["word", "context", "n"])

        for batch in batches:
            for text in utf8(batch.column(0)):
                tokens = words_of(text)
                at = np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens))
                waiting.append(np.stack([np.concatenate([at[-1:], at[:-1]]), at]))
                size += len(at)
                if size >= ADDED_AT_ONCE:
                    add_up()
                if len(words) >= COUNTED_WORDS:
                    yield from flushed()
                    words = Numbered(class_of_unit, slots)
                    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield from flushed()
    return run


def _word_rows(names: pa.Array, cells: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """One row per word; ``cells`` are its number times CLASSES plus a context, sorted, and ``sums`` how often each occurs."""
    owner = cells // CLASSES
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(names)))])
    contexts = pa.StructArray.from_arrays([pa.array(cells % CLASSES, pa.int32()), pa.array(sums)], ["context", "n"])
    totals = np.bincount(owner, sums, len(names)).astype(np.int64)
    return pa.RecordBatch.from_arrays([names, pa.array(totals), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), contexts)], ["word", "n", "contexts"])


def _gather_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums ``word, context, n``, sorted by word, as one row per word with a list of its contexts."""
    # A word may go on in the next batch, so the last one waits with its contexts added up.
    word, context, n = pa.array([], pa.binary()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        word = pa.concat_arrays([word, batch.column(0)])
        context, n = np.concatenate([context, batch.column(1).to_numpy()]), np.concatenate([n, batch.column(2).to_numpy()])
        starts = np.concatenate([[True], pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)])
        names = word.take(pa.array(starts.nonzero()[0]))
        cells, place = np.unique((np.cumsum(starts) - 1) * CLASSES + context, return_inverse=True)
        sums, waiting = np.bincount(place, n).astype(np.int64), (len(names) - 1) * CLASSES
        done = np.searchsorted(cells, waiting)
        yield _word_rows(names[:-1], cells[:done], sums[:done])
        context, n = cells[done:] - waiting, sums[done:]
        word = names.take(pa.array(np.full(len(n), len(names) - 1)))
    if len(word):
        yield _word_rows(word[:1], context, n)


@dataclass
class WordClasses:
    """Decides every word's class from the contexts that it was seen in and from its ending."""

    likeness: np.ndarray  # [context, class]: log probability of a context before words of the class
    endings: np.ndarray  # [ending, context]: contexts of all words with the ending, ENDING_OCCURRENCES in total

    def of_endings(self) -> np.ndarray:
        return (self.endings @ self.likeness).argmax(1)

    def of_words(self, ending: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        return ((contexts + self.endings[ending]) @ self.likeness).argmax(1)


def likeness_of(table: np.ndarray) -> np.ndarray:
    """Log probability of each context given the class, from occurrences by ``[context, class]``."""
    share = (table.sum(1, keepdims=True) + 1) / (table.sum() + len(table))
    return np.log((table + share) / (table.sum(0) + 1))


def context_counts(column: pa.ListArray) -> np.ndarray:
    """Occurrences by ``[word, context]`` from lists of ``(context, n)``."""
    seen, row = column.flatten(), np.repeat(np.arange(len(column)), column.value_lengths())
    cells = row * CLASSES + seen.field(0).to_numpy()
    return np.bincount(cells, seen.field(1).to_numpy(), len(column) * CLASSES).reshape(-1, CLASSES)


def _sum_classes(classes: WordClasses):
    """Occurrences by context and class, and per class its words and those seen once, as ``cell, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CLASSES + 2, CLASSES))
        for batch in batches:
            contexts = context_counts(batch.column(2))
            label = classes.of_words(batch.column(0).to_numpy(), contexts)
            for context in range(CLASSES):
                sums[context] += np.bincount(label, contexts[:, context], CLASSES)
            sums[CLASSES] += np.bincount(label, minlength=CLASSES)
            sums[CLASSES + 1] += np.bincount(label[batch.column(1).to_numpy() == 1], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], ["cell", "n"])
    return run


def _label_words(classes: WordClasses):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = classes.of_words(batch.column(0).to_numpy(), context_counts(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(3), batch.column(1), pa.array(label, pa.int32())], ["word", "n", "class"])
    return run


@dataclass
class ClassModel:
    """The bounded part of the model, and the table of all words."""

    words: list[bytes]  # frequent words
    counts: np.ndarray  # occurrences of each frequent word in training
    label: np.ndarray  # class of each place in ``Slots``
    context: np.ndarray  # context class of each place in ``Slots``
    transition: np.ndarray  # log10 probability of a class after a context class
    spread: np.ndarray  # per class: log10 of the occurrences that its words share
    tokens: int
    distinct: int
    all_words: DataFrame  # word, n, class


def fit(texts: DataFrame, text_col: str = "text") -> ClassModel:
    """Learn the model from every text of ``texts``; each text ends with one END."""
    texts = texts.select(F.col(text_col).alias("text"))
    counts = cut_lineage(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # The lowest count whose words still fit into the lookup table, from a table of counts of counts.
    is_short = F.octet_length("word") <= FREQUENT_LENGTH
    by_count = Window.orderBy(F.desc("n"))
    least = (counts.filter(is_short).groupBy("n").agg(F.count(F.lit(1)).alias("words"), F.sum(F.octet_length("word")).alias("bytes"))
             .select("n", F.sum("words").over(by_count).alias("words"), F.sum("bytes").over(by_count).alias("bytes"))
             .filter((F.col("words") <= FREQUENT_WORDS) & (F.col("bytes") <= FREQUENT_BYTES))
             .agg(F.coalesce(F.min("n"), F.lit(1 << 62))).first()[0])
    is_frequent = is_short & (F.col("n") >= least)
    top = counts.filter(is_frequent).orderBy(F.desc("n"), "word").limit(OWN_UNITS).toArrow()
    unit_words = tuple(top.column("word").to_pylist())

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = OWN_UNITS + ENDINGS
        slots, found = _unit_slots(unit_words), np.zeros(units * units, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                at = slots.of(words_of(text))
                pairs, n = np.unique(np.concatenate([at[-1:], at[:-1]]) * units + at, return_counts=True)
                found[pairs] += n
        pairs = found.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(found[pairs])], ["pair", "n"])

    pairs = texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    units = OWN_UNITS + ENDINGS
    follows = np.zeros(units * units)
    follows[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    follows = follows.reshape(units, units)
    context_class = exchange_classes(follows, CLASSES)
    member = np.eye(CLASSES)[context_class]
    contexts_of_units = member.T @ follows

    seen = cut_lineage(
        texts.mapInArrow(_count_contexts(unit_words, context_class), "word binary, context int, n long")
        # A task sends a word once per context at most.
        .repartition("word").sortWithinPartitions("word")
        .mapInArrow(_gather_contexts, "word binary, n long, contexts array<struct<context: int, n: long>>")
        # The same number as in ``ending_unit``.
        .select((F.crc32(F.substring("word", -3, 3)) % ENDINGS).alias("ending"), "n", "contexts", "word"))
    of_endings = contexts_of_units[:, OWN_UNITS:].T
    endings = ENDING_OCCURRENCES * (of_endings + 1 / CLASSES) / (of_endings.sum(1, keepdims=True) + 1)
    table = contexts_of_units @ member
    for _ in range(WORD_PASSES):
        classes = WordClasses(likeness_of(table), endings)
        sums = np.zeros((CLASSES + 2) * CLASSES)
        cells = seen.drop("word").mapInArrow(_sum_classes(classes), "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        sums[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
        table, (known, once) = sums.reshape(-1, CLASSES)[:CLASSES], sums.reshape(-1, CLASSES)[CLASSES:]

    sizes = table.sum(0)
    share = (sizes + 1) / (sizes.sum() + CLASSES)
    transition = np.log10((table + PRIOR * share) / (table.sum(1, keepdims=True) + PRIOR))
    # As many words are still unseen in a class as it has words seen once.
    spread = np.log10(sizes + EXTRA * (known + np.maximum(once, 1)))
    all_words = cut_lineage(seen.mapInArrow(_label_words(classes), "word binary, n long, class int"))
    frequent = all_words.filter(is_frequent).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words = frequent.column("word").to_pylist()
    rest = np.array([ending_unit(w) for w in words[OWN_UNITS:]], np.int64)
    return ClassModel(
        words, frequent.column("n").to_numpy(), np.concatenate([frequent.column("class").to_numpy(), classes.of_endings()]),
        np.concatenate([context_class[:len(unit_words)], context_class[rest], context_class[OWN_UNITS:]]),
        transition, spread, int(total[0]), int(total[1]), all_words)


@lru_cache(maxsize=1)
def _unit_slots(words: tuple[bytes, ...]) -> Slots:
    slots = Slots([])
    slots.update((w, i) for i, w in enumerate(words))
    slots.shared = 0
    return slots


@lru_cache(maxsize=1)
def _word_slots(model) -> Slots:
    slots = Slots(model.value["words"])
    slots.shared = len(model.value["words"]) - OWN_UNITS
    return slots


def _score(model):
    """Sums over the frequent words of each text, and one row for each rarer word after each context class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, slots = model.value, _word_slots(model)
        frequent, label = len(m["words"]), m["label"]
        plus_extra, plus_one = np.log10(m["counts"] + EXTRA), np.log10(m["counts"] + 1.0)
        for batch in batches:
            row, word, before, unseen, n, totals = [], [], [], [], [], []
            for at, text in zip(batch.column(1).to_pylist(), utf8(batch.column(2))):
                words = words_of(text)
                places = slots.of(words)
                contexts = m["context"][places]
                contexts = np.concatenate([contexts[-1:], contexts[:-1]])
                is_known = places < frequent
                known, classes = places[is_known], label[places[is_known]]
                score = (m["transition"][contexts[is_known], classes] - m["spread"][classes] + plus_extra[known]).sum()
                others = (~is_known).nonzero()[0]
                rare = Counter(zip([words[i] for i in others], contexts[others].tolist(), label[places[others]].tolist()))
                # A key with a space is no word, so this row finds no count and adds only its sums.
                row.append(at)
                word.append(b" %d" % at)
                before.append(0)
                unseen.append(0)
                n.append(0)
                totals.append((len(words), len(known), float(plus_one[known].sum()), float(score)))
                row.extend([at] * len(rare))
                for w, context, ending_class in rare:
                    word.append(w)
                    before.append(context)
                    unseen.append(ending_class)
                n.extend(rare.values())
                totals.extend([(0, 0, 0.0, 0.0)] * len(rare))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int64()), pa.array(word, pa.binary()), pa.array(before, pa.int32()), pa.array(unseen, pa.int32()),
                 pa.array(n, pa.int64()),
                 *[pa.array(c, t) for c, t in zip(zip(*totals), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]],
                ["row", "word", "context", "unseen_class", "n", "n_tokens", "n_known", "base", "score"])
    return run


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_tokens, n_known, base_score, score``.

    Tokens are words (ASCII white space between them, A-Z lower-cased) and one end. ``n_known`` counts those that
    occur in training. ``score`` is the model's log10 probability of the text; ``base_score`` that of a unigram
    model with one added occurrence per word and one unseen word. A null text counts as empty and consists of its
    end. Repeated rows are scored each for itself; other columns are not read.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                                   F.col(text_col).alias("text")))
    shared = docs.sparkSession.sparkContext.broadcast({
        "words": model.words, "counts": model.counts, "label": model.label, "context": model.context,
        "transition": model.transition, "spread": model.spread})
    found = rows.mapInArrow(_score(shared), "row long, word binary, context int, unseen_class int, n long, n_tokens long, n_known long, "
                                            "base double, score double")
    # One row per context class and class.
    steps = docs.sparkSession.createDataFrame(
        [(g, k, float(model.transition[g, k] - model.spread[k])) for g in range(CLASSES) for k in range(CLASSES)], "context int, class int, step double")
    count = F.coalesce("count", F.lit(0))
    known = found.join(model.all_words.select("word", F.col("n").alias("count"), F.col("class").alias("own_class")), "word", "left")
    sums = (known.withColumn("class", F.coalesce("own_class", "unseen_class")).join(F.broadcast(steps), ["context", "class"]).groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("n") * F.log10(count + 1)).alias("base"),
        F.sum(F.col("score") + F.col("n") * (F.col("step") + F.log10(count + EXTRA))).alias("score")))
    all_types = float(np.log10(model.tokens + model.distinct + 1))
    return rows.select("id", "row").join(sums, "row").select(
        F.col("id").alias(id_col), "n_tokens", "n_known",
        (F.col("base") - F.col("n_tokens") * all_types).alias("base_score"), "score")
