"""Quality rules: documents whose text is unlike, or too much like, the rest of their language.

A modified Kneser-Ney model over runs of four characters is counted by Spark. Every character is a symbol of its own, in any
script, capitals and digits too: symbols are UTF-16 units, so only characters beyond the first 65,536 code points, such as
emoji, are two. The model learns from texts that pass the fixed rules and hold few special characters, so that junk doesn't
vouch for itself; every text is scored. Runs seen fewer than ``MIN_SEEN`` times are scored by their shorter ends. A corpus with more
than ``MAX_RUNS`` different runs leaves its rarest out, so the model has a bounded size; it is stored as sorted arrays and broadcast.
A document's score is its mean log10 perplexity per symbol, and each
language has its own band of usual scores: shouting, text between symbols, shuffled letters and word lists fall outside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recordweave.llm.columns import free_name, utf8
from recordweave.session import cut_lineage

ORDER = 4
SYMBOLS = 1 << 16
SLICE = 1 << 20
MIN_SEEN = 4
# Different runs in the model, which every Python worker holds.
MAX_RUNS = 2_000_000

# A document may lie this many spreads from its language's median, the spread being half the distance between the
# quartiles. A mean over few symbols varies more, so a text of MIN_WORDS words may lie further by SHORT_SPREADS, and
# longer texts by less, as the inverse root of their words.
SPREADS = 4.0
SHORT_SPREADS = 8.0
LEAST_SPREAD = 0.004
# The band of a language with fewer documents lies between its own and that of all documents, in proportion.
OWN_BAND_DOCUMENTS = 30

# Texts with more special characters than this percentage of their words are no examples for the model.
MAX_SYMBOL_PERCENT = 10

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_CHARACTERS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def symbols_of(characters: str) -> np.ndarray:
    """The UTF-16 units of a text: one for each character, two for those that need it."""
    return np.frombuffer(characters.encode("utf-16-le"), "<u2").astype(np.int64)


def runs(text: bytes) -> Iterator[np.ndarray]:
    """For every symbol, the run of ORDER symbols that ends there, as one number; in slices of bounded size.

    The numbers use all 64 bits, so some are negative. The start of a text counts as symbols 0.
    """
    characters, before = text.decode("utf-8", "replace"), np.zeros(ORDER - 1, np.int64)
    for at in range(0, len(characters), SLICE):
        symbols = np.concatenate([before, symbols_of(characters[at:at + SLICE])])
        before = symbols[1 - ORDER:]
        run = symbols[:1 - ORDER].copy()
        for i in range(1, ORDER):
            run = run * SYMBOLS + symbols[i:len(symbols) - ORDER + 1 + i]
        yield run


def is_example(text: bytes) -> bool:
    """Whether the model learns from this text."""
    words = text.split()
    return (len(words) >= MIN_WORDS and 100 * special_characters(text) <= MAX_SYMBOL_PERCENT * len(words)
            and 100 * repeated_words(words) <= MAX_REPEATED_PERCENT * len(words))


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _count_runs(batches, is_example)


def _count_runs(batches: Iterator[pa.RecordBatch], chosen: Callable[[bytes], bool] = lambda _: True) -> Iterator[pa.RecordBatch]:
    """Counts of the runs in a task's chosen texts; a run may come several times, each with a part of its count."""
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    held, n = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, times = np.unique(np.concatenate(held), return_counts=True)
        every, place = np.unique(np.concatenate([found, new]), return_inverse=True)
        total = np.zeros(len(every), np.int64)
        total[place[:len(found)]] = counts
        total[place[len(found):]] += times
        return every, total

    for batch in batches:
        for text in filter(chosen, utf8(batch.column(0))):
            for run in runs(text):
                held.append(run)
                n += len(run)
                if n >= SLICE:
                    found, counts = merged()
                    held, n = [], 0
                    if len(found) > MAX_RUNS:
                        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["run", "n"])
                        found, counts = found[:0], counts[:0]
    if held:
        found, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["run", "n"])


class KneserNey:
    """Interpolated modified Kneser-Ney model: per order, sorted symbol runs with their log10 probabilities, and
    sorted contexts with the log10 weight that they leave to the next lower order."""

    def __init__(self, run: np.ndarray, count: np.ndarray) -> None:
        order = np.argsort(run)
        levels = [(run[order], count[order].astype(float))]
        for n in range(ORDER - 1, 0, -1):
            # Lower orders count in how many contexts a run occurs, not how often.
            shorter, contexts = np.unique(levels[0][0] % SYMBOLS ** n, return_counts=True)
            levels.insert(0, (shorter, contexts.astype(float)))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for runs_, counts in levels:
            tiers = np.minimum(counts, 3).astype(int)
            own = counts - self._discounts(counts)[tiers]
            context, place = np.unique(runs_ // SYMBOLS, return_inverse=True)
            total = np.bincount(place, counts)
            if len(self.levels) == ORDER - 1:
                # Rare runs leave all of their weight to shorter ones, and contexts with no other runs are left out.
                often = counts >= MIN_SEEN
                own[~often] = 0
            else:
                often = np.ones(len(runs_), bool)
            left = 1 - np.bincount(place, own) / total
            in_use = np.bincount(place, often) > 0
            runs_, own, place = runs_[often], own[often], place[often]
            lower = 10 ** self.log_probability(runs_ % SYMBOLS ** len(self.levels)) if self.levels else 1 / SYMBOLS
            probability = own / total[place] + left[place] * lower
            self.levels.append((runs_, np.log10(probability), context[in_use], np.log10(left[in_use])))

    @staticmethod
    def _discounts(counts: np.ndarray) -> np.ndarray:
        """What runs seen once, twice and more often give up; the usual estimate, or a half where it has no basis."""
        once, twice, thrice, four = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
        part = once / (once + 2 * twice)
        estimate = [1 - 2 * part * twice / once, 2 - 3 * part * thrice / twice, 3 - 4 * part * four / thrice]
        return np.array([0.0, *(d if 0 < d < k else 0.5 for k, d in enumerate(estimate, 1))])

    def log_probability(self, run: np.ndarray) -> np.ndarray:
        """log10 probability of each run's last symbol after the others, with as many orders as are built."""
        return self._from_order(run, len(self.levels))

    def _from_order(self, run: np.ndarray, n: int) -> np.ndarray:
        if n == 0:
            return np.full(len(run), -np.log10(SYMBOLS))
        known, log_p, context, left = self.levels[n - 1]
        if not len(known):
            return self._from_order(run, n - 1)
        run = run % SYMBOLS ** n if n < ORDER else run
        at = np.minimum(np.searchsorted(known, run), len(known) - 1)
        result, unseen = log_p[at], (known[at] != run).nonzero()[0]
        if len(unseen):
            rest = run[unseen]
            at = np.minimum(np.searchsorted(context, rest // SYMBOLS), len(context) - 1)
            weight = np.where(context[at] == rest // SYMBOLS, left[at], 0.0)
            result[unseen] = weight + self._from_order(rest, n - 1)
        return result


def frequent_runs(counts: DataFrame, most: int) -> DataFrame:
    """All of ``counts(run, n)`` if there are at most ``most``, else those seen at least as often as the least power of two that
    leaves no more than that."""
    # One row per power of two.
    tiers = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("tier")).agg(F.count(F.lit(1)).alias("runs")).collect()
    above, least = 0, 1
    for tier, n in sorted(tiers, reverse=True):
        above += n
        if above > most:
            least = 2 << tier
            break
    return counts.filter(F.col("n") >= least)


def fit(docs: DataFrame, text_col: str = "text") -> KneserNey | None:
    """Count and estimate the model from the texts that are examples, or from all if none is; None when no text has a character."""
    for count in (_count_examples, _count_runs):
        counts = cut_lineage(docs.select(F.col(text_col)).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")))
        kept = frequent_runs(counts, MAX_RUNS).toArrow()
        if kept.num_rows:
            return KneserNey(kept.column("run").to_numpy(), kept.column("n").to_numpy())
    return None


def perplexity_udf(shared: Broadcast):
    """A column function: mean log10 perplexity per symbol of a text, null for an empty one or without a model."""
    def score(texts: pa.Array) -> pa.Array:
        model, found = shared.value, []
        for text in utf8(texts):
            total = symbols = 0
            for run in runs(text) if model else ():
                total += float(model.log_probability(run).sum())
                symbols += len(run)
            found.append(-total / symbols if symbols else None)
        return pa.array(found, pa.float64())
    return F.arrow_udf(score, "double")


def special_characters(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOL_CHARACTERS))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    at = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    _, pair = np.unique(at[:-1] * len(numbers) + at[1:], return_inverse=True)
    _, window, times = np.unique(pair[:-1] * len(numbers) + at[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(again) + shift] |= again
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Counts that the fixed rules look at, for whole texts."""
    rows = []
    for text in utf8(texts):
        words = text.split()
        rows.append((len(words), len(b"".join(words).decode("utf-8", "replace")),
                     special_characters(text), repeated_lines(text), repeated_words(words)))
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))], COUNTS)


def language_bands(scored: DataFrame, lang_col: str, score_col: str) -> DataFrame:
    """``(language, middle, spread)`` of the scores of each language's documents."""
    quartile = F.percentile_approx("score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10_000))
    spread = F.greatest(F.lit(LEAST_SPREAD), (F.col("q")[2] - F.col("q")[0]) / 2)
    # One more row, for all documents, comes from the same pass over the scores.
    bands = cut_lineage(scored.select(F.col(lang_col).alias("language"), F.col(score_col).alias("score"))
                        .rollup("language").agg(F.grouping("language").alias("all"), quartile.alias("q"),
                                                F.count("score").alias("documents"))
                        .select("language", "all", "documents", F.col("q")[1].alias("middle"), spread.alias("spread")))
    whole = bands.filter("all = 1").select(F.col("middle").alias("all_middle"), F.col("spread").alias("all_spread"))
    own = F.least(F.lit(1.0), F.col("documents") / OWN_BAND_DOCUMENTS)
    return bands.filter("all = 0").crossJoin(F.broadcast(whole)).select("language", *[
        (own * F.col(c) + (1 - own) * F.col(f"all_{c}")).alias(c) for c in ("middle", "spread")])


def judge_quality(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", verdict_col: str = "quality",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (only the columns ``keep``, if given) with a struct of the text's counts, ``perplexity``, ``base_failed`` and
    ``kept``; every row stays.

    Words are runs between ASCII white space. A text fails the fixed rules with fewer than MIN_WORDS words or more
    than MAX_REPEATED_PERCENT percent of its words in repeated three-word windows; of the others those within their
    language's perplexity band are kept; a language of few documents is judged largely by all documents. A null text has no
    words and fails; null is a language of its own. Repeated rows are judged each for itself and count each for their language's band.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, text_col))
    lang, counts, value, of = (free_name(docs, n) for n in ("text_language", "text_counts", "text_perplexity", "quality_band"))
    keep = docs.columns if keep is None else list(keep)
    # Texts are scored once and written with their scores; executors then need the model no more.
    scored = cut_lineage(docs.select(*keep, F.col(lang_col).alias(lang), text_statistics(F.col(text_col)).alias(counts),
                                     perplexity_udf(model)(F.col(text_col)).alias(value)))
    model.unpersist()
    # Written, so that Spark knows how small the table is and doesn't gather each language's texts in one task.
    bands = cut_lineage(language_bands(scored, lang, value).select(F.struct("*").alias(of)))
    judged = scored.join(bands, F.col(lang).eqNullSafe(F.col(f"{of}.language")), "left")
    n = F.col(counts)
    failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEATED_PERCENT * n["n_words"])
    allowed = F.col(f"{of}.spread") * (SPREADS + SHORT_SPREADS * F.sqrt(MIN_WORDS / F.greatest(n["n_words"], F.lit(1))))
    usual = F.coalesce(F.abs(F.col(value) - F.col(f"{of}.middle")) <= allowed, F.lit(False))
    return judged.select(*keep, F.struct(
        *[n[c].alias(c) for c in COUNTS], F.col(value).alias("perplexity"), failed.alias("base_failed"), (~failed & usual).alias("kept")).alias(verdict_col))
