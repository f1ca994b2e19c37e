"""Toxicity scores from a weighted grammar of finite-state patterns.

Texts are read clause by clause. Small transducers follow the words of a clause: one for
insults, one for threats, and three for what surrounds them: a target ("you"), a
negation ("not") and reported speech ("she said"). Each of the three opens at its words
and stays open for a few more; an insult is counted under the transducers that are open
when it comes. So "you idiot", "not an idiot" and "he called her an idiot" count in
different columns, and labelled documents tell how much each column weighs.

Insults are words, or beginnings of words in languages that build on a stem. A short list
starts the grammar; the rest, with all weights, is learned from labelled documents. Other
columns of a document, its language and source included, are never used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import portions
from ledgerloom.session import stored

#: Labelled documents of each class that the grammar is learned from, at most.
SAMPLE_PER_CLASS = 12_000
#: An insult is at least e^3 times as frequent in toxic documents, and by chance one pattern in e^16 is.
LEAST_WEIGHT = 3.0
LEAST_SURPRISE = 16.0
REJECTED_SCORE = 0.7
#: Words that a worker remembers as telling nothing.
REMEMBERED_WORDS = 250_000

SEED_INSULTS = (
    "idiot idiots moron morons stupid loser losers pathetic scum trash worthless disgusting clown vermin imbecile "
    "idiotin trottel dummkopf abschaum wertlos imbécile crétin ordure imbécil estúpido escoria basura"
).split()
THREATS = set("kill hurt destroy beat stab shoot burn strangle töten umbringen schlagen tuer frapper matar golpear".split())
#: Words that open a transducer, and how many further words it stays open for.
SURROUNDINGS = {
    "target": (set("you your you're u he she they them these those du dich ihr sie tu toi vous tú usted ustedes".split()), 4),
    "negation": (set("not no never isn't aren't don't nicht kein keine nie pas jamais nunca tampoco".split()), 3),
    "report": (set("said says called wrote writes quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó".split()), 12),
}
COLUMNS = ("plain", *SURROUNDINGS, "threat")
#: Weights before any label is seen: negated and reported insults count for less.
PRIOR = np.array([1.0, 1.3, 0.4, 0.4, 1.5])
PRIOR_BASE = -3.0

CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
LONGEST_STEM, SHORTEST_STEM = 10, 4


def patterns_of(word: str) -> list[str]:
    """The word itself, and each of its proper beginnings followed by a star."""
    return [word, *(word[:n] + "*" for n in range(SHORTEST_STEM, min(LONGEST_STEM, len(word) - 1) + 1))]


@dataclass
class Grammar:
    """Insult patterns with their weights, the weight of each column, and the base of the score."""

    insults: dict[str, float] = field(default_factory=lambda: dict.fromkeys(SEED_INSULTS, 3.0))
    weights: np.ndarray = field(default_factory=PRIOR.copy)
    base: float = PRIOR_BASE

    def insult(self, word: str) -> float:
        return max((self.insults.get(p, 0.0) for p in patterns_of(word)), default=0.0)

    def columns(self, text: str) -> np.ndarray:
        """What the transducers emit over all clauses, one sum for each of COLUMNS."""
        sums = dict.fromkeys(COLUMNS, 0.0)
        for clause in CLAUSE.split(text.lower()):
            open_until = dict.fromkeys(SURROUNDINGS, -1)
            threat_until = -1
            for at, word in enumerate(WORD.findall(clause)):
                for name, (words, reach) in SURROUNDINGS.items():
                    if word in words:
                        open_until[name] = at + reach
                if word in THREATS:
                    threat_until = at + 3
                if at <= threat_until and word in SURROUNDINGS["target"][0]:
                    sums["threat"] += 1.0
                    threat_until = -1
                if weight := self.insult(word):
                    # Reported and negated insults are told apart first: they may have a target, too.
                    under = next((n for n in ("report", "negation", "target") if at <= open_until[n]), "plain")
                    sums[under] += weight
        return np.array([sums[c] for c in COLUMNS])

    def score(self, columns: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + columns @ self.weights, -50, 50)))


class _Scorer:
    """Scores many texts; those without any insult or threat take the base score at once."""

    def __init__(self, grammar: Grammar):
        self.grammar, self.seen, self.telling = grammar, set(), set()

    def columns(self, text: str | None) -> np.ndarray | None:
        words = set(WORD.findall(text.lower())) if text else set()
        fresh = words - self.seen
        if fresh:
            if len(self.seen) > REMEMBERED_WORDS:
                self.seen.clear()
            self.seen |= fresh
            self.telling.update(w for w in fresh if w in THREATS or self.grammar.insult(w))
        return None if words.isdisjoint(self.telling) else self.grammar.columns(text)


def toxicity(documents: DataFrame, grammar: Grammar, text: str = "text") -> Column:
    """A score column for ``documents``, from 0 to 1; NULL and empty texts get the lowest score."""
    sent = documents.sparkSession.sparkContext.broadcast(grammar)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer, none = _Scorer(sent.value), np.zeros(len(COLUMNS))
        for texts in portions(batches):
            found = [scorer.columns(t) for t in texts]
            yield pa.array(sent.value.score(np.array([none if f is None else f for f in found])))

    return score(F.col(text))


def _document_counts(sample: DataFrame, toxic: int) -> DataFrame:
    """Of the sample's documents with this label, how many have each pattern; counted in each task first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for texts in portions(batch.column("text") for batch in batches):
            for text in texts:
                found.update({p for w in set(WORD.findall(text.lower())) for p in patterns_of(w)})
        yield pa.RecordBatch.from_pydict({"pattern": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    texts = sample.where(F.col("toxic") == toxic).select("text")
    return texts.mapInArrow(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))


def _sample(documents: DataFrame, labels: DataFrame, key: str, text: str) -> DataFrame:
    """At most SAMPLE_PER_CLASS different texts of either label, chosen by a hash of the key."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic"))
    picked = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("key"), "key").limit(SAMPLE_PER_CLASS).distinct() for label in (0, 1)
    ]
    # The picked labels are at most two times SAMPLE_PER_CLASS rows of two numbers.
    chosen = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = chosen.join(F.broadcast(picked[0].union(picked[1])), "key").select("text", "toxic")
    return stored(rows.dropDuplicates(["text", "toxic"]), "toxicity-sample")


def fit_grammar(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Grammar:
    """Learn insults and weights from documents with a label ``toxic`` of 0 or 1.

    Patterns are kept if they are clearly more frequent in toxic documents than chance
    allows among so many patterns. Without documents of both labels the grammar keeps its
    short list and prior weights.
    """
    sample = _sample(documents, labels, key, text)
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    grammar = Grammar()
    if not clean or not toxic:
        return grammar
    counts = _document_counts(sample, 1).withColumnRenamed("n", "n_toxic")
    counts = counts.join(_document_counts(sample, 0).withColumnRenamed("n", "n_clean"), "pattern", "full").na.fill(0)
    weight = F.log((F.col("n_toxic") + 0.5) / (toxic + 1)) - F.log((F.col("n_clean") + 0.5) / (clean + 1))
    # How unlikely so many toxic documents are by chance, as a logarithm, for counts that are rare.
    surprise = F.col("n_toxic") * (F.col("weight") - 1 + F.exp(-F.col("weight")))
    telling = (F.col("weight") >= LEAST_WEIGHT) & (surprise >= LEAST_SURPRISE) & (F.col("n_toxic") >= 3)
    # The bounded sample bounds this list, too.
    known = counts.withColumn("weight", weight).where(telling | F.col("pattern").isin(SEED_INSULTS))
    rows = known.select("pattern", "weight", telling.alias("telling")).collect()
    seen = {r.pattern for r in rows}
    grammar.insults = {w: g for w, g in grammar.insults.items() if w not in seen}
    grammar.insults |= {r.pattern: min(r.weight, 6.0) for r in sorted(rows) if r.telling}
    _fit_weights(grammar, sample)
    return grammar


def _fit_weights(grammar: Grammar, sample: DataFrame) -> None:
    """Logistic regression on the emitted sums, held near the prior weights."""
    sent = sample.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("array<double>")
    def emitted(texts: pd.Series) -> pd.Series:
        scorer, none = _Scorer(sent.value), [0.0] * len(COLUMNS)
        found = (scorer.columns(t) for t in texts)
        return pd.Series([none if f is None else f.tolist() for f in found])

    rows = sample.select(emitted("text").alias("x"), "toxic").toPandas()
    x = np.column_stack((np.ones(len(rows)), np.array(rows["x"].tolist())))
    y = rows["toxic"].to_numpy(dtype=float)
    prior = np.concatenate(([PRIOR_BASE], PRIOR))
    hold = np.full(len(prior), 0.5)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + (hold * (w - prior) ** 2).sum() / 2)

    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (p - y) + hold * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(hold)
        step = np.linalg.solve(curve, slope)
        # A full step can overshoot where the classes are far apart.
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    # More insults never make a text less toxic.
    grammar.base, grammar.weights = float(w[0]), np.maximum(w[1:], 0.0)


def reject_toxic(documents: DataFrame, grammar: Grammar, text: str = "text", limit: float = REJECTED_SCORE) -> DataFrame:
    """The documents that score below the limit, with all their columns; rows with NULL or empty text stay."""
    nothing = F.coalesce(F.col(text), F.lit("")) == ""
    return documents.where(nothing | (toxicity(documents, grammar, text) < limit))
