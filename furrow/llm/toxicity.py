"""Toxic documents: a learned lexicon, spelling-tolerant lookup, and the words around each hit.

The lexicon holds words that mark labelled toxic documents.  It is kept as a
trie, and a Levenshtein automaton runs over the trie: a state is the set of
(trie node, edits so far) that the letters read can lead to, so one walk over
a word finds every term within one edit.  Each hit is weighed by the words
around it, which tell a quoted or reported insult from an address.  A logistic
model over these counts gives the score.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import bound
from furrow.session import saved

#: Labelled documents used to fit, chosen by a hash of their id.
FIT_ROWS = 20_000
LEXICON_SIZE = 500
MIN_TEXTS = 5
MIN_PRECISION = 0.85
FUZZY_LENGTH = 5
WINDOW = 6
WORDS_KEPT = 500_000
FEATURES = ["exact", "misspelled", "quoted", "addressed", "terms", "density"]

# Words that report or quote speech, and words that address someone.
REPORTING = frozenset("said says say called calls wrote writes quote quoted quoting word term means meaning dit mot sagte wort dijo palabra".split())
ADDRESSING = frozenset("you your youre are u ur du bist dein tu es vous eres".split())
QUOTES = frozenset("\"'“”„«»‘’`")
_TOKEN = re.compile(r"\S+")


def learn_lexicon(texts: DataFrame) -> list[str]:
    """Terms from ``texts(id, text, toxic)``: words found often in toxic texts and rarely in others.

    A word between the same two neighbours counts for one text only, however
    many copies that text has.  A term has at least ``MIN_TEXTS`` such texts
    that are toxic, and their smoothed share reaches ``MIN_PRECISION``.  The
    ``LEXICON_SIZE`` most frequent terms are kept.
    """
    tokens = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    places = bound(tokens, lambda t: F.transform(t, lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get(t, i - 1), F.get(t, i + 1)).alias("around"))))
    rows = texts.select("id", "toxic", F.explode(places).alias("p")).select("id", "toxic", "p.*").where(F.length("word") >= 3)
    once = rows.groupBy("word", "around").agg(F.min_by("toxic", "id").alias("toxic"), F.min("id").alias("id"))
    counts = once.groupBy("word", "id").agg(F.max("toxic").alias("toxic")) \
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    share = F.col("bad") / (F.col("n") + 0.5)
    good = counts.where((F.col("bad") >= MIN_TEXTS) & (share >= MIN_PRECISION))
    return [r["word"] for r in good.orderBy(F.desc("bad"), "word").limit(LEXICON_SIZE).collect()]


class FuzzyLexicon(dict):
    """Edits between a word and its nearest term: 0, 1, or None if it is further from all of them.

    Terms of fewer than ``FUZZY_LENGTH`` letters must match exactly.  The
    automaton's states are built when first reached.
    """

    def __init__(self, terms: list[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, bool] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = len(term) >= FUZZY_LENGTH
        self.states: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._skipped({(0, 0)})

    def _skipped(self, state: set[tuple[int, int]]) -> frozenset:
        """With the nodes reached by leaving out one letter of a term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _next(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            child = self.children[node].get(letter)
            if child is not None:
                reached.add((child, edits))
            if not edits:
                reached.add((node, 1))
                reached.update((other, 1) for other in self.children[node].values())
        return self._skipped(reached)

    def __missing__(self, word: str) -> int | None:
        state = self.start
        for letter in word:
            following = self.states.get((state, letter))
            if following is None:
                following = self.states[state, letter] = self._next(state, letter)
            state = following
            if not state:
                break
        found = min((e for node, e in state if node in self.ends and (not e or self.ends[node])), default=None)
        if len(self) < WORDS_KEPT:
            self[word] = found
        return found


@functools.lru_cache(maxsize=1)
def _lexicon(terms: tuple[str, ...]) -> FuzzyLexicon:
    return FuzzyLexicon(list(terms))


def _bare(token: str) -> str:
    return "".join(c for c in token if c.isalnum())


def hit_features(text: str, lexicon: FuzzyLexicon) -> list[float]:
    """The values of ``FEATURES`` for one text."""
    tokens = text.split()
    lowered = text.lower().split()
    if len(lowered) != len(tokens):
        lowered = [t.lower() for t in tokens]
    hits = []
    for i, token in enumerate(lowered):
        edits = lexicon[token]
        if edits is None and not token.isalpha():
            edits = lexicon[_bare(token)]
        if edits is not None:
            hits.append((i, edits))
    exact = misspelled = quoted = addressed = 0.0
    terms = set()
    for i, edits in hits:
        around = lowered[max(0, i - WINDOW):i] + lowered[i + 1:i + 1 + WINDOW]
        near = {_bare(w) for w in around}
        marks = QUOTES & {tokens[i][0], tokens[i][-1]} or any(w[0] in QUOTES for w in lowered[max(0, i - WINDOW):i + 1]) and \
            any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in lowered[i:i + WINDOW])
        if marks or near & REPORTING:
            quoted += 1
        elif edits:
            misspelled += 1
        else:
            exact += 1
        addressed += bool(near & ADDRESSING)
        terms.add(_bare(lowered[i]))
    return [np.log1p(exact), np.log1p(misspelled), np.log1p(quoted), np.log1p(addressed), np.log1p(len(terms)),
            10.0 * len(hits) / (len(tokens) + 20.0)]


def features(docs: DataFrame, terms: list[str], text_col: str = "text", keep: list[str | Column] | None = None) -> DataFrame:
    """The columns ``keep`` of every row with the columns ``FEATURES``; a null text counts as empty."""
    kept = docs.select(*(keep or []))
    schema = kept.schema
    for name in FEATURES:
        schema = schema.add(name, "double")
    fixed = tuple(terms)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(fixed)
        for batch in batches:
            found = np.array([hit_features(t.as_py() or "", lexicon) for t in batch.column(batch.num_columns - 1)], dtype=float)
            values = [pa.array(v) for v in found.reshape(-1, len(FEATURES)).T]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *values], [*batch.schema.names[:-1], *FEATURES])

    return docs.select(*(keep or []), F.col(text_col).alias("_text")).mapInArrow(measure, schema)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model, the constant last, by Newton steps with a quadratic penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_documents(docs: DataFrame, labels: DataFrame, trains: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``score`` and ``FEATURES`` of every row.

    ``trains`` says which ids may be used to learn (a condition on ``id_col``);
    of those with a label, at most about ``fit_rows`` are used, chosen by a
    hash of the id.  An id labelled more than once counts as toxic if any label
    says so.  Null and empty texts get the score of a text without hits.
    Without labels of both kinds all scores are the smoothed share of toxic labels.
    """
    marks = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    if trains is not None:
        marks = marks.where(trains)
    marks = marks.groupBy(F.col(id_col).alias("_label_id")).agg(F.max(label_col).alias("toxic"))
    known = marks.count()
    chosen = marks.where(F.pmod(F.xxhash64("_label_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, fit_rows / max(known, 1))))
    chosen = saved(chosen, "toxicity-labels")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(chosen, F.col("_id") == F.col("_label_id"))
    terms = learn_lexicon(texts.select(F.col("_id").alias("id"), "text", "toxic"))

    measured = saved(features(docs, terms, text_col, [F.col(id_col).alias("doc_id")]), "toxicity-features")
    sample = measured.join(chosen, F.col("doc_id") == F.col("_label_id")).select(*FEATURES, "toxic").toPandas()
    y = sample["toxic"].to_numpy(dtype=float)
    if 0 < y.sum() < len(y):
        *weights, constant = fit_logistic(sample[FEATURES].to_numpy(dtype=float), y).tolist()
    else:
        share = (y.sum() + 1) / (len(y) + 2)
        weights, constant = [0.0] * len(FEATURES), float(np.log(share / (1 - share)))
    total = F.lit(constant)
    for name, weight in zip(FEATURES, weights, strict=True):
        total = total + F.col(name) * F.lit(weight)
    return measured.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), *FEATURES)
