"""Toxicity of documents, from the most insulting words of their sentences.

Labels are given per document, but few of its words earn the label. Training
finds the words that tell toxic sentences best from clean ones, and fits a
string-kernel SVM to tell these from the words of clean documents. The
kernel compares subsequences with gaps, so misspelt insults and such with
characters put in between score like the plain ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, strings, type_of
from feedpulse.llm.string_kernel import KernelSvm, kernel, spread

#: Labelled documents that training takes at most, per label.
SAMPLE_DOCUMENTS = 2_000
#: Longer words are read in overlapping pieces of this size.
PIECE = 24
#: Standard errors by which an insult's share of toxic documents may have to exceed that
#: of clean ones. The labels decide which of these bars finds toxic documents best.
BARS = (6, 5, 4.5, 4, 3.5, 3, 2.5, 2, 1.5)
FOLDS = 5
#: Misspellings of each kind that training makes of an insult, and their weight together.
VARIANTS = 4
MISSPELT = 0.5
MAX_LANDMARKS = 24
CACHED_WORDS = 1_000_000
SPACED = re.compile(r"(?<!\S)(?:\w[^\w\s]*\s){3,}\w(?!\w)")


def raw_words(text: str) -> set[str]:
    """The distinct words of all sentences of a text, lower-cased; letters that stand
    singly in a row also count as one word."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(run.split()) for run in SPACED.findall(text))
    return words


def pieces(word: str) -> list[str]:
    """A word's letters and digits, in overlapping pieces if there are many."""
    word = word if word.isalnum() else "".join(filter(str.isalnum, word))
    if len(word) <= PIECE:
        return [word] if len(word) > 2 else []
    return [word[i : i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2)]


def _apart(documents: list[set[str]]) -> list[set[str]]:
    """The documents without near copies, which would count one text many times.
    Two are near copies if half of their 16 smallest word hashes agree."""
    kept, by_hash = [], {}
    for words in documents:
        sketch = sorted(xxhash.xxh32_intdigest(w) for w in words)[:16]
        shared = Counter(i for h in sketch for i in by_hash.get(h, ()))
        if not shared or shared.most_common(1)[0][1] * 2 < len(sketch):
            for h in sketch:
                by_hash.setdefault(h, []).append(len(kept))
            kept.append(words)
    return kept


def _misspelt(word: str, random: np.random.Generator) -> list[str]:
    """The word with a letter put in, left out, doubled, and swapped with the next,
    each at ``VARIANTS`` random places behind the first letter."""
    variants = []
    for at in random.integers(1, len(word), VARIANTS).tolist():
        variants += [word[:at] + chr(97 + int(random.integers(26))) + word[at:], word[:at] + word[at + 1 :],
                     word[:at] + word[at - 1 :], word[: at - 1] + word[at] + word[at - 1] + word[at + 1 :]]
    return variants


def _telling(toxic: list[set[str]], clean: list[set[str]]) -> dict[str, float]:
    """How far the shares of toxic and clean documents with a word are apart, in standard
    errors, for words that occur in several toxic documents and are rare in clean ones."""
    in_toxic, in_clean = Counter(w for d in toxic for w in d), Counter(w for d in clean for w in d)
    n, m, found = len(toxic), max(1, len(clean)), {}
    for word, count in in_toxic.items():
        here, there = count / n, in_clean[word] / m
        if count > 1 and here > 5 * there:
            pooled = (count + in_clean[word]) / (n + len(clean))
            found[word] = (here - there) / np.sqrt(pooled * (1 / n + 1 / m))
    return found


def _bar(toxic: list[set[str]], clean: list[set[str]]) -> float:
    """The bar whose words tell best which documents are toxic (by F1), each fold of
    the documents being judged by the words of the others; the highest on a tie."""
    best = {1: [], 0: []}
    for fold in range(FOLDS):
        value = _telling(*([d for i, d in enumerate(docs) if i % FOLDS != fold] for docs in (toxic, clean)))
        for label, docs in ((1, toxic), (0, clean)):
            best[label] += [max((value[w] for w in d & value.keys()), default=0.0) for d in docs[fold::FOLDS]]
    hits, alarms = np.array(best[1]), np.array(best[0])
    return max(BARS, key=lambda bar: 2 * (hits >= bar).sum() / (len(hits) + (hits >= bar).sum() + (alarms >= bar).sum()))


class ToxicityModel:
    """Trained on the word sets of toxic and clean documents."""

    def __init__(self, toxic: list[set[str]], clean: list[set[str]]):
        random = np.random.default_rng(5)
        toxic, clean = ([{p for w in words for p in pieces(w)} for words in _apart(documents)]
                        for documents in (toxic, clean))
        in_toxic, in_clean = Counter(w for d in toxic for w in d), Counter(w for d in clean for w in d)
        value, bar = (_telling(toxic, clean), _bar(toxic, clean)) if toxic else ({}, 0)
        insults = [w for w in sorted(value, key=lambda w: (-value[w], w)) if value[w] >= bar]
        self.svm, self.scale = None, np.array([1.0, 1.0, 1.0, -1.0])
        if not insults or not in_clean:
            return
        every = sorted(set(in_clean) - set(insults))
        common = [w for w, _ in in_clean.most_common(1_000) if w not in insults]
        rare = sorted(every, key=lambda w: xxhash.xxh32_intdigest(w))[:4_000]
        like = np.max([kernel(every, insults[i : i + 50]).max(axis=1) for i in range(0, len(insults), 50)], axis=0)
        near = [every[i] for i in np.argsort(-like)[:4_000]]
        variants = [[v for v in _misspelt(w, random) if v not in in_clean] for w in insults]
        positive, negative = insults + sum(variants, []), common + rare + near
        seen = np.array([in_toxic[w] for w in insults])
        shared = [n * MISSPELT / len(v) for n, v in zip(seen, variants) for _ in v]
        weights = np.concatenate([seen, shared, [in_clean[w] for w in negative]])
        self.svm = KernelSvm(spread(insults, MAX_LANDMARKS) + spread(near, MAX_LANDMARKS // 3) + common[:1])
        self.svm.fit(positive + negative, np.repeat([1.0, -1.0], [len(positive), len(negative)]), weights)

        every = sorted(set(in_toxic) | set(in_clean))
        value = dict(zip(every, self.svm.decide(every)))
        documents = np.array([self.evidence(map(value.__getitem__, d)) for d in toxic + clean])
        self._calibrate(documents, np.repeat([1.0, 0.0], [len(toxic), len(clean)]))

    @staticmethod
    def evidence(decisions: Iterable[float]) -> tuple[float, float]:
        """The two highest decisions on a document's words, none below -1."""
        return tuple(sorted([-1.0, -1.0, *(d for d in decisions if d > -1)])[-2:])

    def _calibrate(self, documents: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression of the labels on the documents' evidence."""
        x, w = self._terms(documents), self.scale
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ w))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
            w = w + np.linalg.solve(hessian, x.T @ (labels - p) - 0.1 * w)
        self.scale = w

    def decide(self, words: list[str], value: dict[str, float] | None = None) -> np.ndarray:
        """The SVM's decision per word, the highest of its pieces; -1 without letters.
        ``value`` keeps the decisions on pieces for later calls."""
        split = [pieces(w) for w in words]
        value = {} if value is None else value
        flat = sorted({p for parts in split for p in parts} - value.keys())
        value.update(zip(flat, self.svm.decide(flat).tolist() if self.svm else [-1.0] * len(flat)))
        return np.array([max(map(value.__getitem__, parts), default=-1.0) for parts in split])

    def score(self, evidence: list[tuple[float, float]]) -> np.ndarray:
        """From 0 to 1 per document."""
        return 1 / (1 + np.exp(-self._terms(np.array(evidence, dtype=float).reshape(-1, 2)) @ self.scale))

    @staticmethod
    def _terms(evidence: np.ndarray) -> np.ndarray:
        """Two weak signs weigh differently from one that is beyond doubt."""
        second, first = np.clip(evidence, -1, 2).T
        return np.stack([first, second, np.clip(evidence[:, 1] - 1.5, 0, 2), np.ones(len(evidence))], axis=1)


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """A model from a fixed choice of at most ``SAMPLE_DOCUMENTS`` documents per
    label among the rows of ``labels`` where ``may_learn`` holds."""
    rows = labels.where(may_learn & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"),
                                                                        F.col(label_col).cast("int").alias("toxic"))
    order = F.xxhash64("id")
    chosen = rows.where("toxic = 1").orderBy(order).limit(SAMPLE_DOCUMENTS).unionAll(
        rows.where("toxic = 0").orderBy(order).limit(SAMPLE_DOCUMENTS))

    def work(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(raw_words(t)) for t in strings(batch.column(1))], pa.list_(pa.string()))],
                ["toxic", "words"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = (texts.join(F.broadcast(chosen), "id").select("toxic", "text")
             .mapInArrow(work, "toxic int, words array<string>").toArrow().to_pydict())
    by_label = {label: [set(w) for t, w in zip(words["toxic"], words["words"]) if t == label] for label in (0, 1)}
    return ToxicityModel(by_label[1], by_label[0])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score`` from 0 to 1, by its most
    insulting words. Null and wordless texts get the lowest score. Repeated rows
    each give a row; other columns are not read."""

    def work(batches):
        known, parts = {}, {}
        for batch in slices(batches):
            documents = [raw_words(t) for t in strings(batch.column(1))]
            if len(known) > CACHED_WORDS:
                known, parts = {}, {}
            new = list(set().union(*documents) - known.keys())
            known.update(zip(new, model.decide(new, parts).tolist()))
            scores = model.score([model.evidence(map(known.__getitem__, words)) for words in documents])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(work, f"id {type_of(slim, 'id')}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, each judged by its own text."""
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"))
    scored = toxicity_scores(packed, model, "row", "text")
    return scored.where(F.col("score") < threshold).select("row.*")
