"""Toxicity scores: a lexicon learned from labelled documents is held as a
trie and intersected with a Levenshtein automaton, so misspelled terms are
found too; terms that are inflected are known by their stem. The words around
a hit tell quotation from abuse.

The score is a logistic function of a few counts per document, fitted on the
same labelled documents.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrscope.llm.text import map_documents, remainder, remainder_column

# Labelled documents that the model is fitted on, at most (of each label).
SAMPLE_DOCS = 10_000
MAX_TERMS = 5_000
MIN_TOXIC_DOCS = 3
MIN_LIFT = 20.0
# One edit is allowed in terms of at least this many letters.
MIN_FUZZY = 6
# Lengths of the beginnings that inflected terms share, and how many words must.
STEM_LETTERS = (4, 5, 6)
MIN_FORMS = 5
WINDOW = 6
CACHED_WORDS = 500_000

WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile("[\"«»“”„]")
# Verbs and nouns that report what somebody else said.
REPORTING = frozenset("said says called quote quoted quotes word term wrote sagte nannte wort dijo palabra mot dit".split())


class Lexicon(dict):
    """What each word counts for: (weight, exact), or None.

    Terms and stems are held in a trie. It is walked together with a
    Levenshtein automaton, whose state is the place in the word and whether
    the one edit is spent. Words looked up before are kept, up to a number."""

    def __init__(self, terms: dict[str, float], stems: dict[str, float]):
        super().__init__()
        self.terms, self.stems = terms, stems
        self.stem_sizes = sorted({len(s) for s in stems})
        self.trie: dict = {}
        fuzzy = [t for t in terms if len(t) >= MIN_FUZZY]
        for term in fuzzy:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = terms[term]
        # With one edit, the term's first or last letters stay as they are.
        self.longest = max(map(len, fuzzy), default=0)
        self.heads = {t[:MIN_FUZZY // 2] for t in fuzzy}
        self.tails = {t[-(MIN_FUZZY // 2):] for t in fuzzy}

    def __missing__(self, word: str) -> tuple[float, bool] | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.find(word)
        return found

    def find(self, word: str) -> tuple[float, bool] | None:
        """The term itself, the longest stem it begins with, or else the best
        term one edit away."""
        if word in self.terms:
            return self.terms[word], True
        for size in reversed(self.stem_sizes):
            if word[:size] in self.stems:
                return self.stems[word[:size]], True
        half = MIN_FUZZY // 2
        if MIN_FUZZY - 1 <= len(word) <= self.longest + 1 and (word[:half] in self.heads or word[-half:] in self.tails):
            near = self.one_edit(word)
            if near:
                return max(near), False
        return None

    def one_edit(self, word: str) -> list[float]:
        """Weights of the terms that one inserted, missing or other letter
        turns into ``word``."""
        found = []

        def follow(node: dict | None, i: int) -> None:
            while node is not None and i < len(word):
                node = node.get(word[i])
                i += 1
            if node and "" in node:
                found.append(node[""])

        node = self.trie
        for i in range(len(word) + 1):
            inside = i < len(word)
            if inside:
                follow(node, i + 1)
            for letter, child in node.items():
                if letter:
                    follow(child, i)
                    if inside:
                        follow(child, i + 1)
            node = node.get(word[i]) if inside else None
            if node is None:
                break
        return found


def document_features(text: str, lexicon: Lexicon) -> list[float]:
    """Constant; log counts and best weights of exact, misspelled and quoted
    hits; hits per word."""
    words = WORD.findall(text.lower())
    hits = [(i, hit) for i, hit in enumerate(map(lexicon.__getitem__, words)) if hit]
    if not hits:
        return [1.0] + [0.0] * 6
    counts, weights = [0, 0, 0], [0.0, 0.0]
    spans = [m.span() for m in WORD.finditer(text)] if QUOTES.search(text) else None
    for i, (weight, exact) in hits:
        near = words[max(0, i - WINDOW):i]
        quoted = any(w in REPORTING for w in near)
        if spans and len(spans) == len(words):
            before = text[spans[max(0, i - WINDOW)][0]:spans[i][0]]
            after = text[spans[i][1]:spans[min(len(spans) - 1, i + WINDOW)][1]]
            quoted |= bool(QUOTES.search(before) and QUOTES.search(after))
        if quoted:
            counts[2] += 1
        else:
            counts[0 if exact else 1] += 1
            weights[0 if exact else 1] = max(weights[0 if exact else 1], weight)
    return [1.0, *map(math.log1p, counts), *weights, min(1.0, 10 * (counts[0] + counts[1]) / len(words))]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Newton steps on the penalised likelihood."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
    return w


def training_rows(docs: DataFrame, labels: DataFrame, modulus: int, held_out: int, sample_docs: int) -> DataFrame:
    """(doc_id, text, toxic) of at most ``sample_docs`` documents of each
    label, none of them held out. Rows of one document count once."""
    marked = (labels.where(F.col("toxic").isin(0, 1) & (remainder_column("doc_id", modulus) != held_out))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    order = F.xxhash64("doc_id")
    chosen = [marked.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(sample_docs) for t in (0, 1)]
    return (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Words, and beginnings shared by several words, that are far more
    frequent in toxic documents. Their weight is the log lift less its
    standard error, so a few chance hits do not make a term."""
    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    counted = (rows.select("toxic", words.alias("word")).where("word != ''").groupBy("word")
               .agg(F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean")))
    clean = F.col("n_clean") + 0.5
    lift = F.log(F.col("n_toxic") / max(1, totals.get(1, 0)) / clean * max(1, totals.get(0, 0)))
    weight = lift - F.sqrt(1 / F.col("n_toxic") + 1 / clean)

    def best(found: DataFrame, key: str) -> dict[str, float]:
        rated = found.where(F.col("n_toxic") >= MIN_TOXIC_DOCS).withColumn("weight", weight)
        top = rated.where(F.col("weight") >= math.log(MIN_LIFT)).orderBy(F.desc("n_toxic"), key).limit(MAX_TERMS)
        return {r[key]: r.weight for r in top.select(key, "weight", "n_toxic").collect()}

    counted = counted.persist()
    sizes = F.explode(F.array(*map(F.lit, STEM_LETTERS))).alias("size")
    begun = (counted.where(F.length("word") > STEM_LETTERS[0]).select("*", sizes).where(F.length("word") > F.col("size"))
             .groupBy(F.expr("left(word, size)").alias("stem"))
             .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"),
                  F.count_if(F.col("n_toxic") > 0).alias("forms")).where(F.col("forms") >= MIN_FORMS))
    lexicon = Lexicon(best(counted, "word"), best(begun, "stem"))
    counted.unpersist()
    return lexicon


def score_toxicity(docs: DataFrame, labels: DataFrame, modulus: int = 3, held_out: int = 1,
                   threshold: float = 0.7, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """One row per document: ``held_out`` (its id's remainder kept its label
    out of the fit), ``score`` from 0 to 1 and ``predicted``. Null and empty
    texts get the score of a text without hits; without any labelled toxic
    document every score is below one half."""
    rows = training_rows(docs, labels, modulus, held_out, sample_docs).persist()
    lexicon = learn_lexicon(rows)

    def features(batches):
        import pyarrow as pa
        for batch in batches:
            x = [document_features(t or "", lexicon) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "x": pa.array(x, pa.list_(pa.float64()))})

    fit = sorted(map(tuple, ((r.toxic, tuple(r.x)) for r in rows.select(F.col("toxic").cast("int"), "text")
                             .mapInArrow(features, "toxic int, x array<double>").collect())))
    rows.unpersist()
    x, y = np.array([r[1] for r in fit]).reshape(-1, 7), np.array([r[0] for r in fit], float)
    weights = fit_logistic(x, y).tolist() if y.any() else [-3.0] + [0.0] * 6

    def kernel(ids, texts):
        scores = []
        for text in texts:
            z = sum(a * b for a, b in zip(weights, document_features(text.decode(), lexicon)))
            scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
        return {"doc_id": ids, "held_out": [remainder(i, modulus) == held_out for i in ids],
                "score": scores, "predicted": np.array([s >= threshold for s in scores], np.int32)}

    return map_documents(docs, kernel, "doc_id long, held_out boolean, score double, predicted int")
