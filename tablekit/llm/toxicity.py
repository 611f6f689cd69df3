"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's embedding is the sum of two hashed rows, one for the word and one for its first
letters, so that unseen forms of a known stem are understood. Filters one, two and three
words wide run over the whole text, each keeps its largest response, and a logistic layer
weighs these. The network is trained in numpy; a threshold per language, fitted on rows kept
out of the training, then becomes the score 0.5. The language is guessed from the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text import slices

ROWS = 1 << 20
EMBEDDING = 12
WIDTHS = (1, 2, 3)
FILTERS = 6
STEM = 4
#: Positions scored at a time; bounds memory for very long texts.
WINDOW = 1 << 16
CACHE_WORDS = 500_000

#: Frequent function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with as was on are be by this",
    "es": "de la que el en y los se del las un por con para una no su",
    "fr": "de la le et les des en un du une que est pour qui dans par pas",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht",
}
LANGUAGES = {language: frozenset(words.split()) for language, words in FUNCTION_WORDS.items()}


class WordRows(dict):
    """Rows of a word's two embeddings, as one number, by the word as written."""

    def __missing__(self, word: str) -> int:
        letters = re.sub(r"[\W\d_]+", "", word).encode()
        stem = letters.decode()[:STEM].encode()
        rows = 0
        if letters:
            rows = (1 + crc32(letters) % (ROWS - 1)) * ROWS + 1 + crc32(stem, 1) % (ROWS - 1)
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = rows
        return rows


def word_rows(text: str, known: WordRows) -> tuple[np.ndarray, str]:
    """Embedding rows of each word of the text, and the text's language."""
    parts, votes = [], dict.fromkeys(LANGUAGES, 0)
    for part in slices(text):
        words = part.lower().split()
        parts.append(np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)))
        distinct = set(words)
        for language, function_words in LANGUAGES.items():
            votes[language] += len(distinct & function_words)
    return np.concatenate(parts), max(votes, key=votes.get)


class ToxicityModel:
    """The trained network: the responses of all filters to each embedding row that matters."""

    def __init__(self, embeddings: np.ndarray, filters: list[np.ndarray], weights: np.ndarray, bias: float):
        used = np.flatnonzero(embeddings.any(axis=1))
        self.place = np.zeros(ROWS, dtype=np.int32)
        self.place[used] = np.arange(1, len(used) + 1)
        rows = np.concatenate([np.zeros((1, EMBEDDING)), embeddings[used]])
        self.responses = np.concatenate([rows @ part for f in filters for part in f], axis=1).astype(np.float32)
        self.weights, self.bias = weights, bias
        self.thresholds = dict.fromkeys(LANGUAGES, 0.0)

    def logit(self, rows: np.ndarray) -> float:
        pooled = np.zeros(FILTERS * len(WIDTHS))
        overlap = max(WIDTHS) - 1
        for start in range(0, len(rows), WINDOW):
            part = rows[start : start + WINDOW + overlap]
            seen = self.responses[self.place[part // ROWS]] + self.responses[self.place[part % ROWS]]
            column = 0
            for i, width in enumerate(WIDTHS):
                n = len(part) - width + 1
                if n > 0:
                    total = sum(seen[k : k + n, column + k * FILTERS : column + (k + 1) * FILTERS] for k in range(width))
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    pooled[own] = np.maximum(pooled[own], total.max(axis=0))
                column += width * FILTERS
        return float(pooled @ self.weights + self.bias)

    def score(self, text: str | None, known: WordRows) -> float:
        """Between 0 and 1; the language's threshold lies at 0.5."""
        rows, language = word_rows(text or "", known)
        return float(1 / (1 + np.exp(-np.clip(self.logit(rows) - self.thresholds[language], -30, 30))))


def train(texts: Sequence[str], toxic: Sequence[int], epochs: int = 4, rate: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Fit the network on labelled texts, and the thresholds on every fifth of them.

    Gradients are those of the logistic loss, with AdaGrad steps text by text. Without texts
    of both labels every text scores below 0.5.
    """
    rng, known = np.random.default_rng(seed), WordRows()
    read = [word_rows(text or "", known) for text in texts]
    labels = np.array(toxic, dtype=float)
    aside = np.arange(len(read)) % 5 == 4
    fit = np.flatnonzero(~aside)
    table = np.zeros((ROWS, EMBEDDING), dtype=np.float32)
    table_steps = np.full(ROWS, 1e-2, dtype=np.float32)
    filters = [rng.normal(0, 0.5, (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    filter_steps = [np.full(f.shape, 1e-1) for f in filters]
    weights, bias = rng.uniform(0.3, 0.6, FILTERS * len(WIDTHS)), -2.0
    weight_steps, bias_step = np.full(len(weights), 1e-1), 1e-1
    if len(set(labels[fit])) < 2:
        return ToxicityModel(table, filters, weights, bias)
    for _ in range(epochs):
        for i in rng.permutation(fit):
            rows = read[i][0]
            first, second = rows // ROWS, rows % ROWS
            x = table[first] + table[second]
            pooled, best = np.zeros(len(weights)), []
            for j, (width, f) in enumerate(zip(WIDTHS, filters, strict=True)):
                n = len(x) - width + 1
                if n < 1:
                    best.append(None)
                    continue
                z = sum(x[k : k + n] @ f[k] for k in range(width))
                top = z.argmax(axis=0)
                pooled[j * FILTERS : (j + 1) * FILTERS] = z[top, np.arange(FILTERS)]
                best.append(top)
            pooled = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ weights + bias, -30, 30))) - labels[i]
            if abs(error) < 1e-3:
                continue
            down = error * weights
            change = error * pooled
            weight_steps += change**2
            weights -= rate * change / np.sqrt(weight_steps)
            bias_step += error**2
            bias -= rate * error / np.sqrt(bias_step)
            for j, (width, f) in enumerate(zip(WIDTHS, filters, strict=True)):
                if best[j] is None:
                    continue
                own = down[j * FILTERS : (j + 1) * FILTERS]
                for k in range(width):
                    at = best[j] + k
                    to_filter = x[at].T * own
                    to_words = f[k].T * own[:, None]
                    filter_steps[j][k] += to_filter**2
                    f[k] -= rate * to_filter / np.sqrt(filter_steps[j][k])
                    for ids in (first[at], second[at]):
                        np.add.at(table_steps, ids, (to_words**2).mean(axis=1))
                        np.add.at(table, ids, -rate * to_words / np.sqrt(table_steps[ids])[:, None])
            table[0] = 0
    model = ToxicityModel(table, filters, weights, float(bias))
    held = np.flatnonzero(aside)
    logits = np.array([model.logit(read[i][0]) for i in held])
    languages = np.array([read[i][1] for i in held])
    overall = best_threshold(logits, labels[held], 0.0)
    for language in LANGUAGES:
        mine = languages == language
        model.thresholds[language] = best_threshold(logits[mine], labels[held][mine], overall)
    return model


def best_threshold(logits: np.ndarray, labels: np.ndarray, default: float, least: int = 10) -> float:
    """The threshold with the fewest errors, halfway between two logits; ``default`` where either
    label has under ``least`` examples."""
    if min((labels == 1).sum(), (labels == 0).sum(), len(labels)) < least:
        return default
    order = np.argsort(logits)
    logits, labels = logits[order], labels[order]
    errors = np.r_[0, np.cumsum(labels == 1)] + np.r_[np.cumsum((labels == 0)[::-1])[::-1], 0]
    padded = np.r_[logits[0] - 1, logits, logits[-1] + 1]
    cuts = (padded[1:] + padded[:-1]) / 2
    ties = np.flatnonzero(errors == errors.min())
    return float(cuts[ties[len(ties) // 2]])


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int, max_chars: int
) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``per_label`` rows for each label, chosen by a hash of the id.
    Texts over ``max_chars`` are left out here; scoring reads them whole."""
    key, mark = F.col(f"`{id_col}`"), F.col(f"`{label_col}`")
    known = labels.where(key.isNotNull()).select(key.alias("__id"), mark.cast("int").alias("__label")).dropDuplicates(["__id"])
    chosen = [known.where(F.col("__label") == v).orderBy(F.xxhash64("__id"), "__id").limit(per_label) for v in (0, 1)]
    # Bounded by 2 * per_label ids.
    wanted = F.broadcast(chosen[0].unionByName(chosen[1]))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    found = docs.select(key.alias("__id"), text.alias("__text")).join(wanted, "__id").where(F.length("__text") <= max_chars)
    rows = sorted(found.select("__id", "__text", "__label").collect(), key=lambda r: (crc32(str(r[0]).encode()), r[1]))
    return [r[1] for r in rows], [r[2] for r in rows]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_label: int = 1200,
    max_chars: int = 200_000,
    trainer: Callable[[Sequence[str], Sequence[int]], ToxicityModel] = train,
) -> DataFrame:
    """(id column, ``score``) for every document: near 1 where toxic, with 0.5 as threshold.

    The network is fitted on the driver, on at most ``per_label`` texts for each label of at
    most ``max_chars`` characters. Every document is scored over its whole text. Only the
    text decides a score. NULL texts count as empty and score like a text without words.
    NULL and repeated ids are scored row by row; labels with a NULL id or label are not used.
    An empty table gives an empty result.
    """
    model = trainer(*labelled_sample(docs, labels, id_col, text_col, label_col, per_label, max_chars))
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def fn(batches):
        import pyarrow as pa

        known = WordRows()
        for batch in batches:
            scores = [model.score(t.as_py(), known) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    scored = source.mapInArrow(fn, f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score")
