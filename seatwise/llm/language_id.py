"""Language identification from character n-grams.

A text's features are its letter n-grams of one to three characters, hashed to
a fixed number of buckets and weighted by TF-IDF.  A sparse multinomial
logistic regression is trained on them with follow-the-regularised-leader
steps and elastic-net penalties; a temperature fitted on rows set aside makes
its scores match the share of right answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.arrow_text import bound_batches, unused_name

BUCKETS = 1 << 16
#: Labelled rows per language that the classifier is fitted on, about.
ROWS_PER_LANGUAGE = 3000
UNDETERMINED = "und"
_PIECE = 1 << 20
_GRAM = 3


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_counts(text: str) -> np.ndarray | None:
    """Counts of a text's n-grams by bucket; None if it has no letter.

    Anything but a letter counts as a space, and n-grams of spaces alone are
    left out.  Long texts are counted piece by piece.
    """
    counts, found = np.zeros(BUCKETS, np.int64), False
    for at in range(0, len(text), _PIECE):
        piece = text[max(0, at - _GRAM + 1):at + _PIECE].lower()
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[chars]
        if not letter.any():
            continue
        found = True
        chars = np.where(letter, chars, 32).astype(np.uint64)
        value, any_letter = chars.copy(), letter
        for size in range(1, _GRAM + 1):
            if size > 1:
                value = value[:-1] * np.uint64(0x110000) + chars[size - 1:]
                any_letter = any_letter[:-1] | letter[size - 1:]
            seen = max(0, min(at, _GRAM - 1) - size + 1)
            hashed = (value[seen:] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
            counts += np.bincount(hashed[any_letter[seen:]], minlength=BUCKETS)
    return counts if found else None


class Model(NamedTuple):
    """Weights by bucket and language, with what is needed to apply them."""
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values) of a text's TF-IDF vector of length 1."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 2,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.001) -> np.ndarray:
    """Weights (bucket, class) after FTRL-proximal steps over the rows."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            at, x = rows[row]
            w = weights(z[at], n[at])
            error = _softmax(x @ w)
            error[labels[row]] -= 1
            step = x[:, None] * error
            squares = n[at] + step * step
            z[at] += step - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows set aside."""
    if not len(labels):
        return 1.0
    tried = np.exp(np.linspace(np.log(0.02), np.log(10), 120))
    loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """In how many texts each bucket occurs, and (last) the number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts = gram_counts(value.as_py() or "")
                if counts is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(BUCKETS + 1)
    summed = docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return out


def train(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> Model | None:
    """Fit a model on labelled rows; None if no row has a label and a letter.

    Document frequencies cover every labelled row.  The classifier is fitted
    on about ``rows_per_language`` rows of each language, chosen by a hash of
    the text; a fifth of them sets the temperature.  A text is sent to the
    driver once, with the number of its copies; where copies would exceed that
    number of rows, every text counts for a like share of its own.
    """
    bound_batches(docs.sparkSession)
    docs = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    sizes = {r[0]: r[1] for r in docs.groupBy(lang).count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    frequencies = _document_frequencies(docs, text)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / sizes[k])])
    chosen = F.pmod(F.xxhash64(text), F.lit(1_000_003)) < share[F.col(lang)] * 1_000_003

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, label, copies, place in zip(*batch.columns):
                counts = gram_counts(value.as_py())
                if counts is not None:
                    at, x = features(counts, idf)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label.as_py()]), pa.array([at.astype(np.int32)]), pa.array([x.astype(np.float32)]),
                         pa.array([copies.as_py()]), pa.array([place.as_py()])], ["lang", "at", "x", "copies", "place"])

    texts = docs.where(chosen).groupBy(text, lang).count().select(text, lang, "count", F.xxhash64(text, lang))
    sample = texts.mapInArrow(run, "lang string, at array<int>, x array<float>, copies long, place long").toArrow()
    if not len(sample):
        return None
    sample = sample.take(np.argsort(sample["place"].to_numpy()))
    labels = np.array([languages.index(v) for v in sample["lang"].to_pylist()])
    copies = sample["copies"].to_numpy()
    kept = np.minimum(1, rows_per_language / np.maximum(1, np.bincount(labels, copies)))
    draw = np.random.default_rng(11)
    order = draw.permutation(np.repeat(np.arange(len(labels)), np.ceil(copies * kept[labels]).astype(int)))
    texts = [(a.values.to_numpy(), x.values.to_numpy().astype(float)) for a, x in zip(sample["at"], sample["x"])]
    rows, labels = [texts[i] for i in order], labels[order]
    aside = draw.random(len(rows)) < 0.2
    part = [r for r, out in zip(rows, aside) if not out] or rows
    weights = train_ftrl(part, labels[~aside] if (~aside).any() else labels, len(languages))
    logits = np.array([x @ weights[at] for (at, x), out in zip(rows, aside) if out]).reshape(-1, len(languages))
    return Model(languages, idf, weights, fit_temperature(logits, labels[aside]))


def identify(docs: DataFrame, model: Model | None, text: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the likeliest language of every row's whole text and its probability.

    Texts that are null or have no letter get ``und`` and 0, as does every
    row without a model.  Columns already named so are replaced.
    """
    kept = [c for c in docs.columns if c not in (name, score)]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias(name), F.lit(0.0).alias(score))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"{name} string, {score} double")
    def predict(texts):
        import pandas as pd
        languages, idf, weights, temperature = shared.value
        found = []
        for value in texts:
            counts = gram_counts(value)
            if counts is None:
                found.append((UNDETERMINED, 0.0))
                continue
            at, x = features(counts, idf)
            chance = _softmax(x @ weights[at] / temperature)
            found.append((languages[int(chance.argmax())], float(chance.max())))
        return pd.DataFrame(found, columns=[name, score])

    both = unused_name(docs, "_found")
    found = docs.select(*kept, predict(F.coalesce(F.col(text), F.lit(""))).alias(both))
    return found.select(*kept, f"{both}.{name}", f"{both}.{score}")


def text_crc(column: str, parts: int) -> Column:
    """Remainder of the CRC-32 of a column's text form, to set rows aside."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def keep_identified(docs: DataFrame, least_score: float = 0.5, text: str = "text", lang: str = "lang") -> DataFrame:
    """Keep the rows whose language is known with a score of at least ``least_score``.

    The model learns from the rows' own labels.  Without any label nothing can
    be said and every row with a text stays.
    """
    model = train(docs, text, lang)
    if model is None:
        return docs.where(F.col(text).isNotNull())
    found_lang, score = unused_name(docs, "_lang"), unused_name(docs, "_score")
    found = identify(docs, model, text, found_lang, score)
    return found.where((F.col(found_lang) != UNDETERMINED) & (F.col(score) >= least_score)).select(*docs.columns)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(text_crc("doc_id", 3) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
