"""Score text with a small causal self-attention model over subword ids.

The model predicts the class of the next subword from the ``HALF`` to
``2 * HALF`` subwords before it.  Within its class a subword has a probability
that depends on the subword before it, taken from counts over all learning texts.
Classes group subwords with similar neighbours, counted over all learning texts
too.  The attention weights start from windows drawn from every position of those
texts.  Then every subword of all of them is learned from: each task trains on its
texts, and the tasks' weights are averaged.

A text is scored in overlapping windows: each window's first half only gives
context to the second, so every subword is scored once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.arrow_text import bound_batches, byte_buffer, find_words, lower_ascii, mix, schema_with, small_batches
from seatwise.session import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the tokenizer of the rank file splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 50256
VOCABULARY = 50257
HALF = 8
CLASSES = 24
#: Subwords with counts of their own for what follows; others share those of their class.
LEADERS = 224
WIDTH = 8
#: Subwords that are told apart as neighbours when classes are formed.
NEIGHBOURS = 256
#: Windows worked on at once, and first training steps at least.
BATCH = 256
LEAST_STEPS = 1500
#: Batches whose gradients are added up for a step when all texts are learned from.
BATCHES_A_STEP = 16
#: Bytes of text that a task works on at once.
PIECE = 1 << 20
#: Words whose counts are sent to every task; the rest are joined.
FREQUENT_WORDS = 1 << 17


class Model(NamedTuple):
    """Parameters of the attention layer; each subword's class and the row of ``shares`` for what follows it.

    ``shares`` has log10 shares of subwords in their classes.
    """
    parameters: dict[str, np.ndarray]
    classes: np.ndarray
    rows: np.ndarray
    shares: np.ndarray


_FUTURE = np.triu(np.full((HALF, 2 * HALF), -1e9, np.float32), HALF + 1)
_PAST = (_FUTURE == 0).astype(np.float32)


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def _turned(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _exp(x: np.ndarray) -> np.ndarray:
    """exp(x) in place; x counts as 60 at most and -60 at least, so that sums stay finite and above 0."""
    return np.exp(np.clip(x, -60, 60, out=x), out=x)


def _row_sums(x: np.ndarray) -> np.ndarray:
    return _times(x, np.ones((x.shape[-1], 1), x.dtype))


def _sums_by_id(ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of ``values`` for each id below ``size``, 65,536 at most."""
    order = np.argsort(ids.astype(np.uint16), kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.diff(ids, prepend=-1))
    sums = np.zeros((size, values.shape[1]), values.dtype)
    sums[ids[first]] = np.add.reduceat(values.take(order, axis=0), first)
    return sums


def _forward(p: dict[str, np.ndarray], ids: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logits (window, place, class) for the subwords after each place of the second halves.

    ``opening`` marks windows at the head of a text, whose first half is empty.
    """
    x = p["token"].take(ids, axis=0)
    x += p["place"]
    late = np.ascontiguousarray(x[:, HALF:])
    q, k, v = _times(late, p["query"]), _times(x, p["key"]), _times(x, p["value"])
    weights = q @ _turned(k)
    weights *= np.float32(WIDTH ** -0.5)
    _exp(weights)
    weights *= _PAST
    weights[opening, :, :HALF] = 0
    weights /= _row_sums(weights)
    mixed = weights @ v
    return _times(late, p["out"]) + _times(mixed, p["mixed"]) + p["bias"], (x, late, q, k, v, weights, mixed)


def _layer_gradients(p: dict[str, np.ndarray], ids: np.ndarray, opening: np.ndarray,
                     targets: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
    """The loss, its gradients for all parameters but ``token``, and those for each embedding that was read."""
    logits, (x, late, q, k, v, weights, mixed) = _forward(p, ids, opening)
    chance = _exp(logits)
    chance /= _row_sums(chance)
    flat, wanted = chance.reshape(-1, CLASSES), targets.ravel()
    loss = -np.log(flat[np.arange(len(flat)), wanted] + 1e-9).mean()
    flat[np.arange(len(flat)), wanted] -= 1
    error = np.divide(chance, np.float32(len(flat)), out=chance)
    d_mixed = _times(error, p["mixed"].T)
    d_weights = d_mixed @ _turned(v)
    d_weights -= _row_sums(d_weights * weights)
    d_weights *= weights
    d_scores = np.multiply(d_weights, np.float32(WIDTH ** -0.5), out=d_weights)
    d_q, d_k, d_v = d_scores @ k, d_scores.transpose(0, 2, 1) @ q, weights.transpose(0, 2, 1) @ d_mixed
    d_x = _times(d_k, p["key"].T) + _times(d_v, p["value"].T)
    d_x[:, HALF:] += _times(error, p["out"].T) + _times(d_q, p["query"].T)
    grads = {"bias": np.ones(len(flat), flat.dtype) @ flat, "place": d_x.sum(axis=0)}
    for name, values, d in (("out", late, error), ("mixed", mixed, error), ("query", late, d_q), ("key", x, d_k), ("value", x, d_v)):
        grads[name] = values.reshape(-1, WIDTH).T @ d.reshape(-1, d.shape[-1])
    return float(loss), grads, d_x.reshape(-1, WIDTH)


def _gradients(p: dict[str, np.ndarray], ids: np.ndarray, opening: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    loss, grads, read = _layer_gradients(p, ids, opening, targets)
    return loss, grads | {"token": _sums_by_id(ids.ravel(), read, len(p["token"]))}


def subword_classes(counts: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """A class for each subword, by its row of counts in ``neighbours``, which is overwritten.

    Subwords without counts get the class with the most subwords.
    """
    neighbours /= np.maximum(neighbours.sum(axis=1, keepdims=True), 1)
    rows = np.sqrt(neighbours, out=neighbours)
    centres = rows[np.argsort(-counts, kind="stable")[:CLASSES]]
    for _ in range(12):
        found = (rows @ centres.T).argmax(axis=1)
        members = np.zeros((len(rows), len(centres)), np.float32)
        members[np.arange(len(rows)), found] = np.sqrt(counts)
        total = members.T @ rows
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 0, total / np.maximum(length, 1e-9), centres)
    found[counts == 0] = np.bincount(found[counts > 0], minlength=1).argmax()
    return found


def leading_rows(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The row of ``shares`` for what follows each subword: its own for the most frequent, else that of its class."""
    rows = classes.copy()
    leaders = np.argsort(-counts, kind="stable")[:LEADERS]
    rows[leaders] = CLASSES + np.arange(len(leaders))
    return rows


class Descent:
    """Adam steps on parameters, in place."""

    def __init__(self, p: dict[str, np.ndarray]):
        self.p, self.steps = p, 0
        self.mean, self.square = ({name: np.zeros_like(v) for name, v in p.items()} for _ in range(2))

    def step(self, grads: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, g in grads.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.p[name] -= (rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)


def train_attention(batches: Iterable[np.ndarray], steps: int, counts: np.ndarray, classes: np.ndarray, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Parameters learned from ``steps`` batches of windows of ``2 * HALF + 1`` subwords.

    Subwords without ``counts`` share one embedding.
    """
    seen = np.flatnonzero(counts)
    code = np.full(VOCABULARY, len(seen))
    code[seen] = np.arange(len(seen))
    rng = np.random.default_rng(5)
    shapes = {"token": (len(seen) + 1, WIDTH), "place": (2 * HALF, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "mixed": (WIDTH, CLASSES), "bias": (CLASSES,)}
    p = {name: (rng.normal(size=shape) * (0 if name == "bias" else 0.2)).astype(np.float32) for name, shape in shapes.items()}
    descent = Descent(p)
    for step, windows in enumerate(batches, 1):
        _, grads = _gradients(p, code[windows[:, :-1]], np.arange(len(windows)) % 16 == 0, classes[windows[:, HALF + 1:]])
        descent.step(grads, rate * min(1.0, 2 * (1 - step / (steps + 1))))
    p["token"] = p["token"][code]
    return p


def learn_stream(p: dict[str, np.ndarray], code: np.ndarray, classes: np.ndarray, streams: Iterable[np.ndarray],
                 rate: float = 0.002) -> tuple[np.ndarray, int]:
    """Go on training ``p`` in place on every subword of ``streams``, each predicted once.

    ``code`` has each subword's row of ``p["token"]``.  Returns how often each
    row was read, and the number of windows.
    """
    descent, read, seen = Descent(p), np.zeros(len(p["token"]), np.int64), 0
    for stream in streams:
        around = np.concatenate([np.full(HALF + 1, END), stream, np.full(HALF, END)])
        count = -(-len(stream) // HALF)
        ids = np.lib.stride_tricks.sliding_window_view(code[around], 2 * HALF)[::HALF][:count]
        goals = classes[around[HALF + 1:]][:count * HALF].reshape(-1, HALF)
        for begin in range(0, count, BATCH * BATCHES_A_STEP):
            step_ids, step_goals = (x[begin:begin + BATCH * BATCHES_A_STEP] for x in (ids, goals))
            total, errors = dict.fromkeys(p, np.float32(0)), []
            for at in range(0, len(step_ids), BATCH):
                goal = step_goals[at:at + BATCH]
                _, grads, error = _layer_gradients(p, step_ids[at:at + BATCH], np.arange(len(goal)) % 16 == 0, goal)
                share = np.float32(len(goal) / len(step_ids))
                total |= {name: total[name] + g * share for name, g in grads.items()}
                errors.append(error * share)
            total["token"] = _sums_by_id(step_ids.ravel(), np.concatenate(errors), len(read))
            # A short last step moves the weights less.
            descent.step(total, rate * len(step_ids) / (BATCH * BATCHES_A_STEP))
            read += np.bincount(step_ids.ravel(), minlength=len(read))
        seen += count
    return read, seen


def learn_all_texts(known: DataFrame, parameters: dict[str, np.ndarray], counts: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
    """``parameters`` after training on every subword of all texts.

    Every task starts from ``parameters`` and learns from its texts.  The
    results are averaged: embeddings by how often a task read them, other
    weights by its number of windows.
    """
    seen = np.flatnonzero(counts)
    code = np.zeros(VOCABULARY, np.int64)
    code[seen] = np.arange(len(seen))
    start = parameters | {"token": parameters["token"][seen]}
    shared = known.sparkSession.sparkContext.broadcast((start, code, classes))
    columns = [f"w{i}" for i in range(WIDTH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, code, classes = shared.value
        p = {name: values.copy() for name, values in start.items()}
        read, windows = learn_stream(p, code, classes, (_stream(batch.column(0))[0] for batch in batches))
        rows = np.concatenate([values.reshape(-1, WIDTH) for values in p.values()]).astype(np.float64)
        weight = np.concatenate([read, np.full(len(rows) - len(read), windows)])
        used = np.flatnonzero(weight)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weight[used]), *(pa.array(c) for c in (rows[used] * weight[used, None]).T)],
                                         ["row", "weight", *columns])

    found = (known.select("ids").mapInArrow(run, "row long, weight long, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("row").agg(*((F.sum(c) / F.sum("weight")).alias(c) for c in columns)).toArrow())
    rows = np.concatenate([values.reshape(-1, WIDTH) for values in start.values()])
    rows[found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], axis=1)
    ends = np.cumsum([values.size // WIDTH for values in start.values()])
    learned = {name: part.reshape(start[name].shape) for name, part in zip(start, np.split(rows, ends[:-1]))}
    token = parameters["token"].copy()
    token[seen] = learned["token"]
    return learned | {"token": token}


def pair_keys(rows: np.ndarray, stream: np.ndarray) -> np.ndarray:
    """(row of the subword before, subword) of each place of a stream in which every text follows an ``END``."""
    return rows[stream[:-1]] * VOCABULARY + stream[1:]


def class_shares(classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 of each subword's share of its class, by the row of the subword before it.

    Each row of ``counts`` counts beside 10 subwords spread like the sum of
    all rows, to which one is added each.
    """
    def totals(values: np.ndarray) -> np.ndarray:
        return np.bincount(classes, values, CLASSES)[classes]

    whole = counts.sum(axis=0) + 1.0
    whole /= totals(whole)
    return np.stack([np.log10((row + 10 * whole) / (totals(row) + 10)).astype(np.float32) for row in counts])


def power(x: np.ndarray) -> np.ndarray:
    """(1 + x / 256) ** 256 in place, close to exp(x) for small x and much faster; at least 0."""
    x *= np.float32(1 / 256)
    x += np.float32(1)
    np.maximum(x, 0, out=x)
    for _ in range(8):
        np.multiply(x, x, out=x)
    return x


class Scorer:
    """The attention layer with its products for each subword and place taken beforehand."""

    def __init__(self, p: dict[str, np.ndarray]):
        scale = np.float32(WIDTH ** -0.5)
        late = np.concatenate([p["query"] * scale, p["out"]], axis=1)
        both = np.concatenate([p["key"], p["value"]], axis=1)
        self.late, self.both = p["token"] @ late, p["token"] @ both
        self.late_place, self.both_place = p["place"][HALF:] @ late, p["place"] @ both
        self.late_place[:, WIDTH:] += p["bias"]
        self.mixed = p["mixed"]

    def chances(self, ids: np.ndarray, opening: np.ndarray) -> np.ndarray:
        """(window, place, class) probabilities after each place of the second halves, not yet divided by their sum."""
        late = self.late.take(ids[:, HALF:], axis=0)
        late += self.late_place
        both = self.both.take(ids, axis=0)
        both += self.both_place
        weights = late[..., :WIDTH] @ both[..., :WIDTH].transpose(0, 2, 1)
        weights += _FUTURE
        weights[opening, :, :HALF] = -1e9
        power(weights)
        total = weights.reshape(-1, 2 * HALF) @ np.ones((2 * HALF, 1), np.float32)
        mixed = (weights @ both[..., WIDTH:]).reshape(-1, WIDTH)
        mixed /= total
        logits = mixed @ self.mixed
        logits += late[..., WIDTH:].reshape(-1, CLASSES)
        return power(logits).reshape(len(ids), HALF, CLASSES)


def score_texts(model: Model, stream: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of several texts' subwords and their ends.

    Text ``i`` is ``stream[first[i]:first[i + 1]]``; every text ends with ``END``.
    """
    sizes = np.diff(first)
    before = np.full(len(stream) + HALF, END)
    before[HALF + 1:] = stream[:-1]
    windows = -(-sizes // HALF)
    text = np.repeat(np.arange(len(sizes)), windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = first[text] + number * HALF
    wanted = model.classes[stream]
    total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), model.shares[model.rows[before[HALF:]], stream], len(sizes))
    scorer = Scorer(model.parameters)
    for at in range(0, len(text), BATCH):
        begin, owner = start[at:at + BATCH], text[at:at + BATCH]
        place = begin[:, None] + np.arange(2 * HALF)
        chances = scorer.chances(before[np.minimum(place, len(before) - 1)], number[at:at + BATCH] == 0)
        inside = place[:, :HALF] < first[owner + 1][:, None]
        goal = wanted[np.minimum(place[:, :HALF], len(stream) - 1)]
        chosen = np.take_along_axis(chances, goal[..., None], axis=2)[..., 0]
        found = np.where(inside, np.log(np.maximum(chosen / (chances @ np.ones(CLASSES, np.float32)), 1e-30)), 0)
        total += np.bincount(owner, found.sum(axis=1), len(sizes)) / np.log(10)
    return total


_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(name: str) -> tiktoken.Encoding:
    if name not in _encodings:
        with open(SparkFiles.get(name), "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[name]


#: White space beyond this length is encoded on its own; the tokenizer fails on a million characters of it.
_LONG_SPACE = re.compile(r"(\s{65536})")


def add_subwords(docs: DataFrame, ranks_path: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the subword ids of every row's text (A-Z in lower case); null counts as empty."""
    kept = [c for c in docs.columns if c != name]
    docs.sparkSession.sparkContext.addFile(ranks_path)
    file = os.path.basename(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, PIECE):
            data, offsets = byte_buffer(batch.column(text))
            raw, encode = lower_ascii(data).tobytes(), _encoding(file).encode_ordinary
            pieces = [_LONG_SPACE.split(raw[a:b].decode(errors="replace")) for a, b in zip(offsets, offsets[1:])]
            ids = [[i for piece in cut for i in encode(piece)] if len(cut) > 1 else encode(cut[0]) for cut in pieces]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(ids, pa.list_(pa.int32()))], [*kept, name])

    return docs.select(*kept).mapInArrow(run, schema_with(docs.select(*kept), f"{name} array<int>"))


def _word_counts(rows: DataFrame) -> DataFrame:
    """(key, n): how often each word hash occurs in the texts of all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", PIECE):
            keys, counts = np.unique(_text_words(batch.column(0)).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])

    return rows.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _stream(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' subwords, each text followed by ``END``, and where texts begin."""
    sizes = np.diff(ids.offsets.to_numpy())
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    stream = np.full(first[-1], END, np.int64)
    stream[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = ids.flatten().to_numpy()
    return stream, first


def _stream_counts(known: DataFrame, size: int, keys: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each number below ``size`` is among the ``keys`` of all texts' subwords."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, keys(np.append(END, _stream(batch.column(0))[0])), 1)
        found = np.flatnonzero(total)
        for at in range(0, len(found), PIECE):
            part = found[at:at + PIECE]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["key", "n"])

    counts = np.zeros(size, np.float32)
    found = known.select("ids").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts[found["key"].to_numpy()] = found["n"].to_numpy()
    return counts


def neighbour_keys(column: np.ndarray, stream: np.ndarray) -> np.ndarray:
    """(subword, column of the one before it) and (subword, column of the one behind it) of each place."""
    width = NEIGHBOURS + 1
    return np.concatenate([stream[1:] * (2 * width) + column[stream[:-1]], stream[:-1] * (2 * width) + width + column[stream[1:]]])


def training_windows(known: DataFrame, share: float) -> DataFrame:
    """Batches of windows that begin at a ``share`` of all places of all texts, in mixed order.

    Places are drawn by a hash of row and place, so copies of a text are drawn from separately.
    """
    size = 2 * HALF + 1

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream, first = _stream(batch.column("ids"))
            rows = mix(batch.column("row").to_numpy().astype(np.uint64) + np.uint64(1))
            hashes = mix(np.repeat(rows - first[:-1].astype(np.uint64), np.diff(first)) + np.arange(len(stream), dtype=np.uint64))
            at = np.flatnonzero((hashes >> np.uint64(11)) < share * 2.0 ** 53)
            around = np.concatenate([np.full(HALF + 1, END), stream, np.full(HALF, END)]).astype(np.uint16)
            windows = around[at[:, None] + np.arange(size)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array([w.tobytes() for w in windows], pa.binary())],
                                             ["mixed", "window"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [w for batch in batches for w in batch.column("window").to_pylist()]
        parts = -(-len(windows) // BATCH)
        cuts = [len(windows) * i // max(parts, 1) for i in range(parts + 1)]
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(windows[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())], ["windows"])

    drawn = materialize(known.select("row", "ids").mapInArrow(draw, "mixed long, window binary"))
    return materialize(drawn.repartition(-(-drawn.count() // (256 * BATCH)) or 1, "mixed").sortWithinPartitions("mixed")
                       .select("window").mapInArrow(pack, "windows binary"))


def _batches(packed: DataFrame, steps: int) -> Iterator[np.ndarray]:
    """``steps`` batches; few ones are repeated."""
    held: list[bytes] = []

    def stored() -> Iterator[bytes]:
        for row in packed.toLocalIterator():
            if len(held) < LEAST_STEPS:
                held.append(bytes(row.windows))
            yield row.windows

    for windows in islice(chain(stored(), cycle(held)), steps):
        yield np.frombuffer(windows, np.uint16).reshape(-1, 2 * HALF + 1)


def _text_words(column: pa.Array):
    data, offsets = byte_buffer(column)
    return find_words(lower_ascii(data), offsets)


def score_documents(docs: DataFrame, learn: Column, ranks_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Score the whole text of every row with a model learned from the rows where ``learn`` holds.

    Returns the id with ``n_tokens`` (words and one end), ``n_known`` (those
    seen in learning), ``train_tokens``, ``base_score`` (log10 probability
    under single word counts, one added to each) and ``score`` (the attention
    model's).  Null and empty texts are scored as an end alone.  Without any
    learning text all counts are zero.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    rows = materialize(add_subwords(rows.withColumn("row", F.monotonically_increasing_id()), ranks_path))
    known = rows.where("learn")

    words = materialize(_word_counts(known))
    texts = known.count()
    size = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = size[0] + (texts > 0), size[1] + texts
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(top["key"].to_numpy().view(np.uint64))
    top_keys, top_counts = top["key"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order]

    counts = _stream_counts(known, VOCABULARY, lambda stream: stream[1:])
    counts[END] = max(1, counts[END])
    column = np.full(VOCABULARY, NEIGHBOURS)
    column[np.argsort(-counts, kind="stable")[:NEIGHBOURS]] = np.arange(NEIGHBOURS)
    width = 2 * (NEIGHBOURS + 1)
    classes = subword_classes(counts, _stream_counts(known, VOCABULARY * width, partial(neighbour_keys, column)).reshape(-1, width))
    leads = leading_rows(counts, classes)
    subwords = float(counts.sum(dtype=np.float64))
    packed = training_windows(known, max(LEAST_STEPS * BATCH, 64 * subwords ** 0.5) / subwords)
    stored = packed.count()
    steps = max(LEAST_STEPS, stored) if stored else 0
    parameters = train_attention(_batches(packed, steps), steps, counts, classes)
    parameters = learn_all_texts(known, parameters, counts, classes)
    counts = _stream_counts(known, (CLASSES + LEADERS) * VOCABULARY, partial(pair_keys, leads))
    shares = class_shares(classes, counts.reshape(-1, VOCABULARY))
    shared = spark.sparkContext.broadcast((Model(parameters, classes, leads, shares), top_keys, top_counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, counts = shared.value
        for batch in small_batches(batches, "text", PIECE):
            words = _text_words(batch.column("text"))
            place = np.minimum(np.searchsorted(keys, words.hashes), max(0, len(keys) - 1))
            hit = keys[place] == words.hashes if len(keys) else np.zeros(len(place), bool)
            owner = np.repeat(np.arange(len(batch)), np.diff(words.first))
            logs = np.bincount(owner[hit], np.log10(counts[place[hit]] + 1.0), len(batch))
            missed = np.concatenate([[0], np.cumsum(~hit)])[words.first]
            stream, first = _stream(batch.column("ids"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(np.diff(words.first) + 1),
                 pa.array(np.bincount(owner[hit], minlength=len(batch)).astype(np.int64)), pa.array(logs),
                 pa.array(score_texts(model, stream, first)),
                 pa.ListArray.from_arrays(pa.array(missed.astype(np.int32)), pa.array(words.hashes[~hit].view(np.int64)))],
                ["row", "id", "n_tokens", "n_known", "logs", "score", "rare"])

    scored = materialize(rows.select("row", "id", "text", "ids").mapInArrow(
        run, f"row long, id {dict(rows.dtypes)['id']}, n_tokens long, n_known long, logs double, score double, rare array<long>"))
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row")
            .agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("_logs")))
    ends = float(np.log10(texts + 1))
    logs = F.col("logs") + F.coalesce("_logs", F.lit(0.0)) + ends - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), logs.alias("base_score"), "score")


def lm_score_report(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """log10 probability of every document; six sevenths of them are learned from."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = score_documents(docs, ~held_out, path)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
