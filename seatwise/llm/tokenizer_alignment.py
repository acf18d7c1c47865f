"""Alignment of two tokenizers' tokens over the same texts, on Arrow arrays.

Each text is encoded by a byte-level BPE tokenizer and by a SentencePiece
model.  The id lists of many texts are flattened, and segmented running sums of
token lengths give the place where every token ends.  A hash join on text and
end finds the places where both tokenizers end a token, which cut the text
into groups, and the places where only one does; every stretch between two
places belongs to one token of each side, which makes it one link.  Each chunk
of texts counts its linked id pairs, and Spark merges these counts and hands
every chunk those of its own pairs.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatwise.llm.arrow_text import bound_batches, byte_buffer, small_batches
from seatwise.llm.sentencepiece_codec import MARK, MODEL_FILE, Codec
from seatwise.session import materialize

BYTE_FILE = "byte_bpe_50k.json"
#: Bytes of text aligned at once, and bytes of text in a chunk with counts of its own.
PIECE, CHUNK = 4 << 20, 16 << 20
_ENCODED, _REMEMBERED = 8192, 200_000
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Both tokenizers end a token before a space between two characters that are not white space.
_GAP = re.compile(f"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")


def byte_pieces(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer; special tokens have none."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Bytes without a printable character of their own stand as characters from U+0100 on.
    signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {i for i, token in tokenizer.get_added_tokens_decoder().items() if token.special}
    return [b"" if i in special else bytes(map(signs.__getitem__, tokenizer.id_to_token(i)))
            for i in range(tokenizer.get_vocab_size())]


class Tokens(NamedTuple):
    """Tokens of several texts: ids, the text of each, and where each ends in its text's bytes."""
    ids: np.ndarray
    texts: np.ndarray
    ends: np.ndarray
    same: np.ndarray  # whether a text's tokens have its bytes

    def of(self, chosen: np.ndarray) -> Tokens:
        """The tokens of the chosen texts alone."""
        kept = chosen[self.texts]
        return Tokens(self.ids[kept], self.texts[kept], self.ends[kept], self.same)


def _joined(pieces: pa.Array, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the chosen pieces, one after the other, and where each begins and ends."""
    _, ends, data = pieces.take(ids).buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(ends, np.int64)[:len(ids) + 1]


class Encoder:
    """Ids of texts from one tokenizer, which is asked only for texts that are not remembered."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> pa.ListArray:
        if len(self.known) > _REMEMBERED:
            self.known = {}
        fresh = [text for text in texts if text not in self.known]
        # The library's results are large, so they are held for some texts at a time.
        for at in range(0, len(fresh), _ENCODED):
            part = fresh[at:at + _ENCODED]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (array("i", encoding.ids).tobytes() for encoding in found)))
        ids = [self.known[text] for text in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def locate(column: pa.ListArray, pieces: pa.Array, texts: list[bytes]) -> Tokens:
    """Flatten the id lists of several texts and find where each token ends."""
    ids, parents = pc.list_flatten(column), pc.list_parent_indices(column).to_numpy()
    data, ends = _joined(pieces, ids)
    bounds = ends[column.offsets.to_numpy()]
    data, sizes = data.tobytes(), np.diff(bounds)
    if data == b"".join(texts) and (sizes == list(map(len, texts))).all():
        same = np.ones(len(texts), bool)
    else:
        same = np.array([data[a:b] == text for a, b, text in zip(bounds, bounds[1:], texts)])
    return Tokens(ids.to_numpy(), parents, ends[1:] - bounds[parents], same)


class Alignment(NamedTuple):
    """Groups and links of several texts."""
    links: pa.ListArray      # per text: the id pairs of its links, as numbers
    counts: np.ndarray       # per text: tokens of each side, groups, links
    groups: pa.Array         # per text: its groups in writing, each with a final semicolon


def align(a: Tokens, b: Tokens, labels: pa.Array, size: int) -> Alignment:
    """Align tokens that cover the same bytes of ``size`` texts.

    ``labels`` holds the decimal ids followed by a comma, then by a bar, then by a semicolon.
    """
    sides = [pa.table({"place": side.texts.astype(np.int64) << 32 | side.ends, name: np.arange(len(side.ids))})
             for name, side in (("a", a), ("b", b))]
    places = sides[0].join(sides[1], "place", join_type="full outer", use_threads=False).sort_by("place")
    text = places["place"].to_numpy() >> 32
    both = pc.and_(pc.is_valid(places["a"]), pc.is_valid(places["b"])).to_numpy()
    # The token that covers the bytes before a place is the next of its side to end.
    at_a, at_b = (pc.fill_null_backward(places[name]).to_numpy() for name in "ab")
    last_a, last_b = at_a[both], at_b[both]
    counts = np.stack([np.bincount(x, minlength=size) for x in (a.texts, b.texts, text[both], text)], axis=1)

    order = np.zeros(len(a.ids) + len(b.ids), np.int64)
    mark_a, mark_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 2
    group_a, group_b = np.cumsum(mark_a > 0) - (mark_a > 0), np.cumsum(mark_b > 0) - (mark_b > 0)
    kinds = len(labels) // 3
    order[np.arange(len(a.ids)) + np.append(0, last_b + 1)[group_a]] = a.ids + mark_a * kinds
    order[np.arange(len(b.ids)) + (last_a + 1)[group_b]] = b.ids + mark_b * kinds
    data, ends = _joined(labels, pa.array(order))
    bounds = ends[np.cumsum(np.append(0, counts[:, 0] + counts[:, 1]))]
    groups = pa.LargeBinaryArray.from_buffers(pa.large_binary(), size, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    pairs = a.ids[at_a].astype(np.int64) << 32 | b.ids[at_b]
    links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[:, 3])), pa.int32()), pa.array(pairs))
    return Alignment(links, counts, groups)


def _pieces(text: str) -> Iterator[str]:
    """The text cut at gaps into pieces of bounded length, without the space of each gap."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE)
        yield text[at:gap.start() if gap else len(text)]
        at = gap.end() if gap else len(text)


class Aligner:
    """Two tokenizers and what is needed to align their tokens."""

    def __init__(self, byte_path: str, model_path: str):
        tokenizer = Tokenizer.from_file(byte_path)
        tokenizer.encode_special_tokens = True
        with open(model_path, "rb") as file:
            self.codec = Codec(file.read())
        self.pieces = [pa.array(pieces, pa.large_binary()) for pieces in (byte_pieces(tokenizer), self.codec.pieces)]
        self.encoders = Encoder(tokenizer), Encoder(self.codec.tokenizer)
        ids = range(max(map(len, self.pieces)))
        self.labels = pa.array([f"{i}{sign}" for sign in ",|;" for i in ids], pa.large_binary())

    def align(self, texts: list[str]) -> tuple[Alignment, np.ndarray]:
        """Groups and links of a space and each text, and which texts keep their bytes in both; others have no tokens."""
        spaced = [" " + text for text in texts]
        marked = [(self.codec.lead + self.codec.normalise(text)).replace(" ", MARK) for text in texts]
        found = [encoder.encode(given) for encoder, given in zip(self.encoders, (spaced, marked))]
        wanted = [text.encode() for text in spaced]
        a, b = (locate(ids, pieces, wanted) for ids, pieces in zip(found, self.pieces))
        same = a.same & b.same
        if not same.all():
            a, b = a.of(same), b.of(same)
        return align(a, b, self.labels, len(texts)), same


_loaded: dict[tuple[str, str], Aligner] = {}


def _aligner(*names: str) -> Aligner:
    if names not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        _loaded[names] = Aligner(*map(SparkFiles.get, names))
    return _loaded[names]


def _pair_counts(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    """The ``n`` of equal keys added up."""
    return pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_PAIRS = "pairs array<long>, times array<long>"


def _aligned_rows(batch: pa.RecordBatch, aligner: Aligner) -> tuple[list[pa.Array], pa.Table]:
    """Counts and the hash of the groups of each row, and its linked pairs (``row``, ``pair``, ``n``)."""
    texts = batch.column("text").to_pylist()
    pieces = [(row, piece) for row, text in enumerate(texts) if text for piece in _pieces(text)]
    counts, good, hashes, found = np.zeros((len(texts), 4), np.int64), np.array([bool(t) for t in texts]), {}, []
    # A batch is small or a single text, which is aligned piece by piece.
    for part in ([[piece] for piece in pieces] if len(texts) == 1 else [pieces] if pieces else []):
        rows, words = np.array([row for row, _ in part]), [_GAP.split(piece) for _, piece in part]
        number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        aligned, same = aligner.align(list(number))
        codes = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64)
        rows = np.repeat(rows, list(map(len, words)))
        np.logical_and.at(good, rows, same[codes])
        np.add.at(counts, rows, aligned.counts[codes])
        data, ends = _joined(aligned.groups, pa.array(codes))
        bounds = ends[np.cumsum([0, *map(len, words)])]
        for (row, _), start, end in zip(part, bounds, bounds[1:]):
            if row in hashes:
                hashes[row].update(b";")
            hashes.setdefault(row, sha256()).update(data[start:max(start, end - 1)])
        links = aligned.links.take(pa.array(codes))
        pairs = pa.table({"row": np.repeat(rows, aligned.counts[codes, 3]), "pair": links.flatten()})
        found.append(pairs.append_column("n", pa.array(np.ones(len(pairs), np.int64))))
    counts[~good] = 0
    pairs = _pair_counts(found, ["row", "pair"]).sort_by([("row", "ascending"), ("pair", "ascending")]) if found else pa.table(
        {name: pa.array([], pa.int64()) for name in ("row", "pair", "n")})
    pairs = pairs.filter(pa.array(good[pairs["row"].to_numpy()]))
    digests = pa.array([hashes[row].hexdigest() if ok else "" for row, ok in enumerate(good)])
    return [*(pa.array(column) for column in counts.T), digests], pairs


def _lists(values: pa.ChunkedArray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values.combine_chunks())


def align_texts(docs: DataFrame, byte_path: str, model_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every row's whole text.

    A space and the text are encoded by the tokenizer file ``byte_path``, and
    the text by the SentencePiece model ``model_path``, which adds the space
    itself.  Special tokens in a text are plain text.  Returns ``id`` with the
    tokens of each side, groups, links, ``n_best`` (links whose id pair is
    linked most often among the pairs of its second id, over all rows),
    ``count_sum`` (how often the links' pairs are linked over all rows, added
    up) and ``groups_sha256``.  Texts that are null or empty, or that one side does
    not give back byte by byte, have no tokens: counts of 0 and an empty hash.
    Repeated rows count one by one, and other columns are not used.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    for path in (byte_path, model_path):
        spark.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in (byte_path, model_path)]
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    columns = ["id", *_COUNTS, "groups_sha256", "pairs", "times", "chunk", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, read, held, number = _aligner(*names), 0, [], TaskContext.get().partitionId() << 32

        def chunk_total(ids: pa.Array) -> pa.RecordBatch:
            total = _pair_counts(held, ["pair"]).sort_by("pair")
            ends = np.array([0, len(total)])
            return pa.RecordBatch.from_arrays(
                [pa.nulls(1, ids.type), *[pa.array([0])] * 4, pa.array([""]), _lists(total["pair"], ends), _lists(total["n"], ends),
                 pa.array([number]), pa.array([True])], columns)

        for batch in small_batches(batches, "text", PIECE):
            ids = batch.column("id")
            counts, pairs = _aligned_rows(batch, aligner)
            bounds = np.searchsorted(pairs["row"].to_numpy(), np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [ids, *counts, _lists(pairs["pair"], bounds), _lists(pairs["n"], bounds), pa.array(np.full(len(batch), number)),
                 pa.array(np.zeros(len(batch), bool))], columns)
            held = [_pair_counts([*held, pairs.select(["pair", "n"])], ["pair"])]
            read += byte_buffer(batch.column("text"))[1][-1]
            if read > CHUNK:
                yield chunk_total(ids)
                read, held, number = 0, [], number + 1
        if held:
            yield chunk_total(ids)

    rows = materialize(docs.mapInArrow(
        run, f"id {id_type}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, {_PAIRS}, chunk long, whole boolean"))
    partial = rows.where("whole").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        "chunk", F.col("p.pairs").alias("pair"), F.col("p.times").alias("n"))
    total = partial.groupBy("pair").agg(F.sum("n").alias("total"))
    best = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2 ** 32 - 1))))
    known = partial.select(F.col("chunk").alias("in_chunk"), "pair").join(total.withColumn("best", F.col("total") == best), "pair")

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("pair")
        pair, total, best = (right[c].to_numpy() for c in ("pair", "total", "best"))
        lists = left["pairs"].combine_chunks()
        at, times = np.searchsorted(pair, lists.flatten().to_numpy()), left["times"].combine_chunks().flatten().to_numpy()
        bounds = np.cumsum(np.append(0, pc.list_value_length(lists).to_numpy()))
        best, total = (np.append(0, np.cumsum(times * values[at]))[bounds] for values in (best, total))
        out = left.select(["id", *_COUNTS])
        for name, sums in (("n_best", best), ("count_sum", total)):
            out = out.append_column(name, pa.array(np.diff(sums), pa.int64()))
        return out.append_column("groups_sha256", left["groups_sha256"])

    found = rows.where("not whole").groupBy("chunk").cogroup(known.groupBy("in_chunk")).applyInArrow(
        add_up, f"id {id_type}, {', '.join(f'{c} long' for c in [*_COUNTS, 'n_best', 'count_sum'])}, groups_sha256 string")
    return found.withColumnRenamed("id", id)


def alignment_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_texts(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, BYTE_FILE), os.path.join(folder, MODEL_FILE))
