"""Encode and decode text with a SentencePiece model on the tokenizers library.

The model file is read here: pieces, scores, piece types, and the trainer's
and normaliser's settings.  From them a ``tokenizers`` pipeline is rebuilt that
gives the ids of the original: character map, white-space rules, the metaspace
marker, unigram scores or pair merges, and byte fallback for characters
outside the vocabulary.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import chain, filterfalse
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from seatwise.llm.arrow_text import bound_batches, release_memory, schema_with, small_batches

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, Any]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        elif kind == 2:
            size = varint()
            yield key >> 3, data[at:at + size]
            at += size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            yield key >> 3, struct.unpack("<d" if kind == 1 else "<f", data[at:at + size])[0]
            at += size
        else:
            raise ValueError(f"field type {kind} is not used by model files")


def read_model(data: bytes) -> tuple[list[tuple[str, float, int]], dict[int, Any], dict[int, Any]]:
    """Pieces as (text, score, type), the trainer's settings and the normaliser's, by field number."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return pieces, trainer, normaliser


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs that make a piece, best piece first; the model stores only the pieces."""
    place = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = []
    for piece, i in place.items():
        for cut in range(1, len(piece)):
            left, right = place.get(piece[:cut]), place.get(piece[cut:])
            if left is not None and right is not None:
                found.append((-pieces[i][1], i, left, right, (piece[:cut], piece[cut:])))
    return [pair for *_, pair in sorted(found)]


class Codec:
    """Ids and text of one SentencePiece model.

    Text is cut before each run of spaces, and between Latin letters and ASCII
    signs, where no piece of the model would span the cut; that changes
    no id.  Only cuts not seen before go to the tokenizer, in one
    multithreaded batch, and a text's ids are joined from a cache of bounded
    size.
    """

    _CACHED_CUTS = 100_000
    _CACHED_CHARACTERS = 4 << 20

    def __init__(self, data: bytes):
        pieces, trainer, normaliser = read_model(data)
        unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
        fallback = bool(trainer.get(35, 0))
        if trainer.get(3, _UNIGRAM) == _BPE:
            model = models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, _merges(pieces), fuse_unk=True,
                               unk_token=pieces[unknown][0], byte_fallback=fallback)
        elif trainer.get(3, _UNIGRAM) == _UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in pieces], unknown, fallback)
        else:
            raise ValueError("only unigram and BPE models are read")
        self.tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(normaliser[2])] if normaliser.get(2) else []
        if normaliser.get(4, 1):
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normalise = normalizers.Sequence(steps).normalize_str if steps else str
        self.lead = " " if normaliser.get(3, 1) else ""
        self.cut = re.compile(_safe_cut([piece for piece, _, kind in pieces if kind in (NORMAL, USER_DEFINED)]))
        self.cache: dict[str, bytes] = {}
        self.cached = 0
        self.pieces = [_piece_bytes(piece, kind) for piece, _, kind in pieces]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of each text; None for None."""
        if self.cached > self._CACHED_CHARACTERS or len(self.cache) > self._CACHED_CUTS:
            self.cache, self.cached = {}, 0
        cuts = [self.cut.findall(self.lead + t) if (t := self.normalise(text or "").replace(MARK, " ")) else []
                for text in texts]
        fresh = list(set(filterfalse(self.cache.__contains__, chain.from_iterable(cuts))))
        self.cached += sum(map(len, fresh))
        found = self.tokenizer.encode_batch_fast([c.replace(" ", MARK) for c in fresh], add_special_tokens=False)
        self.cache.update(zip(fresh, (array("i", e.ids).tobytes() for e in found)))
        known = self.cache.__getitem__
        return [None if text is None else np.frombuffer(b"".join(map(known, cut)), np.int32)
                for text, cut in zip(texts, cuts)]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.pieces.__getitem__, ids)).decode(errors="replace")
        return text[len(self.lead):] if text.startswith(" ") else text


def _safe_cut(pieces: list[str]) -> str:
    """The pattern with the shortest cuts that no piece spans."""
    if any(MARK in piece.lstrip(MARK) for piece in pieces):
        return "(?s).+"
    letter, signs = "[A-Za-zÀ-ÖØ-öø-ɏ]", r"[\x00-\x1F!-@\[-`{-\x7F]"
    pairs = {pair for piece in pieces if (bare := piece.lstrip(MARK)) for pair in zip(bare, bare[1:])}
    if any(re.match(letter, a) and re.match(signs, b) or re.match(signs, a) and re.match(letter, b) for a, b in pairs):
        return " *[^ ]+| +"
    return rf" *+{letter}++(?={signs}| |\Z)| *+{signs}++(?={letter}| |\Z)| *[^ ]+| +"


def _piece_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[3:5], 16)])
    if kind == UNKNOWN:
        return " \u2047 ".encode()
    return b"" if kind == CONTROL else piece.replace(MARK, " ").encode()


_loaded: dict[str, Codec] = {}


def _codec(name: str) -> Codec:
    if name not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        # Every task has a pool of its own; each thread keeps memory.
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        with open(SparkFiles.get(name), "rb") as file:
            _loaded[name] = Codec(file.read())
    return _loaded[name]


def _send_model(spark: SparkSession, path: str) -> str:
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids", round_trip: str | None = None) -> DataFrame:
    """Add the piece ids of every row's text.

    Null texts get null, empty ones an empty list.  ``round_trip`` names a
    column that tells whether decoding the ids gives the text back; the same
    task does that, so the ids travel once.  Columns already named like the
    results are replaced; rows are handled on their own.
    """
    kept = [c for c in docs.columns if c not in (ids, round_trip)]
    names = [*kept, ids, *([round_trip] if round_trip else [])]
    bound_batches(docs.sparkSession)
    name = _send_model(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in small_batches(batches, text, 1 << 20):
            texts = batch.column(text).to_pylist()
            found = codec.encode(texts)
            sizes = np.cumsum([0, *(0 if i is None else len(i) for i in found)]).astype(np.int32)
            columns = [*(batch.column(c) for c in kept), pa.ListArray.from_arrays(
                pa.array(sizes, mask=np.array([i is None for i in found] + [False])),
                pa.array(np.concatenate([i for i in found if i is not None] or [np.zeros(0, np.int32)])))]
            if round_trip:
                columns.append(pa.array([i is None or codec.decode(i.tolist()) == t for i, t in zip(found, texts)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, names)
        codec.cache, codec.cached = {}, 0
        release_memory()

    return docs.select(*kept).mapInArrow(run, schema_with(
        docs.select(*kept), f"{ids} array<int>" + (f", {round_trip} boolean" if round_trip else "")))


def decode(rows: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of every row's piece ids; null stays null."""
    kept = [c for c in rows.columns if c != text]
    name = _send_model(rows.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_codec(name).decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in batch.column(ids)]
            values = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], [*kept, text])

    return rows.select(*kept).mapInArrow(run, schema_with(rows.select(*kept), f"{text} string"))


def sentencepiece_report(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode(docs, path, round_trip="round_trip").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trip", "ids")
