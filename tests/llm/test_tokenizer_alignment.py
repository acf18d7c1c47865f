"""Aligned tokens of two tokenizers against a plain walk over both token lists."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from seatwise.llm import tokenizer_alignment
from seatwise.llm.sentencepiece_codec import MODEL_FILE
from seatwise.llm.tokenizer_alignment import BYTE_FILE, align_texts, byte_pieces

WHITE = [chr(c) for c in (9, 10, 11, 12, 13, 28, 31, 32, 133, 160, 0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x202F, 0x3000)]


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return os.path.join(tokenizer_dir, BYTE_FILE), os.path.join(tokenizer_dir, MODEL_FILE)


def walk(texts, paths):
    """Counts, hash and links of each text, token by token."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    names, rows, counts = byte_pieces(first), [], Counter()
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [names[i] for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        groups, links = [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            i = j = end_a = end_b = 0
            while i < len(a):
                if end_a == end_b:
                    groups.append(([], []))
                here = end_a, end_b
                if here[0] <= here[1]:
                    groups[-1][0].append(a[i])
                    end_a += len(bytes_a[i])
                if here[1] <= here[0]:
                    groups[-1][1].append(b[j])
                    end_b += len(bytes_b[j])
                links.append((a[i], b[j]))
                i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        counts.update(links)
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append(([sum(len(g[side]) for g in groups) for side in (0, 1)] + [len(groups)], links,
                     sha256(text.encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*sizes, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest)
            for sizes, links, digest in rows]


@pytest.mark.parametrize("piece", [1 << 22, 40])
def test_matches_a_walk_over_the_tokens(spark, paths, odd_texts, piece, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "CHUNK", 3000)
    texts = [*odd_texts, *odd_texts, "<|endoftext|> <s> a", "a▁b", " lead", "trail ", "a  b   c \n\n  d", "it's  o'clock's 12 345",
             "x".join(WHITE), " x".join(WHITE), "".join(f"a{c} b {c}c{c}{c}d" for c in WHITE), "\x00\x01 é 🙂🙂 ﻿"]
    if piece == 40:
        # Every text is cut into pieces of about 40 characters, as a very long one is.
        aligner = tokenizer_alignment.Aligner(*paths)
        monkeypatch.setattr(tokenizer_alignment, "PIECE", piece)
        import pyarrow as pa
        for text, expected in zip(texts, walk(texts, paths)):
            batch = pa.RecordBatch.from_arrays([pa.array([text], pa.string())], ["text"])
            *counts, digest = (column[0].as_py() for column in tokenizer_alignment._aligned_rows(batch, aligner)[0])
            assert (*counts, digest) == (*expected[:4], expected[-1])
        return
    docs = spark.createDataFrame(list(enumerate(texts)), "name long, body string").repartition(3)
    found = sorted(tuple(row) for row in align_texts(docs, *paths, "name", "body").collect())
    assert found == [(i, *row) for i, row in enumerate(walk(texts, paths))]


def test_bytes_of_tokens_decode_to_the_text(paths):
    tokenizer = Tokenizer.from_file(paths[0])
    names, text = byte_pieces(tokenizer), "naïve 日本 🙂\n\x7f tokens"
    assert b"".join(names[i] for i in tokenizer.encode(text).ids).decode() == text
    assert isinstance(tokenizer.decoder, decoders.ByteLevel)


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id string, text string, pairs int")
    found = align_texts(docs, *paths)
    assert found.collect() == [] and found.columns[:2] == ["doc_id", "n_a"]
