import os

import pytest
import sentencepiece

from seatwise.llm.sentencepiece_codec import MODEL_FILE, Codec, decode, encode

TEXTS = ["", " ", "  two  spaces ", "a\n\nb\t c", "▁x▁▁y", "日本語 é \U0001F600 x", "<s> hi </s> <0x41>", "\x00\x01", "a" * 3000, "  lead"]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, MODEL_FILE)


def test_ids_and_text_equal_the_original(spark, path, data_dir):
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    with open(path, "rb") as file:
        codec = Codec(file.read())
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == processor.encode(text)
        assert codec.decode(ids.tolist()) == processor.decode(ids.tolist())


def test_columns_nulls_and_round_trip(spark, path):
    docs = spark.createDataFrame([(None, 7)] + [(t, 7) for t in TEXTS], "text string, ids int")
    rows = decode(encode(docs, path), path).collect()
    assert rows[0].ids is None and rows[0].decoded is None
    assert [r.decoded for r in rows[1:] if "▁" not in r.text] == [t for t in TEXTS if "▁" not in t]
    assert [r.round_trip for r in encode(docs, path, round_trip="round_trip").collect()] == [True] + ["▁" not in t for t in TEXTS]
    assert encode(docs.limit(0), path).count() == 0
