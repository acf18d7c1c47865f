import numpy as np
from pyspark.sql import functions as F

from seatwise.llm import language_id
from seatwise.llm.language_id import gram_counts, identify, keep_identified, language_report, train


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = language_report(spark, root).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and 0.25 < len(held) / len(rows) < 0.42
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_long_texts_are_counted_whole(monkeypatch):
    text = "The cats, äöü; THE dog 12! " * 9
    want = gram_counts(text)
    monkeypatch.setattr(language_id, "_PIECE", 7)
    assert (gram_counts(text) == want).all()


def test_odd_rows(spark):
    rows = [("das ist ein haus und ein hund", "de"), ("the house and the dog", "en")] * 20 + [
        (None, "de"), ("", "en"), ("12 + 3 = ?", None), ("the dog", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = identify(docs, train(docs)).collect()
    assert [r.lang_pred for r in found[-4:]] == ["und", "und", "und", "en"]
    assert [r.lang_pred for r in found[:2]] == ["de", "en"]
    assert keep_identified(docs).count() == 41
    assert train(docs.limit(0)) is None and keep_identified(docs.limit(0)).count() == 0


def test_many_copies_do_not_fill_the_sample(spark, monkeypatch):
    learned = []

    def count_rows(rows, labels, languages):
        learned.append(np.bincount(labels).tolist())
        return np.zeros((language_id.BUCKETS, languages))

    monkeypatch.setattr(language_id, "train_ftrl", count_rows)
    monkeypatch.setattr(language_id.F, "pmod", lambda value, parts: F.lit(0))
    docs = spark.createDataFrame([("one text", "en")] * 500 + [("other text", "en"), ("ein text", "de")] * 8, "text string, lang string")
    train(docs, rows_per_language=50)
    english, german = learned[0][1], learned[0][0]
    assert 30 <= english <= 52 and 3 <= german <= 8
