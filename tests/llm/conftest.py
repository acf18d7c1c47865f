import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def save(spark, scratch_dir):
    """Write rows as a table of a scratch folder and return the folder."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir
    return write


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for these tests: null, empty, blank, non-ASCII, repeated and very long ones."""
    text = " ".join(f"word{i * i % 97}" for i in range(80))
    return [None, "", " \n\t ", "a", "One  two", "One two", text, text, text + " more", "x " + text, "Ünï cödé 日本 " * 5,
            "q" * 5000, "12 34\x0b56", (text + "\n") * 40, "line one is here\nline two is here\nline three is here",
            "other start\nline one is here\nline two is here\nline three is here\nother end"]
