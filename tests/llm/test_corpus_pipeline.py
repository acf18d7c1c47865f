import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(count, letters, seed):
    """Texts of random made-up words, each text on two lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 9))) for _ in range(300)]
    return ["\n".join(" ".join(rng.choices(words, k=30)) for _ in range(2)) for _ in range(count)]


def test_run_keeps_clean_documents_once(spark, save, tokenizer_dir):
    latin, cyrillic = made_up_texts(40, "aeioustrnl", 1), made_up_texts(40, "абвгдеиклн", 2)
    phrase = " ".join(latin[5].split()[3:15])
    rows = [(i, t, "en" if i < 40 else "ru") for i, t in enumerate(latin + cyrillic)]
    rows += [(100, latin[0], "en"), (101, None, "en"), (102, "", None), (103, "12 34", "en"), (104, "a new line of text\n" + latin[1], None)]
    save("benchmark", [(1, phrase), (2, None)], "item_id long, text string")
    root = save("documents", [(i, t, lang, "web", len(t or "")) for i, t, lang in rows], SCHEMA)
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(range(80)) - set(found) == {5}
    assert set(found) - set(range(80)) == {104}
    assert found[104].text == "a new line of text"
    assert all(r.round_trip and r.n_chars == len(r.text) for r in found.values())


def test_run_on_an_empty_table(spark, save, tokenizer_dir):
    save("benchmark", [(1, "some text")], "item_id long, text string")
    assert corpus_pipeline.run(spark, save("documents", [], SCHEMA)).count() == 0
