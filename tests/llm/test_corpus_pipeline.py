"""The stages together, over a small corpus made up for the test."""

import random

import corpus_pipeline
from loanlens.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
COMMON = "the of and to in is that for it was with as on be at by this have from or".split()


def prose(seed, words=120):
    pick = random.Random(seed)
    letters = "eeeeeeeeeeeetttttttttaaaaaaaaooooooooiiiiiiinnnnnnnsssssshhhhhhrrrrrrddddllllcccuuummmwwffggyyppbbvk"
    other = lambda: "".join(pick.choices(letters, k=pick.randint(3, 8))) + pick.choice(["", "", "", "", ".", ","])
    return " ".join(pick.choice(COMMON[:6] * 2 + COMMON) if pick.random() < 0.45 else other() for _ in range(words)).capitalize()


def corpus():
    shared = "This line of a licence stands in more than one document."
    passage = prose(100, 30)
    near = prose(1).split()
    near[60] = "changed"
    texts = {1: prose(1), 2: " ".join(near), 3: prose(3) + "\n" + shared, 4: shared + "\n" + prose(4), 5: prose(5) + " " + passage,
             6: "too short", 7: None, 8: "", 9: "### $$$ " * 60, 10: prose(10)}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    return rows + [rows[-1], (None, prose(11), "en", None, None)], passage


def run(spark, tmp_path, rows, items):
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_each_stage_takes_effect(spark, tmp_path):
    rows, passage = corpus()
    found = run(spark, tmp_path, rows, [("a", passage)])
    texts = {r[0]: r[1] for r in rows}
    texts[4] = texts[4].split("\n")[1]
    encoder = byte_bpe.Encoder(byte_bpe.rank_file())
    kept = {r.doc_id: encoder.token.take(r.token_ids).to_pylist() for r in found}
    # 2 is a near copy, 5 has the benchmark's passage, 6 to 9 are poor; 10 was stored twice.
    assert {i: b"".join(tokens).decode() for i, tokens in kept.items()} == {i: texts[i] for i in (None, 1, 3, 4, 10)}
    assert len(found) == 5


def test_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
