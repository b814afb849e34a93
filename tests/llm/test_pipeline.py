"""The corpus pipeline keeps clean documents and acts on every planted fault."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, documents, tables):
    # Made-up prose, and made-up faults in documents 0 to 4.
    rng = random.Random(2)
    prose = lambda n=90: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    clean = {i: prose() for i in range(10, 60)}
    item = prose(25)
    faulty = {0: "too short", 1: clean[10] + " end", 2: f"{prose()} {item} {prose()}", 3: None}
    texts = {**clean, **faulty, 70: f"{prose()} write to me.too@home.example.org soon"}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    path = tables(
        documents=documents(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        labels=spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id long, quality int, toxic int"),
        benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"),
    )
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert set(got) == ({*clean, 1, 70} - {10})
    assert all(r.round_trip and r.n_tokens == len(r.ids) > 0 for r in got.values())
