"""The pipeline over small rows that the test makes up."""

import random

import corpus_pipeline


def test_unlabelled_texts_stay_without_a_language_model(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.language(spark, docs, "").collect()] == [(1, "some words", None)]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    item = prose(20)
    texts = {i: prose(draw.randint(20, 90)) for i in range(60)}
    texts |= {100: texts[1], 101: texts[2] + " more", 102: f"{prose(9)} {item} {prose(9)}", 103: "123 456", 104: None}
    rows = [(i, t, None if i == 5 else "xx", f"s{i % 4}", 0, "w", 1, 2, 3) for i, t in texts.items()]
    rows.append(rows[3])
    # The last four are also names that stages use.
    columns = "doc_id long, text string, lang string, source string, n_chars long, identified string, leak_a int, near_key int, mix_times int"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = str(tmp_path / name)
        stage(spark, docs, str(tmp_path)).write.parquet(out)
        docs = spark.read.parquet(out)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "identified", "leak_a", "near_key", "mix_times"]
        assert {tuple(r)[5:] for r in docs.collect()} == {("w", 1, 2, 3)}
        ids.append(sorted(r.doc_id for r in docs.collect()))
    assert ids[0] == sorted([r[0] for r in rows if r[0] not in (103, 104)])
    assert ids[1] == [*range(60), 102]
    assert ids[2] == [*range(60)]
    assert set(ids[3]) <= set(ids[2]) and max(map(ids[3].count, ids[3])) <= 3
    assert docs.filter("lang is null").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
