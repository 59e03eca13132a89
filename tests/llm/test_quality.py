"""Quality scores on invented texts, by held-out accuracy."""

import random
import zlib

from cardflow.llm.quality import score_quality


def held(i):
    return zlib.crc32(str(i).encode()) % 3 == 1


def test_held_out_accuracy(spark):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randint(2, 7))) for _ in range(300)]
    prose = lambda: [draw.choice(vocabulary) for _ in range(draw.randint(20, 300))]

    def junk():
        words = prose()
        kind = draw.randint(0, 2)
        return " | ".join(words) if kind == 0 else " ".join(w + "$$$" for w in words) if kind == 1 else " ".join([words[0]] * len(words))

    quality = {i: int(draw.random() < 0.7) for i in range(700)}
    texts = [(i, " ".join(prose()) if good else junk()) for i, good in quality.items()]
    texts += [(1000, None), (1001, ""), (1002, "ab"), (None, texts[0][1]), texts[5]]
    docs = spark.createDataFrame([(i, t, "x", 2) for i, t in texts], "doc_id long, text string, score string, label int").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, q in quality.items()] + [(3, None), (4, 7), (None, 1)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in texts)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    assert all(r.held_out == (r.doc_id is not None and held(r.doc_id)) for r in found)
    right = [r.predicted == quality[r.doc_id] for r in found if r.held_out and r.doc_id in quality]
    assert sum(right) > 0.97 * len(right) > 100

    # What the held-out labels say changes nothing.
    turned = spark.createDataFrame([(i, 1 - q if held(i) else q) for i, q in quality.items()], "doc_id long, quality int")
    again = {(r.doc_id, r.score) for r in score_quality(docs, turned).collect()}
    assert again == {(r.doc_id, r.score) for r in found}


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), labels).count() == 0
