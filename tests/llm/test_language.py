"""Languages of texts that the test makes up."""

import random

from cardflow.llm.language import identify_languages, sample_languages


def test_languages_of_long_and_of_short_texts_are_learnt(spark):
    draw = random.Random(4)
    letters = {"long": "abcdefg", "short": "hijklmn"}
    text = lambda lang, n: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, text("long", 2000), "long") for i in range(12)] + [(100 + i, text("short", 2), "short") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = sample_languages(table, 4000)
    assert set(samples) == set(letters)
    assert all(2000 < len(sample) <= 4000 for sample in samples.values())
    found = {r.doc_id: r.lang_pred for r in identify_languages(table, sample_bytes=4000).collect()}
    assert found == {i: lang for i, _, lang in rows}
