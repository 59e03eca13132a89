"""Periodic runs against a version that tries every period at every word."""

import random

from cardflow.llm.runs import collapse_runs, summarise_runs


def runs_of(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period) and at > start:
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def texts():
    draw = random.Random(3)
    made = [None, "", " \t ", "a", "a " * 11, "a " * 12, "a " * 5000, "é è " * 6, "a b " * 6 + "a"]
    for _ in range(150):
        letters, words = "abcdefgh"[: draw.randint(1, 8)], []
        while len(words) < draw.randint(0, 150):
            unit = [draw.choice(letters) for _ in range(draw.randint(1, 20))]
            words += unit * draw.choice([1, 1, 2, 3, 7]) + unit[: draw.randint(0, len(unit))]
        made.append("\n".join(words))
    return made + made[5:8]


def test_runs_match_brute_force(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, runs string, period int")
    for least in (12, 2):
        found = {r.doc_id: r for r in collapse_runs(docs.repartition(3), least).collect()}
        assert len(found) == len(rows)
        for i, text in rows:
            words = (text or "").split()
            # The long text of one word has a single run.
            runs = runs_of(words, least) if len(words) < 1000 else [(0, len(words), 1)]
            gone = {at for start, length, period in runs for at in range(start + period, start + length)}
            assert [tuple(r) for r in found[i].runs] == runs
            assert found[i].n_words == len(words)
            assert found[i].kept_text == " ".join(w for at, w in enumerate(words) if at not in gone)


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 8 + "c d e " * 5 + "z"), (2, "no runs"), (3, None)], "doc_id long, text string")
    one, two, three = summarise_runs(collapse_runs(docs)).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 1, 16, 2, 8000)
    assert two[1:6] == three[1:6] == (0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0
