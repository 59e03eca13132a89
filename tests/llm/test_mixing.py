"""The mix over small rows that the test makes up."""

import random

from cardflow.llm.mixing import mix_sources


def test_no_document_left_out_would_bring_a_source_closer(spark):
    draw = random.Random(5)
    rows = []
    for s in range(12):
        sizes = [draw.randint(3, 40) for _ in range(60)] + [600]
        rows += [(len(rows) + i, "w " * n, f"s{s:02}") for i, n in enumerate(sizes)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(table).collect()
    assert len(found) == len(rows)
    for source in {r.source for r in found}:
        mine = [r for r in found if r.source == source]
        off = sum(r.taken for r in mine) - mine[0].target
        least = min(r.taken // r.size for r in mine)
        assert all(abs(off + r.size) >= abs(off) - 1e-6 for r in mine if r.taken // r.size == least)
