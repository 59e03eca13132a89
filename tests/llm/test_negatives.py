"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm.negatives import Block, mine_hard_negatives, near_scores, products, spanning_tree

COLUMNS = "vec_id long, label int, embedding array<float>, anchor string, found int"


def expected(rows, every):
    known = []
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            known.append((i, label, [math.floor(np.float32(x).astype(float) * 256) for x in vector]))
    known = list({(i, label, tuple(v)) for i, label, v in known})
    out = set()
    for a, label, vector in known:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in known if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i, _) in enumerate(hard)}
    return out


@pytest.mark.parametrize("clusters", [3, 0])
def test_negatives_match_brute_force(spark, clusters):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(max(clusters, 1), 12)) * (3 if clusters else 0)
    rows = [(i, int(draw.integers(0, 3)), (centres[i % len(centres)] + draw.normal(size=12) * 0.3).tolist(), "x", 1) for i in range(600)]
    rows += [(600 + i, 1, rows[i][2], "x", 1) for i in range(40)] + rows[:30]
    rows += [(700, None, rows[0][2], "x", 1), (710, 1, None, "x", 1), (720, 1, [math.nan] * 12, "x", 1), (730, 1, [None] * 12, "x", 1)]
    rows += [(740, 2, [math.inf] + [0.0] * 11, "x", 1), (750, 2, [], "x", 1), (760, 2, [1.0, 2.0], "x", 1), (None, 1, rows[0][2], "x", 1)]
    table = spark.createDataFrame(rows, COLUMNS).repartition(4)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    wanted = expected(rows, 10)
    assert len(found) == len(wanted) > 100 and set(map(tuple, found)) == wanted


def test_tree_bounds_leave_out_rows_that_no_window_can_hold():
    draw = np.random.default_rng(5)
    base = np.round(draw.normal(size=(1, 16)) * 200)
    anchors = base + np.round(draw.normal(size=(40, 16)))
    parent, edge, depth = spanning_tree(anchors)
    order = np.argsort(depth, kind="stable")
    place = np.argsort(order)
    levels = np.searchsorted(depth[order], np.arange(depth.max() + 2))
    low = np.full((40, 1), int((base @ base.T)[0, 0] * 0.9))
    block = Block(np.arange(40), np.zeros(40), anchors[order], place[parent[order]], edge[order], levels, low, low * 2)
    rows = np.vstack([np.round(draw.normal(size=(2000, 16)) * 100), base + 1])
    anchor, row, score = near_scores(block, np.ones(len(rows)), rows, same=False)
    full = block.vectors @ rows.T
    assert set(zip(anchor, row)) == set(zip(*np.nonzero((full >= low) & (full <= low * 2))))
    assert (full[anchor, row] == score).all() and len(depth) == 40 and depth.max() > 1


def test_products_of_large_numbers_are_exact():
    one, other = np.array([[2.0**40, 3.0]]), np.array([[2.0**14, 1.0], [2.0**50, 0.0]])
    assert products(one, other).tolist() == [[float(2**54 + 3), float(2**56)]]


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], COLUMNS), F.col("vec_id") % 10 == 0).count() == 0
