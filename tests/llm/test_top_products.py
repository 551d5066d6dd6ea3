import math

import numpy as np
from pyspark.sql import functions as F

from regstack.llm import top_products as module
from regstack.llm.top_products import nearest_embeddings, top_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, every, k=10):
    """Score each query with each other row."""
    whole = []
    for row_id, vector, *_ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((row_id, [math.floor(1024 * float(np.float32(x))) for x in vector]))
    found = {}
    for query_id, q in whole:
        if query_id is not None and query_id % every == 0:
            found.setdefault(query_id, []).extend((-sum(a * b for a, b in zip(q, v)), i is not None, i or 0, i) for i, v in whole if i != query_id)
    return {(q, rank, best[3], -best[0]) for q, scores in found.items() for rank, best in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)}


def vectors(count, width=12, seed=5):
    """Made-up vectors of many lengths, with copies, ties and broken ones."""
    rng = np.random.default_rng(seed)
    rows = [(i, (rng.normal(size=width) * rng.choice([0.1, 1, 1, 5])).tolist(), 0) for i in range(count)]
    rows += [(count + i, rows[7][1], 1) for i in range(count // 3)]
    rows += [(count * 2 + i, v, 2) for i, v in enumerate([None, [], [None] * width, [math.nan] * width, [math.inf] * width, [0.0] * width, [1.0] * 3])]
    return rows + [(None, rows[3][1], 3)]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "QUERIES", 7)
    rows = vectors(600)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = top_products(table, F.col("vec_id") % 10 == 0, block=50).collect()
    assert {tuple(r) for r in got} == expected(rows, 10) and len(got) == len(expected(rows, 10))


def test_repeated_ids_share_a_list(spark):
    rows = vectors(60)
    rows += [(10, rows[20][1], 0), (10, rows[10][1], 0), (11, rows[12][1], 0)]
    got = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block=16).collect()
    assert {(r.query_id, r.rank, r.score) for r in got} == {(q, r, s) for q, r, _, s in expected(rows, 10)}


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [0.5, 0.5], 0), (100, [-1.0, 0.0], 0)], SCHEMA)
    assert sorted(tuple(r) for r in top_products(few, F.col("vec_id") % 100 == 0).collect()) == [(0, 1, 1, 1536 * 1024), (0, 2, 100, -(1 << 20)), (100, 1, 1, -(1 << 19)), (100, 2, 0, -(1 << 20))]
    assert top_products(few.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert top_products(few.filter("vec_id = 0"), F.col("vec_id") % 100 == 0).count() == 0


def test_given_embeddings(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_embeddings(spark, tiny).collect()} == expected(rows, 100)
