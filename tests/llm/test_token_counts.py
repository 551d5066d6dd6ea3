import numpy as np
import pytest

from regstack.llm.token_counts import document_tokens, read_token_blocks


@pytest.mark.parametrize("block_bytes", [6, 1 << 20])
def test_round_trip_of_flat_files(spark, tmp_path, block_bytes):
    rng = np.random.default_rng(2)
    lengths = {f: rng.integers(0, 9, 40).tolist() for f in ("a.bin", "b.bin")}
    for name, sizes in lengths.items():
        tokens = np.concatenate([np.r_[rng.integers(1, 60000, n), 0] for n in sizes] + [np.full(5 * (name == "b.bin"), 7)])
        tokens.astype("<u2").tofile(tmp_path / name)
    found = document_tokens(read_token_blocks(spark, f"file://{tmp_path}", block_bytes), 0).orderBy("file", "document").collect()
    got = {}
    for r in found:
        got.setdefault(r.file.rpartition("/")[2], []).append((r.document, r.n_tokens, r.ended))
    assert got["a.bin"] == [(i, n, True) for i, n in enumerate(lengths["a.bin"])]
    assert got["b.bin"] == [(i, n, True) for i, n in enumerate(lengths["b.bin"])] + [(40, 5, False)]


def test_files_are_not_loaded_whole(spark, tmp_path):
    np.array([1, 2, 0] * 100, "<u2").tofile(tmp_path / "a b.bin")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 100)
    try:
        found = document_tokens(read_token_blocks(spark, f"file://{tmp_path}", 64), 0).collect()
    finally:
        spark.conf.unset(limit)
    assert [r.n_tokens for r in found] == [2] * 100


def test_odd_rows(spark):
    pack = lambda *ids: np.array(ids, "<u4").tobytes()
    rows = [(None, 0, pack(5, 5)), (None, 1, None), (None, 2, pack()), (None, 3, pack(5, 9, 9)), ("x", None, pack(9))]
    blocks = spark.createDataFrame(rows, "file string, block long, tokens binary").selectExpr("*", "1 AS start", "2 AS length")
    got = sorted(((r.file or "", r.document, r.first_token, r.n_tokens) for r in document_tokens(blocks, 9, width=4).collect()))
    assert got == [("", 0, 0, 3), ("", 1, 4, 0), ("x", 0, 0, 0)]
    assert document_tokens(blocks.limit(0), 9, width=4).count() == 0


def test_broken_last_token_is_left_out(spark):
    blocks = spark.createDataFrame([("f", 0, bytearray(b"\x05\x00\x01\x00\x07")), ("f", 1, bytearray(b"\x08"))], "file string, block long, tokens binary")
    assert [(r.n_tokens, r.ended) for r in document_tokens(blocks, 1).collect()] == [(1, True)]
