import numpy as np

from relata.llm.simhash import near_codes, simhash_groups


def test_index_equals_brute_force():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.unique(base[rng.integers(0, 40, 900)] ^ (np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64)))
    label = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    for _ in codes:
        label = np.where(near, label[None, :], len(codes)).min(1)
    got = near_codes(codes, 3)
    assert len(set(zip(label, got))) == len(set(label)) == len(set(got))


def test_groups_with_odd_rows(spark):
    rows = [(1, "a b c d"), (2, "A  b c\nd"), (3, None), (4, " "), (5, "other words entirely here")]
    got = {r[0]: r[2] for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string"), 3, 3).count() == 0
