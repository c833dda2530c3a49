import numpy as np
import xxhash
from pyspark.sql import functions as F

from sensorlake.llm import fingerprints
from sensorlake.llm.components import connected_components
from sensorlake.llm.fingerprints import Shards, close_groups, drop_near_copies, link_fingerprints, near_copy_groups


def brute_force(values, max_bits):
    """The least value of each one's component, by comparing all pairs."""
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def clustered_values(n, seed=3):
    draw = np.random.default_rng(seed)
    centres = draw.integers(-(2**63), 2**63, n // 4, dtype=np.int64)
    flips = np.array([np.bitwise_or.reduce(np.int64(1) << draw.integers(0, 63, 2)) for _ in range(n)])
    return np.unique(draw.choice(centres, n) ^ flips)


def test_groups_equal_brute_force(monkeypatch):
    monkeypatch.setattr(fingerprints, "LEAF", 8)
    values = clustered_values(160)
    least = brute_force([int(v) for v in values], 3)
    assert [int(x) for x in values[close_groups(values.view(np.uint64), 3)]] == [least[int(v)] for v in values]


def test_sharded_links_equal_brute_force(spark):
    values = [int(v) for v in clustered_values(200, seed=4)]
    found = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3, shard_rows=20)
    least = brute_force(values, 3)
    assert {r.node: r.least for r in found.collect()} == {v: m for v, m in least.items() if v != m}


def test_copies_do_not_grow_with_the_number_of_fingerprints():
    values = np.random.default_rng(5).integers(0, 2**64, 200_000, dtype=np.uint64)
    for n in (2_000, 20_000, 200_000):
        dealt = list(Shards(values[: min(n, 10_000)], n, 1_000, 3).deal(values[:n]))
        assert sum(len(some) for _, some in dealt) == 4 * n
        assert np.bincount(np.concatenate([shard for shard, _ in dealt])).max() < 2_000


def test_crowded_blocks_are_split_without_losing_pairs():
    # The lowest 16 bits are the same in all, so that one block sends them all to one shard.
    values = clustered_values(4_000, seed=6).view(np.uint64) >> np.uint64(16) << np.uint64(16)
    values = np.unique(values)
    shards = Shards(values, len(values), 200, 3)
    members = {}
    for shard, some in shards.deal(values):
        for s, v in zip(shard.tolist(), some.tolist(), strict=True):
            members.setdefault(s, set()).add(v)
    assert shards.trees and max(map(len, members.values())) < len(values)
    i, j = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    assert len(i) > 100
    close = {(int(values[a]), int(values[b])) for a, b in zip(i, j, strict=True)}
    assert all(any(a in m and b in m for m in members.values()) for a, b in close)


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 0), (200, 201)]
    found = {r.node: r.least for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 201: 200}


def test_fingerprint_counts_bits_of_shingles(spark):
    text = "Aa bb cc dd\tEE ff"
    words = text.replace("\t", " ").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    docs = spark.createDataFrame([(1, text), (2, "one Two"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.fingerprint % 2**64 for r in near_copy_groups(docs).collect()}
    assert found == {1: expected, 2: xxhash.xxh64_intdigest(b"one two", 42), 3: 0}


def test_odd_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(5000))
    docs = spark.createDataFrame(
        [(5, long_text), (4, long_text + " more"), (4, long_text + " more"), (9, None), (8, ""), (None, " "), (None, "alone here"), (7, "other text")],
        "doc_id long, text string",
    ).withColumn("fingerprint", F.lit("x")).withColumn("row", F.lit(1)).withColumn("document", F.lit(2))
    found = sorted(((r.doc_id, r.component_id) for r in near_copy_groups(docs).collect()), key=repr)
    assert found == sorted([(5, 4), (4, 4), (4, 4), (9, 8), (8, 8), (None, 8), (None, None), (7, 7)], key=repr)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == [4, 7, 8, None]
    assert near_copy_groups(docs.limit(0)).count() == drop_near_copies(docs.limit(0)).count() == 0
