import pytest
from pyspark.sql import functions as F

from sensorlake.llm.curriculum import cycled_schedule, mix_documents, plan_mix, source_targets


def shared(sizes, weights, total, most):
    """Targets by resharing the excess until no source is above its limit."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_equal_repeated_resharing(spark):
    sizes = {"a": 100, "b": 4000, "c": 30, "d": 900, "e": 0, None: 500}
    weights = dict(zip(sizes, (5.0, 2.0, 1.0, 5.0, 2.0, 1.0), strict=True))
    found = source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
        spark.createDataFrame([(s, w / 2, w * 1.5) for s, w in weights.items()], "source string, start_weight double, end_weight double"),
        1.5, 2,
    )
    expected = shared(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert {r.source: pytest.approx(r.target) for r in found.collect()} == expected


def test_mix_meets_targets_and_follows_the_schedule(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("source"),
    )
    schedule = spark.createDataFrame([("small", 0.0, 2.0), ("large", 3.0, 1.0)], "source string, start_weight double, end_weight double")
    rows = plan_mix(docs, schedule).select("row.*", "mix.*").collect()
    for source in ("small", "large"):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7
        assert all(r.taken <= 2 * r.size and r.taken == len(r.positions) * r.size for r in own)
        early = sum(r.size for r in own for p in r.positions if p <= 0.5) / own[0].target
        assert early == pytest.approx({"small": 0.25, "large": 0.625}[source], abs=0.01)
    mixed = mix_documents(docs, schedule).collect()
    assert [r.position for r in mixed] == sorted(p for r in rows for p in r.positions)
    assert {(r.doc_id, r.position) for r in mixed} == {(r.doc_id, p) for r in rows for p in r.positions}


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a b", None), (1, "a b", None), (None, "c", "x"), (3, None, "x"), (4, " ", "y"), (5, "d " * 5000, "z")],
        "doc_id long, text string, source string",
    ).withColumn("position", F.lit(1)).withColumn("size", F.lit(2)).withColumn("key", F.lit(3))
    schedule = cycled_schedule(docs)
    assert [(r.source, r.start_weight + r.end_weight) for r in schedule.orderBy(F.col("source").asc_nulls_last()).collect()] == [
        ("x", 10.0), ("y", 4.0), ("z", 2.0), (None, 10.0),
    ]
    rows = plan_mix(docs, schedule).collect()
    assert sorted(r.mix["size"] for r in rows) == [0, 0, 1, 2, 2, 5000]
    assert {r.mix.taken for r in rows if r.mix["size"] == 0} == {0}
    assert mix_documents(docs, schedule).columns == ["doc_id", "text", "source", "size", "key", "position"]
    empty = docs.limit(0)
    assert plan_mix(empty, cycled_schedule(empty)).count() == 0
    assert plan_mix(docs.withColumn("text", F.lit("")), schedule).where("mix.taken > 0").count() == 0
