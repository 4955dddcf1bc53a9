from collections import Counter

from shoplens.llm.sharding import shuffle_to_shards


def test_shards_are_even_gapless_and_shuffled(spark):
    df = spark.range(5_000).selectExpr("id", "concat('t', id % 7) AS text")
    rows = shuffle_to_shards(df, n_shards=16, bucket_rows=300).collect()
    assert sorted(r["id"] for r in rows) == list(range(5_000))
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    # Neighbours in the input aren't neighbours any more.
    order = [r["id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert sum(abs(a - b) < 50 for a, b in zip(order, order[1:])) < 250


def test_the_same_again(spark):
    df = spark.range(2_000).repartition(5)
    first, second = ({tuple(r) for r in shuffle_to_shards(df.repartition(n), bucket_rows=200).collect()} for n in (3, 8))
    assert first == second


def test_odd_rows(odd_docs, no_docs):
    found = shuffle_to_shards(odd_docs, n_shards=4)
    assert found.count() == odd_docs.count() == found.select("shard", "slot").distinct().count()
    assert found.schema["slot"].dataType.typeName() == "long" and found.filter("place <> 'mine5'").isEmpty()
    assert shuffle_to_shards(no_docs).isEmpty()
    assert shuffle_to_shards(odd_docs.limit(1), n_shards=16).collect()[0]["slot"] == 0
