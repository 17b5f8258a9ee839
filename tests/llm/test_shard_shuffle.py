from collections import Counter

from corpus import documents, odd_texts

from verdant.llm.shard_shuffle import shuffle_into_shards


def test_every_row_lands_once_in_equal_shards(spark):
    docs = documents(spark, odd_texts())
    got = shuffle_into_shards(docs, 7, bucket_bytes=4000)
    assert got.columns == [*docs.columns, "shard", "slot"]
    rows = got.collect()
    assert Counter(r[: len(docs.columns)] for r in rows) == Counter(tuple(r) for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_order_is_shuffled_and_follows_the_seed(spark):
    docs = documents(spark, [f"text {k}" for k in range(500)])
    first, again, other = (
        [r.doc_id for r in shuffle_into_shards(docs, 1, seed=s).orderBy("slot").collect()] for s in (1, 1, 2)
    )
    assert sorted(first) == list(range(500))
    assert first == again != other
    assert sum(abs(a - k) for k, a in enumerate(first)) / 500 > 100  # a third of the length, if random


def test_rows_that_share_an_id_are_spread(spark):
    rows = spark.range(0, 30_000).selectExpr("if(id % 3 = 0, id, 1) as doc_id", "repeat('x', 50) as text")
    got = shuffle_into_shards(rows, 3, bucket_bytes=50_000)
    assert [r["count"] for r in got.groupBy("shard").count().collect()] == [10_000] * 3


def test_fewer_rows_than_shards_and_none(spark):
    assert shuffle_into_shards(documents(spark, ["a", None]), 24).count() == 2
    assert shuffle_into_shards(documents(spark, []), 24).collect() == []
