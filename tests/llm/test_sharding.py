"""Shards from the bounded ring: balance, whole groups of copies, gapless slots."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderlens.llm.sharding import assign_shards
from tests.llm.texts import SCHEMA, corpus


def shard(rows, shards):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    return assign_shards(rows, "doc_id", F.col("text"), size, shards).collect()


def test_loads_are_near_equal_and_copies_stay_together(spark):
    rows = [(i, f"text {i} " * (i % 7 + 1)) for i in range(4000)] + [(4000 + i, "copy") for i in range(50)] + [(4050, None), (4051, "")]
    found = shard(spark.createDataFrame(rows, "doc_id long, text string"), 8)
    assert sorted(r.doc_id for r in found) == list(range(len(rows)))
    loads, slots = Counter(), defaultdict(list)
    for r in found:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(loads.values()) <= 1.02 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if 4000 <= r.doc_id < 4050}) == 1


def test_one_group_with_a_third_of_the_rows_is_spread(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i}") for i in range(6000)]
    loads = Counter()
    for r in shard(spark.createDataFrame(rows, "doc_id long, text string"), 8):
        loads[r.shard] += r["size"]
    assert len(loads) == 8 and max(loads.values()) <= 1.05 * min(loads.values())


def test_few_keys_move_when_a_shard_is_added(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(4000)], "doc_id long, text string")
    before, after = ({r.doc_id: r.shard for r in shard(rows, n)} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)  # a plain modulo moves eight ninths


def test_odd_and_empty_tables(spark):
    rows = corpus()
    found = shard(spark.createDataFrame(rows + rows[:3], SCHEMA), 4)
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows + rows[:3])
    assert shard(spark.createDataFrame([], SCHEMA), 4) == []
