"""Items that are liked together: equal to plain counting, also when users with many likes are split into blocks."""

import random
from itertools import combinations

from slotflow.operators import likes


def counted(pairs, min_count, top):
    users, total = {}, {}
    for uid, item in pairs:
        if uid is not None and item is not None:
            users.setdefault(item, set()).add(uid)
            total[item] = total.get(item, 0) + 1
    popular = {i for i, n in total.items() if n >= min_count}
    found = {}
    for a, b in combinations(sorted(popular), 2):
        common = len(users[a] & users[b])
        if common:
            found.setdefault(a, []).append((-common / len(users[a] | users[b]), b, common))
            found.setdefault(b, []).append((-common / len(users[a] | users[b]), a, common))
    return {(a, k, b, common, -s) for a, rows in found.items() for k, (s, b, common) in enumerate(sorted(rows)[:top], 1)}


def test_equals_plain_counting_for_any_block_size(spark):
    rng = random.Random(11)
    pairs = [(f"u{rng.randint(0, 40)}", f"i{rng.randint(0, 30)}") for _ in range(600)]
    pairs += [("everything", f"i{k}") for k in range(31)] * 2 + [(None, "i1"), ("u1", None), (None, None), ("lone", " i1")]
    table = spark.createDataFrame(pairs, "uid string, item string")
    for block in (1000, 4, 1):
        got = likes.similar_items(table, 10, 5, block).collect()
        assert {tuple(r) for r in got} == counted(pairs, 10, 5) and len(got) > 50


def test_a_user_with_very_many_likes_is_split(spark):
    n, block = 3000, 250
    likes_ = spark.range(n).selectExpr("'everything' as uid", "concat('i', id) as item")
    found = likes.similar_items(likes_, 1, 1, block)
    assert found.count() == n
    rows = found.where("item in ('i0', 'i2999')").orderBy("item").collect()
    assert [(r.other_item, r.common, r.similarity) for r in rows] == [("i1", 1, 1.0), ("i0", 1, 1.0)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "uid string, item string")
    assert likes.similar_items(empty).count() == 0
    assert likes.item_recommendations(empty, likes.similar_items(empty)).count() == 0
