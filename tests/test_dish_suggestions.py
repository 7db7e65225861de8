import random
from collections import Counter, defaultdict

from ledgerframe.plans.delivery import dish_suggestions

ORDERS = "order_id long, user_id string, order_dt timestamp_ntz, lines array<struct<item: long, count: int>>"


def _plain(orders, dishes, count, prior):
    """The same suggestions, one user and one dish at a time."""
    baskets = defaultdict(dict)
    for order_id, user, at, lines in orders:
        items = {item for item, _ in lines or [] if item in dishes}
        if items:
            baskets[user.lower()][at, order_id] = items
    for own in baskets.values():
        if len(own) > 1:
            del own[max(own)]
    kept = [items for own in baskets.values() for items in own.values()]
    popular = Counter(item for items in kept for item in items)
    out = set()
    for user in {o[1].lower() for o in orders}:
        own = Counter(item for items in baskets[user].values() for item in items)
        best = sorted(dishes, key=lambda d: (-(own[d] + prior * (popular[d] / max(len(kept), 1))), d))
        out |= {(user, k + 1, item, dishes[item]) for k, item in enumerate(best[:count])}
    return out


def test_suggestions_equal_a_plain_loop(spark):
    # Made-up orders, with copies, ties in time, unknown dishes and orders without lines.
    from datetime import datetime
    rng = random.Random(3)
    dishes = {k: f"dish {k % 9}" for k in range(1, 13)}
    orders = [(k, rng.choice(["aa", "AA", "b", "c", "D", "e"]), datetime(2024, 1, rng.randint(1, 9)),
               [(rng.randint(1, 14), 1) for _ in range(rng.randint(0, 4))] or None) for k in range(60)]
    orders += orders[:9] + [(100, "new", datetime(2024, 1, 1), [(99, 1)]), (101, "once", datetime(2024, 1, 1), [(12, 2)])]
    table = spark.createDataFrame(orders, ORDERS)
    menu = spark.createDataFrame(list(dishes.items()), "object_id long, name string")
    for few, prior in ((menu, 4.0), (menu.where("object_id < 4"), 0.5)):
        known = {r.object_id: r.name for r in few.collect()}
        got = dish_suggestions(table, few, prior_orders=prior).collect()
        assert {tuple(r) for r in got} == _plain(orders, known, 5, prior)
        assert len(got) == 7 * min(5, len(known))
    assert dish_suggestions(table.limit(0), menu).count() == 0
