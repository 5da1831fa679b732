"""User sessions and breaks in a change log on small made-up rows."""

from __future__ import annotations

import random

from helpers import ts
from runnel.plans.activity import KINDS, sessions

EVENT = "db string, table string, id long, file string, pos long, row int, op string, before struct<a:int,b:string>, after struct<a:int,b:string>"


def test_sessions_equal_a_walk_over_each_user(spark):
    dice = random.Random(5)
    rows = [(dice.choice([1, 1, 1, 2, 3]), dice.randrange(0, 200_000, 100), dice.choice(KINDS), dice.choice([None, 5])) for _ in range(1500)]
    rows += [(7, 0, "orders", None), (7, 1800, "pages", None), (7, 3600.000001, "pages", 2), (8, 5, "pages", None), (8, 5, "pages", None)]
    found = sessions(spark.createDataFrame([(u, ts(t), k, m) for u, t, k, m in rows], "user_id long, time timestamp, kind string, money int"))
    want, last = [], {}
    for user, time, kind, money in sorted(rows, key=lambda r: r[:2]):
        if user not in last or time - last[user][2] > 1800:
            last[user] = [user, time, time, dict.fromkeys(KINDS, 0), 0]
            want.append(last[user])
        last[user][2] = time
        last[user][3][kind] += 1
        last[user][4] += money or 0
    assert sorted(map(tuple, found.collect())) == sorted((u, ts(a), ts(b), *n.values(), m) for u, a, b, n, m in want)
    assert len([w for w in want if w[0] == 7]) == 2
