"""Influence scores against the exact solution of their equations, on small graphs that the tests build."""

import random

import numpy as np
import pytest

from tessera.plans import social

LISTS = "user_id bigint, friends array<bigint>"


def exact_scores(lines, damping=0.85):
    lists = {}
    for user, friends in lines:
        lists.setdefault(user, set()).update(f for f in friends or [] if f is not None)
    users = sorted(set(lists) | {f for friends in lists.values() for f in friends})
    flow = np.zeros((len(users), len(users)))
    for column, user in enumerate(users):
        friends = lists.get(user, set()) - {user}
        for friend in friends or users:
            flow[users.index(friend), column] = 1 / len(friends or users)
    solved = np.linalg.solve(np.eye(len(users)) - damping * flow, np.full(len(users), (1 - damping) / len(users)))
    return dict(zip(users, solved))


draw = random.Random(3)
GRAPHS = {
    "mixed": [(u, [draw.randrange(60) for _ in range(draw.randrange(6))]) for u in range(50)]
    + [(1, [2, 2, None, 1]), (1, [2, 2, None, 1]), (70, None), (71, [71]), (72, [])],
    "swinging": [(0, list(range(1, 9)))] + [(u, [0]) for u in range(1, 9)] + [(20, [21]), (21, [20])],
    "chain": [(u, [u + 1]) for u in range(12)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_scores_solve_their_equations(spark, name):
    found = {r.user_id: r.score for r in social.user_influence(spark.createDataFrame(GRAPHS[name], LISTS)).collect()}
    assert found == {u: pytest.approx(s, rel=1e-3) for u, s in exact_scores(GRAPHS[name]).items()}


def test_no_lines_give_no_scores(spark):
    assert social.user_influence(spark.createDataFrame([], LISTS)).count() == 0
