"""Career phases against an exhaustive search over all divisions."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from courtside.plans import staging
from courtside.plans.phases import best_division, form_breaks
from courtside.sources import tables


def cost(values: np.ndarray, starts: list[int], phase_cost: float) -> float:
    return sum(((x - x.mean()) ** 2).sum() + phase_cost for x in np.split(values, starts[1:])) - phase_cost


def test_division_costs_no_more_than_any_other():
    rng = np.random.default_rng(6)
    for _ in range(150):
        levels = np.repeat(rng.integers(0, 30, 4), rng.integers(1, 4, 4))
        values = levels + rng.integers(0, 9, len(levels)) * 1.0
        phase_cost = float(rng.choice([0, 5, 60, 500]))
        cuts = (c for n in range(len(values)) for c in combinations(range(1, len(values)), n))
        least = min(cost(values, [0, *c], phase_cost) for c in cuts)
        found = best_division(values, phase_cost)
        assert found[0] == 0 and np.isclose(cost(values, found, phase_cost), least)


def test_every_career_is_divided(spark, odd_root):
    stg = staging.stage_players(tables.player_box(spark, odd_root)).persist()
    found = {x.player_id: x for x in form_breaks(stg).collect()}
    rows = stg.where("not did_not_play and points is not null and player_id != 0").collect()
    careers: dict = {}
    for x in sorted(rows, key=lambda x: (x.game_date is not None, str(x.game_date), x.game_id)):
        careers.setdefault(x.player_id, []).append((x.game_id, x.points))
    assert found.keys() == careers.keys()
    for player, career in careers.items():
        ids, points = [x[0] for x in career], np.array([x[1] for x in career])
        starts = [ids.index(x) for x in found[player].phase_starts]
        assert found[player].games == len(ids) and starts == sorted(starts)
        assert np.isclose(found[player].cost, cost(points, starts, 500.0))
        assert np.allclose(found[player].phase_means, [x.mean() for x in np.split(points, starts[1:])])
