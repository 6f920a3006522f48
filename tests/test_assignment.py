"""Agents for overseer quests, on a hand-worked case and against a plain-Python version."""

import random

from runeframe.operators.joins import overseer_assign

AGENTS = "agent_id long, jobs array<struct<job_id:int,level:int>>, traits array<string>"
QUESTS = "quest_id long, slots array<struct<slot:int,job_id:int,required:boolean,bonus_traits:array<string>>>"


def by_hand(quests, agents):
    out = {}
    for quest_id, slots in quests:
        used, seen = set(), {}
        for slot, job, _, wanted in slots:
            if slot is not None and job is not None:
                seen.setdefault(slot, (job, wanted))
        for slot, (job, wanted) in sorted(seen.items()):
            able = []
            for agent, jobs, traits in agents:
                levels = [level for j, level in jobs if j == job]
                if levels and agent not in used:
                    level = max((x for x in levels if x is not None), default=None)
                    shared = len({t for t in traits if t} & {t for t in wanted or [] if t})
                    able.append((-shared, level is None, -(level or 0), agent, level))
            if able:
                shared, _, _, agent, level = min(able)
                used.add(agent)
                out[quest_id, slot] = (job, agent, -shared, level)
            else:
                out[quest_id, slot] = (job, None, None, None)
    return out


def assigned(spark, quests, agents):
    rows = overseer_assign(spark.createDataFrame(quests, QUESTS), spark.createDataFrame(agents, AGENTS)).collect()
    got = {(r.quest_id, r.slot): (r.job_id, r.agent_id, r.traits, r.level) for r in rows}
    assert len(got) == len(rows)
    return got


def test_each_slot_takes_the_best_free_agent(spark):
    agents = [(1, [(0, 5)], ["brave"]), (2, [(0, 9), (0, 2), (1, None)], []), (3, [(0, 5), (1, 1)], ["brave", "sly", None])]
    quests = [(10, [(2, 0, True, ["brave", "brave"]), (1, 0, False, ["sly", "brave"]), (3, 0, True, None), (4, 0, True, []), (1, 1, True, [])]),
              (11, [(1, 9, True, []), (None, 0, True, []), (2, None, True, [])]), (12, [])]
    assert assigned(spark, quests, agents) == {
        (10, 1): (0, 3, 2, 5), (10, 2): (0, 1, 1, 5), (10, 3): (0, 2, 0, 9), (10, 4): (0, None, None, None), (11, 1): (9, None, None, None)}


def test_random_quests_equal_the_plain_version(spark):
    draw = random.Random(4)
    traits = ["a", "b", "c", "d", None]
    agents = [(i, [(draw.randrange(3), draw.choice([None, 1, 2, 3])) for _ in range(draw.randrange(4))], draw.choices(traits, k=draw.randrange(4))) for i in range(60)]
    quests = [(i, [(draw.randrange(1, 7), draw.randrange(4), True, draw.choice([None, draw.choices(traits, k=draw.randrange(4))])) for _ in range(draw.randrange(7))])
              for i in range(80)]
    assert assigned(spark, quests, agents) == by_hand(quests, agents)
