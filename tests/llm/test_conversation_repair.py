"""Repairs of conversations against a search over all states. All turns are made up for the tests."""

import heapq
import random
import re

import pytest

from tributary.llm.conversation_repair import apply_audit, cheapest_audit, repair_conversations


def searched(turns: str) -> tuple[int, str]:
    """Brute force: the first repair that Dijkstra's search over (turn, speakers so far) finds, by cost and audit."""
    front = [(0, "", 0, "")]
    done = set()
    while front:
        cost, audit, at, roles = heapq.heappop(front)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        # What may follow depends on the last speaker and on whether any has spoken.
        state = at, roles[-1:], len(roles) == 1
        if (state, audit) in done or len(roles) > 2 * len(turns) + 2:
            continue
        done.add((state, audit))
        steps = [("I", s, 2, 0) for s in "ua"]
        if at < len(turns):
            turn, cut = turns[at].lower(), turns[at].isupper()
            steps.append(("D", "", 3, 1))
            if turn != "-":
                steps += [("K", turn, cut, 1)] + [("R", s, 2 + cut, 1) for s in "ua"]
        for letter, role, price, used in steps:
            now = roles + role
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(front, (cost + price, audit + letter, at + used, now))


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_audits_equal_search(seed):
    rng = random.Random(seed)
    for _ in range(150):
        turns = "".join(rng.choice("suauauaUASx-") for _ in range(rng.randrange(7)))
        assert cheapest_audit(turns) == searched(turns), turns


def test_long_conversations():
    rng = random.Random(9)
    turns = "".join(rng.choice("-uaUA") if rng.random() < 0.2 else "ua"[k % 2] for k in range(3000))
    cost, audit = cheapest_audit(turns)
    rows = [({"u": "user", "a": "assistant"}.get(t.lower(), "none"), "x") for t in turns]
    roles = "".join(role[0] for role, _ in apply_audit(audit, rows))
    assert re.fullmatch("(ua)+", roles)
    kept = [t for t, edit in zip(turns, audit.replace("I", "")) if edit != "D"]
    assert "-" not in kept
    assert cost == 3 * audit.count("D") + 2 * (audit.count("I") + audit.count("R")) + sum(t.isupper() for t in kept)


def test_repairs_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hello?", 1), (1, 2, "assistant", "Hello", 1),
        (2, 5, "assistant", "Alone.", 1), (2, 1, "user", "First.", 1), (2, 1, "user", "First.", 1), (2, None, None, None, 1),
        (3, 1, "", " \t", 1), (None, 1, "user", "No id.", 1), (None, 4, "assistant", "None!", 1),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert tuple(found[1])[1:8] == (0, 0, 0, 1, 0, 1, "KKK")
    assert tuple(found[2])[1:8] == (3, 1, 1, 0, 2, 6, "DKDK")
    assert [tuple(t) for t in found[2].repaired] == [("user", "First."), ("assistant", "Alone.")]
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert tuple(found[None])[1:8] == (2, 0, 0, 0, 0, 0, "KK")
    assert repair_conversations(turns.limit(0)).count() == 0
