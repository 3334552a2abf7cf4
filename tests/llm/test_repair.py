"""Cheapest repairs against a search over all of them."""

import heapq
import random

from tickcast.llm.repair import cheapest_edits, repaired_conversations


def _search(speakers, states):
    """Least cost and first letters, by trying edits in order of (cost, letters)."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, read, said = heapq.heappop(heap)
        turns = said.removeprefix("s")
        if read == len(speakers) and (not said or turns and turns[-1] == "a"):
            return cost, letters
        here = (read, said[-1:])
        if here in done:
            continue
        done.add(here)
        after = "a" if said[-1:] == "u" else "u"
        heapq.heappush(heap, (cost + 3, letters + "I", read, said + after))
        if read < len(speakers):
            heapq.heappush(heap, (cost + 4, letters + "D", read + 1, said))
            if states[read] in ".t":
                extra = 3 if states[read] == "t" else 0
                if speakers[read] == after or speakers[read] == "s" and not said:
                    heapq.heappush(heap, (cost + extra, letters + "K", read + 1, said + speakers[read]))
                heapq.heappush(heap, (cost + 3 + extra, letters + "R", read + 1, said + after))


def test_edits_are_the_cheapest_and_first(spark):
    rng = random.Random(7)
    for _ in range(3000):
        n = rng.randrange(10)
        speakers = "".join(rng.choice("suuuaaa-") for _ in range(n))
        states = "".join(rng.choice("......ttbd") for _ in range(n))
        cost, edits = cheapest_edits(speakers, states)
        assert (cost, "".join(e[0] for e in edits)) == _search(speakers, states), (speakers, states)


def test_long_conversations_take_time_in_proportion(spark):
    cost, edits = cheapest_edits("ua" * 20_000 + "u", "." * 40_001)
    assert cost == 3 and len(edits) == 40_002 and edits[-1][0] == "I"


def test_faults_and_repaired_turns(spark):
    # Made-up turns for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 7, "user", " \n"),
        (2, None, "user", "One."), (2, 0, "user", "Two! "), (2, 1, "assistant", "Three"),
        (3, None, None, None), (None, 5, "other", "Hm."),
    ]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, plan int")
    got = {r.conv_id: r for r in repaired_conversations(rows).collect()}
    assert [tuple(t) for t in got[1].repaired] == [(r, t) for _, _, r, t in turns[:3]]
    assert tuple(got[1])[1:8] == (4, 1, 1, 0, 1, 8, "KKKDD")
    assert tuple(got[2])[1:8] == (0, 0, 0, 1, 1, 6, "KIKK")
    assert [tuple(t) for t in got[2].repaired] == [("user", "One."), ("assistant", ""), ("user", "Two! "), ("assistant", "Three")]
    assert got[3].audit == "D" and got[3].repaired == [] and got[3].gaps == 0
    assert got[None].audit == "D" and got[None].cost == 4
    assert repaired_conversations(rows.limit(0)).count() == 0
