"""Repair of chat conversations whose turns are missing, repeated, cut off or out of order.

A conversation is sound if it is empty or has an optional system turn, then user
and assistant turns in pairs.  Turns can be kept, given another speaker, deleted,
or inserted, each at a price.  The cheapest way to a sound conversation is a
shortest path through a lattice: a node says how many turns are read and who spoke
last in what was written, and each edit leads from node to node.

Paths are found by auction.  Every node has a price, at first 0.  A path starts at
a node and is extended by the move of least cost plus price at its end.  Where the
last node's price is below that sum, it is raised to it and the path loses that
node.  Once a path ends in a node of known distance, its nodes' prices are their
distances.  Starting from the last nodes keeps every path short, so the work grows
with the length of the conversation.  In the end a move is on a cheapest path just
where its cost is the difference of the two prices; such moves are followed from
the start, the first letter of the alphabet first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import ship_library

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off costs unless it is deleted.
CUT_OFF_COST = 3
SPACES = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"

# Who spoke last in the repaired conversation: nobody yet, the system, the user or the assistant.
_NOBODY, _SYSTEM, _USER, _ASSISTANT = range(4)
_SPEAKERS = {_SYSTEM: "s", _USER: "u", _ASSISTANT: "a"}
_FOLLOWED_BY = {_NOBODY: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
# States of a turn: it is sound, it breaks off, it is blank, it repeats another; the last two must go.
_SOUND, _CUT_OFF, _BLANK, _REPEATED = ".tbd"


def _moves(last: int, speaker: str, state: str) -> list[tuple[str, int, int, int]]:
    """The edits at one node, by letter: (letter, cost, turns read, who then spoke last)."""
    after = _FOLLOWED_BY[last]
    found = [(DELETE, COSTS[DELETE], 1, last), (INSERT, COSTS[INSERT], 0, after)]
    if state not in (_BLANK, _REPEATED):
        extra = CUT_OFF_COST if state == _CUT_OFF else 0
        kept = _SYSTEM if last == _NOBODY and speaker == "s" else after
        if _SPEAKERS[kept] == speaker:
            found.append((KEEP, COSTS[KEEP] + extra, 1, kept))
        found.append((RENAME, COSTS[RENAME] + extra, 1, after))
    return found


_MOVES = {(s, t): [_moves(last, s, t) for last in range(4)] for s in "sua-" for t in (_SOUND, _CUT_OFF, _BLANK, _REPEATED)}
_MOVES_AT_END = [[(INSERT, COSTS[INSERT], 0, _FOLLOWED_BY[last])] for last in range(4)]


def cheapest_edits(speakers: str, states: str) -> tuple[int, list[tuple[str, int, int]]]:
    """The least cost, and the edits of that cost whose letters come first in the alphabet.

    ``speakers`` has ``s``, ``u``, ``a`` or ``-`` (none of them) for each turn,
    ``states`` its state.  An edit is (letter, number of turns read before, who spoke last after it).
    """
    n = len(speakers)
    layers = [*(_MOVES[pair] for pair in zip(speakers, states)), _MOVES_AT_END]
    price = [0] * (4 * n + 4)
    known = bytearray(4 * n + 4)
    known[4 * n + _NOBODY] = known[4 * n + _ASSISTANT] = 1
    for origin in range(4 * n + 3, -1, -1):
        path = [origin]
        while not known[path[-1]]:
            node = path[-1]
            row = node & ~3
            least, ahead = min((cost + price[row + 4 * read + last], row + 4 * read + last) for _, cost, read, last in layers[node >> 2][node & 3])
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(ahead)
        for node in path:
            known[node] = 1
    node, edits = _NOBODY, []
    while node < 4 * n or node & 3 not in (_NOBODY, _ASSISTANT):
        row = node & ~3
        letter, read, last = next((m[0], m[2], m[3]) for m in layers[node >> 2][node & 3] if m[1] + price[row + 4 * m[2] + m[3]] == price[node])
        edits.append((letter, node >> 2, last))
        node = row + 4 * read + last
    return price[_NOBODY], edits


def _plan(speakers: str, states: str, texts: list[int]) -> dict[str, object]:
    """Faults and cheapest edits of one conversation; equal numbers in ``texts`` mark repeated turns."""
    seen: set[int] = set()
    found = []
    for state, text in zip(states, texts):
        found.append(_REPEATED if state != _BLANK and text in seen else state)
        seen.add(text)
    marked = "".join(found)
    cost, edits = cheapest_edits(speakers, marked)
    written = [e for e in edits if e[0] != DELETE]
    return {
        "blank": marked.count(_BLANK), "duplicate": marked.count(_REPEATED), "truncated": marked.count(_CUT_OFF),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])),
        "cost": cost, "audit": "".join(e[0] for e in edits),
        "turn": [None if letter == INSERT else turn for letter, turn, _ in written],
        "role": [None if letter == KEEP else _NAMES[last] for letter, _, last in written],
    }


def repaired_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, the edits that mend it at least cost, and the result.

    ``turns`` has the columns ``key``, ``turn``, ``role`` and ``text``; others are
    ignored.  Turns are read by number, NULL first, then by role and text.  Only the first
    fault of a turn counts: ``blank`` (no text but white space), ``duplicate`` (role and text
    as in an earlier turn) or ``truncated`` (doesn't end in a full stop, question or exclamation mark).
    ``gaps`` counts missing turn numbers, ``illegal`` the neighbouring turns that can't follow each other.
    ``audit`` has a letter for each edit: K keep, R rename the speaker, D delete, I insert an
    empty turn.  ``repaired`` is the mended conversation as an array of (role, text).  A NULL role or
    text counts as empty; a turn whose role begins with none of s, u and a can't be kept as it is.

    A conversation is one row of the result, so it must fit in memory as a whole.
    """
    ship_library(turns.sparkSession)

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, turn array<int>, role array<string>")
    def plan(speakers: pd.Series, states: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_plan(*x) for x in zip(speakers, states, texts)], columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turn", "role"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    state = F.when(end == "", _BLANK).when(F.instr(F.lit(SENTENCE_ENDS), end) > 0, _SOUND).otherwise(_CUT_OFF)
    speaker = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("-")
    row = F.struct("turn", role.alias("role"), text.alias("text"), speaker.alias("speaker"), state.alias("state"), F.xxhash64(role, text).alias("mark"))
    rows = turns.select(key, row.alias("row")).groupBy(key).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    planned = rows.withColumn("plan", plan(F.array_join("rows.speaker", ""), F.array_join("rows.state", ""), F.col("rows.mark")))
    numbers = F.array_compact("rows.turn")
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    repaired = F.transform(F.arrays_zip("plan.turn", "plan.role"), lambda e: F.struct(
        F.coalesce(e["role"], F.get("rows.role", e["turn"])).alias("role"), F.coalesce(F.get("rows.text", e["turn"]), F.lit("")).alias("text")))
    return planned.select(
        key, F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *(f"plan.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")), repaired.alias("repaired"),
    )
