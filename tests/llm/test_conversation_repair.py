import hashlib
import heapq
import random
import re

from vidpulse.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost int"
SOUND = re.compile(r"(s?(ua)+)?")
BLANK = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """The first of the cheapest repairs, by trying edits in order of cost and spelling.

    ``turns`` are (role, text, fault). Returns cost, letters and the repaired lines.
    """
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, letters, lines
        options = [("I", 5, at, role, f"{role}:") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            options.append(("D", 2, at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                options.append(("K", more, at + 1, role or "?", f"{role}:{text}"))
                options += [("R", 1 + more, at + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for letter, price, after, role, line in options:
            written = roles + role[:1]
            if any(SOUND.fullmatch(written + end) for end in ("", "a", "ua")):
                heapq.heappush(queue, (cost + price, letters + letter, after, written,
                                       lines if line is None else (*lines, line)))


def audit(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    judged = []
    for i, (_, role, text) in enumerate(turns):
        stripped = text.strip(BLANK)
        fault = ("blank" if not stripped else "duplicate" if (role, text) in [t[1:] for t in turns[:i]]
                 else None if stripped[-1] in ".!?" else "truncated")
        judged.append((role, text, fault))
    known = [t[0] for t in turns if t[0] is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    faults = [sum(t[2] == f for t in judged) for f in ("blank", "duplicate", "truncated")]
    initials = [t[1][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, letters, lines = cheapest(judged)
    return (gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_equals_trying_all_repairs(spark):
    rng = random.Random(12)
    rows = []
    for conv_id in range(400):
        for turn in range(rng.randint(1, 7)):
            # Made-up turns, some of them broken on purpose.
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            text = rng.choice([f"Fine {turn}.", f"Fine {turn}.", "Same!", "Cut off", "Ends? \n", "", None, " \t"])
            rows.append((conv_id, rng.choice([turn, turn, turn * 2, None]), role, text, "", 0))
    rows += [(None, 0, "user", "No id.", "", 0), (None, 1, "assistant", "Yes!", "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in
             repair.conversation_audit(repair.repair_edits(turns), turns).collect()}
    expected = {}
    for conv_id, turn, role, text, *_ in rows:
        expected.setdefault(conv_id, []).append(
            (turn, " " if role is None else role, " " if text is None else text))
    assert found == {conv_id: audit(turns) for conv_id, turns in expected.items()}


def test_long_conversations_and_texts(spark):
    rows = [(1, i, "user", f"Turn {i}.", "", 0) for i in range(25_000)]
    rows += [(2, 0, "user", "long " * 200_000, "", 0), (2, 1, "assistant", "Yes.", "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    edits = repair.repair_edits(turns)
    found = {r.conv_id: r for r in repair.conversation_audit(edits, turns).collect()}
    assert (found[1].cost, found[1].audit) == (12_500, "KR" * 12_500)
    assert found[1].illegal == 24_999
    assert (found[2].cost, found[2].audit) == (4, "DD")


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(5, 0, "user", "Hello.", "", 0)] * 2, SCHEMA)
    nothing = repair.repair_edits(turns.limit(0))
    assert nothing.count() == 0
    (row,) = repair.conversation_audit(nothing, turns).collect()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair.conversation_audit(nothing, turns.limit(0)).count() == 0
