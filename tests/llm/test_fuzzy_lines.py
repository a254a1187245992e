import random
import re
from functools import cache

from vidpulse.llm import fuzzy_lines

SCHEMA = "doc_id long, text string, line string, key int"


@cache
def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_result(lines):
    """Which (doc_id, line_no) stay, by comparing all pairs of lines."""
    texts = {key: re.sub(r"[\W_]+", " ", line.lower()).strip() for key, line in lines.items()}
    keys = sorted(k for k in texts if len(texts[k].split()) >= 5)
    name = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if name[b] < name[a]:
                    x, y = texts[a], texts[b]
                    if edit_distance(x, y) <= int(0.2 * max(len(x), len(y)) + 1e-9):
                        name[a] = name[b]
                        changed = True
    return {k for k in keys if name[k] != k}


def test_equals_all_pairs(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(300)]
    bases = [random.choices(words, k=random.randint(3, 60)) for _ in range(12)]
    lines = {}
    for doc in range(40):
        for number in range(4):
            line = list(random.choice(bases))
            for _ in range(random.choice([0, 0, 1, 1, 2])):
                line[random.randrange(len(line))] = random.choice(words)
            lines[doc, number] = " ".join(line).capitalize() + random.choice([".", "!", ""])
    docs = spark.createDataFrame(
        [(d, "\n".join(lines[d, n] for n in range(4)), "", 0) for d in range(40)], SCHEMA)
    found = fuzzy_lines.drop_repeated_lines(docs).collect()
    gone = {(r["doc_id"], n) for r in found for n in r["removed_lines"]}
    expected = plain_result(lines)
    assert gone == expected and len({lines[k] for k in gone}) > 20
    for row in found:
        kept = [lines[row["doc_id"], n] for n in range(4) if n not in row["removed_lines"]]
        assert row["text"] == "\n".join(kept)


def test_finds_lines_with_changed_words(spark):
    random.seed(4)
    pairs = []
    for size in (6, 10, 20, 40) * 50:
        line = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 9))) for _ in range(size)]
        changed = list(line)
        for at in random.sample(range(size), max(1, size // 8)):
            changed[at] = "".join(random.choices("qrstuvwxyz", k=len(line[at])))
        pairs.append((" ".join(line), " ".join(changed)))
    alike = {i for i, (a, b) in enumerate(pairs) if edit_distance(a, b) <= int(0.2 * len(a) + 1e-9)}
    docs = spark.createDataFrame(
        [(2 * i + n, line, "", 0) for i, pair in enumerate(pairs) for n, line in enumerate(pair)], SCHEMA)
    found = fuzzy_lines.drop_repeated_lines(docs).where("size(removed_lines) > 0").collect()
    gone = {r["doc_id"] // 2 for r in found}
    assert gone <= alike and len(gone) >= 0.98 * len(alike) > 150


def test_odd_documents(spark):
    line = "the same line in every document"
    rows = [(1, None), (2, ""), (3, line), (None, line), (4, f"\n{line}.\n\nno"), (4, f"\n{line}.\n\nno"),
            (5, "no\nno\nno"), (6, " ".join(["word"] * 70_000))]
    docs = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
    found = sorted((str(r["doc_id"]), r["text"]) for r in
                   fuzzy_lines.drop_repeated_lines(docs).where("doc_id is null or doc_id < 6").collect()
                   if r["text"] is not None)
    assert found == [("2", ""), ("3", line), ("4", "\n\nno"), ("4", "\n\nno"), ("5", "no\nno\nno"),
                     ("None", "")]
    assert fuzzy_lines.drop_repeated_lines(docs).count() == len(rows)
    assert fuzzy_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_chance_pairs_are_never_written(spark, monkeypatch):
    # Made-up lines of the same length that share three words and are unlike in all others.
    random.seed(5)
    lines = ["abcd efgh ijkl " + " ".join("".join(random.choices("mnopqrstuvwxyz", k=4)) for _ in range(7))
             for _ in range(400)]
    written = []
    compare = fuzzy_lines._similar_texts

    def counted(docs, nodes, pairs, min_similarity):
        written.append(pairs.count())
        return compare(docs, nodes, pairs, min_similarity)

    monkeypatch.setattr(fuzzy_lines, "_similar_texts", counted)
    docs = spark.createDataFrame([(i, line, "", 0) for i, line in enumerate(lines)], SCHEMA)
    assert fuzzy_lines.repeated_lines(docs).count() == 0
    assert sum(written) < 100


def test_common_short_words_make_no_pairs(spark, monkeypatch):
    # Made-up lines that have half of their words in common, but few of their letters.
    random.seed(6)
    lines = ["to the of and " + " ".join("".join(random.choices("mnopqrstuvwxyz", k=12)) for _ in range(4))
             for _ in range(200)]
    written = []
    compare = fuzzy_lines._similar_texts

    def counted(docs, nodes, pairs, min_similarity):
        written.append(pairs.count())
        return compare(docs, nodes, pairs, min_similarity)

    monkeypatch.setattr(fuzzy_lines, "_similar_texts", counted)
    docs = spark.createDataFrame([(i, line, "", 0) for i, line in enumerate(lines)], SCHEMA)
    assert fuzzy_lines.repeated_lines(docs).count() == 0
    assert sum(written) < 1000  # of 19,900


def test_the_search_keeps_one_row_for_each_distinct_line(spark, monkeypatch):
    kept = []
    write = fuzzy_lines.materialize
    monkeypatch.setattr(fuzzy_lines, "materialize", lambda table: kept.append(write(table)) or kept[-1])
    docs = spark.createDataFrame([(i, "the same line in every document", "", 0) for i in range(50)], SCHEMA)
    assert fuzzy_lines.repeated_lines(docs).count() == 49
    assert kept[0].count() == 1


def test_each_text_and_line_is_prepared_once(spark):
    docs = spark.createDataFrame([(1, "the same line in every document", "", 0)], SCHEMA)
    plan = fuzzy_lines._long_lines(docs, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    steps = fuzzy_lines._raw_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert steps.index("Generate") < steps.index("AS text_key")  # hashed below the split into lines
