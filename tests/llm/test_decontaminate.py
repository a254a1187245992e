import random

from vidpulse.llm import decontaminate

DOCS = "doc_id long, text string, item_id string, passage int"


def least_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    random.seed(5)
    for _ in range(800):
        item = "".join(random.choices("abc", k=random.randint(1, 70)))
        text = "".join(random.choices("abcd", k=random.randint(0, 90)))
        assert decontaminate.best_match(item, text)[0] == least_distance(item, text)


def test_finds_every_item_within_the_budget(spark):
    random.seed(6)
    letters = "abcdefghij klmno"
    items = [(i, "".join(random.choices(letters, k=random.randint(40, 260)))) for i in range(25)]
    docs = []
    for doc in range(120):
        passage = list(random.choice(items)[1])
        for _ in range(random.randint(0, 20)):
            at = random.randrange(len(passage))
            passage[at:at + 1] = random.choice(["", "x", passage[at] + "y"])
        fill = ["".join(random.choices(letters, k=random.randint(0, 400))) for _ in range(2)]
        docs.append((doc, fill[0] + "".join(passage).upper() + fill[1], "", 0))
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontaminate.find_leaks(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
        .collect()}
    expected = {}
    for doc, text, *_ in docs:
        for item, passage in items:
            short = decontaminate.normalise(passage)
            distance = least_distance(short, decontaminate.normalise(text))
            if distance <= int(len(short) * decontaminate.ERROR_SHARE):
                expected[doc, item] = distance
    assert found == expected and 20 < len(expected) < 120


def test_odd_rows(spark, monkeypatch):
    item = "what is the capital of the largest country"
    docs = spark.createDataFrame([(1, None, "", 0), (2, "", "", 0), (None, f"Q: {item}?", "", 0),
                                  (3, item.replace(" ", "\n"), "", 0), (3, "clean", "", 0)], DOCS)
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "yes"), (None, item)],
                                  "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 30)  # several parts
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(None, 1), (3, 1), (None, None), (3, None)}
    kept = decontaminate.drop_leaked(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r["text"]) for r in kept.collect()) == ["", "None", "clean"]
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_match_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: who is it?", "", 0), (2, "who is italian", "", 0),
                                  (3, "谁是国王？不知道", "", 0), (4, "who was it", "", 0)], DOCS)
    items = spark.createDataFrame([(1, "Who is it?"), (2, "谁是国王？")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(1, 1), (3, 2)}
    assert decontaminate.drop_leaked(docs, items).count() == 4
