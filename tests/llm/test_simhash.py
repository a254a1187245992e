import random
from collections import Counter

import xxhash

from vidpulse.llm import simhash

SCHEMA = "doc_id long, text string, component string, row int"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [words[i:i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints, distance):
    """Smallest member reachable, by comparing all pairs."""
    name = {f: f for f in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in fingerprints:
            for b in fingerprints:
                if (a ^ b).bit_count() <= distance and name[b] < name[a]:
                    name[a] = name[b]
                    changed = True
    return name


def test_fingerprints_follow_the_definition():
    texts = [None, "", " \n", "One", "one TWO", "a b c", "a b c a b c a b c", "É é\u00a0x y z\x0bq",
             " ".join(str(i % 50) for i in range(70_000))]
    for text in texts[:-1]:
        assert simhash.text_fingerprint(text) == plain_fingerprint(text)
    assert simhash.text_fingerprint(texts[-1]) != 0


def test_groups_equal_all_pairs(spark):
    random.seed(4)
    for distance in (2, 3):
        centres = [random.getrandbits(64) for _ in range(12)]
        found = set(centres)
        for centre in centres:
            for _ in range(25):  # up to chains and to just too far
                flips = random.sample(range(64), random.choice([1, 2, 3, 4, 5, 6]))
                found.add(centre ^ sum(1 << b for b in flips))
            low = random.randrange(60)
            found.add(centre ^ (0b111 << low))  # all three bits in one band
        signed = {simhash._signed(f): f for f in found}
        nodes = spark.createDataFrame([(s,) for s in signed], "node long")
        groups = {r["node"]: r["component"]
                  for r in simhash.similar_groups(nodes, distance).collect()}
        expected = components(sorted(found), distance)
        got = Counter(frozenset(f for s, f in signed.items() if groups.get(s, s) == c)
                      for c in {groups.get(s, s) for s in signed})
        want = Counter(frozenset(f for f in found if expected[f] == c)
                       for c in set(expected.values()))
        assert got == want


def test_documents_keep_one_of_each_group(spark):
    long_text = " ".join(f"word{i}" for i in range(900))
    rows = [(5, long_text, "x", 0), (3, long_text + " more", "x", 0), (9, "quite another text here", "x", 0),
            (7, None, "x", 0), (8, "", "x", 0), (None, "without a number", "x", 0),
            (9, "quite another text here", "x", 0), (9, "quite another text here", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (None, None)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "7", "9", "None"]
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0
