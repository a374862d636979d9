"""Measurements, policies and ablations against plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter

from candlewick.llm import quality_rules as rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    words, text = re.findall(WORD, text or ""), text or ""
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {k + step for k, w in enumerate(windows) if counts[w] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(covered), len(re.findall("[A-Z]", text)), len(re.findall("[a-z]", text)))


def odd_texts():
    draw = random.Random(3)
    texts = [None, "", " ", "\n", "\n\n a", "a", "a a a a", "a b c\na b c\n", "x y 　z \x1c| <é>\r\nB", "a b", "c a b c", "long words " * 200_000]
    return texts + ["".join(draw.choices("abC é|\n\t ", k=draw.randint(0, 60))) for _ in range(300)]


def test_measures_equal_a_plain_reading(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)] + [(None, "a", ""), (5, "b", "")], "doc_id long, text string, n_words string")
    found = Counter((r["doc_id"], tuple(r[m] for m in rules.MEASURES)) for r in rules.ledger(docs).collect())
    assert found == Counter([(k, plain_measures(t)) for k, t in enumerate(texts)] + [(None, plain_measures("a")), (5, plain_measures("b"))])
    assert rules.ledger(docs.limit(0)).count() == 0


def test_verdicts_and_ablation_follow_from_the_bits(spark):
    clean = " ".join(f"word{k}" for k in range(60))
    texts = {1: clean, 2: "too short", 3: "so it goes " * 40, 4: clean.upper(), 5: " | ".join(clean.split()), 6: "A | " * 5, 7: None}
    entries = rules.ledger(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"] for r in entries.filter(~rules.rejected("base")).collect()} == {1, 4, 5}
    assert {r["doc_id"] for r in entries.filter(~rules.rejected("1")).collect()} == {1}
    bits = {r["doc_id"]: r["failed"] for r in entries.collect()}
    for version, names in rules.POLICIES.items():
        expected = set()
        for rule in names:
            bit = 1 << [name for name, _ in rules.RULES].index(rule)
            expected.add((rule, sum(b & bit > 0 for b in bits.values()), sum(b & rules.policy_bits(version) == bit for b in bits.values())))
        assert {tuple(r) for r in rules.ablation(entries, version).collect()} == expected
