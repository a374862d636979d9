"""Operators on small rows with nulls, empty and long texts, repeats and clashing columns,
against brute force, round trips and held-out answers. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import (code_search, fingerprints, language, near_copies, packing, repeated_lines, source_mix,
                            token_files, url_rules)
from candlewick.llm.components import connected
from candlewick.llm.token_counts import TokenRollup
from candlewick.llm.tokens import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string"
BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def prose(seed, words, letters="abcdefghij"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


ODD = [
    (1, None, "en", "a"), (2, "", None, None), (3, "  \n\n 5 　x é \n", "en", "b"), (4, "<|endoftext|> a b <|endoftext|>\n<|endoftext|>c", "en", "a"),
    (5, prose(5, 9000), "en", "a"), (5, prose(5, 9000), "en", "a"), (6, "a", "en", "c"), (None, "no id", "en", "a"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def library_ids(text, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def as_ids(data):
    return np.frombuffer(bytes(data), dtype="<u4").tolist()


def test_packed_pieces_rebuild_every_document(odd, none):
    rows = packing.pack(odd.withColumn("length", F.lit(0)), tokenizer_path(WORDS), 1024).collect()
    docs, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
        docs.setdefault(r["doc_id"], []).append((r["start"], as_ids(r["ids"])))
    assert all(n == 1024 or n & (n - 1) == 0 for n in sequences.values())
    for doc_id, text, *_ in ODD:
        copies = sum(d[0] == doc_id for d in ODD)
        want = library_ids(text, WORDS)
        assert Counter(i for _, ids in docs[doc_id] for i in ids) == Counter(want * copies)
        assert all(want[start : start + len(ids)] == ids for start, ids in docs[doc_id])
    assert packing.pack(none, tokenizer_path(WORDS)).count() == 0


def test_token_files_round_trip_and_random_access(spark, odd, none, scratch):
    manifest = token_files.write_token_files(odd, scratch + "/a", tokenizer_path(BYTES))
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 5, 6]
    texts, start = {d[0]: d[1] for d in ODD}, 0
    for r in rows:
        assert r["start"] == start and as_ids(r["ids"]) == library_ids(texts[r["doc_id"]], BYTES)
        start += len(r["ids"]) // 4
    wanted = spark.createDataFrame([(4,), (5,), (99,)], "doc_id long")
    assert sorted(r["doc_id"] for r in token_files.read_requested(manifest, wanted).collect()) == [4, 5, 5]
    assert token_files.read_token_files(token_files.write_token_files(none, scratch + "/b", tokenizer_path(BYTES))).count() == 0


def test_a_damaged_frame_is_noticed(odd, scratch):
    path = token_files.write_token_files(odd.filter("doc_id = 5"), scratch + "/c", tokenizer_path(BYTES)).first()["path"]
    data = bytearray(open(path, "rb").read())
    data[40] ^= 255
    damaged = scratch + "/damaged.zst"
    open(damaged, "wb").write(data)
    with pytest.raises(Exception):
        token_files.TokenFile(damaged).ids(0)


def test_totals_follow_inserts_revisions_deletes_and_repeats(spark, scratch):
    schema = "change string, doc_id long, source string, lang string, text string"
    rollup = TokenRollup(spark, scratch + "/r", tokenizer_path(BYTES), "v1")
    batches = [
        [("insert", 1, "a", "en", "one two"), ("insert", 2, "a", None, None), ("insert", 3, "b", "en", "x"), ("insert", None, "b", "en", "x")],
        [("revise", 1, "b", "en", "one two three"), ("delete", 3, None, None, None), ("delete", 9, "a", "en", None), ("odd", 4, "a", "en", "y")],
        [],
    ]
    for k, rows in enumerate(batches):
        assert rollup.commit(k, spark.createDataFrame(rows, schema))
    assert not rollup.commit(1, spark.createDataFrame(batches[1], schema))
    found = {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in rollup.totals().collect()}
    assert found == {("a", None): (1, 0), ("b", "en"): (1, len(library_ids("one two three", BYTES)) - 1)}


def test_a_batch_older_than_the_newest_is_refused(spark, scratch):
    schema = "change string, doc_id long, source string, lang string, text string"
    rollup = TokenRollup(spark, scratch + "/r", tokenizer_path(BYTES), "v1")
    rollup.commit(7, spark.createDataFrame([("insert", 1, "a", "en", "one two three")], schema))
    with pytest.raises(ValueError):
        rollup.commit(5, spark.createDataFrame([("revise", 1, "a", "en", "one")], schema))
    rollup.commit(8, spark.createDataFrame([("delete", 1, "a", "en", None)], schema))
    assert rollup.totals().count() == 0


def test_rules_by_host_and_path(spark):
    urls = {
        "http://WWW.Example.com/en/x": ("www.example.com/en/", "allow"), "https://a.example.com/en/": ("example.com/en/", "block"),
        "http://notexample.com/en/": ("com/", "allow"), "http://x.net/es/1?q=/fr/": ("net/es/", "block"), "http://x.net": (None, "allow"),
        "http://x.net/english": (None, "allow"), "x.net/es/": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, rule string")
    rules = spark.createDataFrame(url_rules.SITE_RULES + [(None, "block"), ("org/", "odd")], "rule string, verdict string")
    rows = url_rules.judge(pages, rules).collect()
    assert len(rows) == 2 * len(urls) and all((r["rule"], r["verdict"]) == urls[r["url"]] for r in rows)
    assert url_rules.judge(pages, rules.limit(0)).filter("verdict != 'allow'").count() == 0
    partial = spark.createDataFrame([("net/en", "block")], "rule string, verdict string")
    assert [r["url"] for r in url_rules.judge(pages, partial).filter("verdict = 'block'").distinct().collect()] == ["http://x.net/english"]


def test_languages_are_told_apart_on_held_out_texts(spark, none):
    kinds = {"xx": "abcdefg", "yy": "efghijk", "zz": "абвгд"}
    rows = [(k, prose(k, 30, kinds[lang]), lang, "s") for k, lang in enumerate(list(kinds) * 60)]
    train, test = spark.createDataFrame(rows[:120] + [(None, None, "xx", "s"), (1, "text", None, "s")], DOCS), spark.createDataFrame(rows[120:], DOCS)
    model = language.learn(train)
    found = language.predict(test.withColumn("score", F.lit("clash")), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found) and all(0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",)], "text string")
    assert {(r["lang_pred"], r["score"]) for r in language.predict(odd, model).collect()} == {("und", 0.0)}
    assert language.predict(test, language.learn(none)).filter("lang_pred != 'und'").count() == 0


def test_near_copies_share_a_class_and_others_do_not(spark, odd, none):
    words = prose(1, 200).split()
    edited = list(words)
    for k in range(0, 200, 40):
        edited[k] = "changed"
    half = " ".join(words[:100]) + " " + prose(2, 100)
    rows = [(10, " ".join(words), "", ""), (11, " ".join(edited), "", ""), (12, " ".join(words), "", ""), (13, half, "", ""), (14, prose(3, 200), "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs).collect()}
    assert found == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14}
    assert sorted(r["doc_id"] for r in near_copies.without_near_copies(docs).collect()) == [10, 13, 14]
    kept = near_copies.without_near_copies(odd.withColumns({"kept_key": F.lit(1), "key": F.lit(2), "node": F.lit(3)})).collect()
    assert {(r["kept_key"], r["key"], r["node"]) for r in kept} == {(1, 2, 3)}
    assert Counter(r["doc_id"] for r in kept) == Counter([1, 3, 4, 5, 6, None])
    assert near_copies.near_copy_classes(none).count() == 0


def test_components_of_random_links(spark):
    draw = random.Random(4)
    links = [(f"{draw.randrange(60):02}", f"{draw.randrange(60):02}") for _ in range(45)] + [(f"c{k:02}", f"c{k + 1:02}") for k in range(30)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links + [(None, "x")], "a string, b string")).collect()}
    assert found == {n: r for n, r in root.items() if any(n in link and link[0] != link[1] for link in links)}


def brute_force_repeats(docs, least):
    """Lines to keep: every run of `least` words with an earlier copy goes."""
    lines = {i: [(k, x) for k, x in enumerate(t.split("\n")) if x.split()] for i, t in docs.items()}
    seen, gone = {}, {i: set() for i in docs}
    for i in sorted(docs):
        own = lines[i]
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for _, x in own[a:b]) >= least:
                    if seen.setdefault(tuple(x for _, x in own[a:b]), (i, a)) != (i, a):
                        gone[i].update(k for k, _ in own[a:b])
    return {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in docs.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_runs_go_but_for_their_first_copy(spark, none, seed):
    draw = random.Random(seed)
    choices = [prose(k, draw.randint(1, 6)) for k in range(7)] + ["", " "]
    docs = {i: "\n".join(draw.choices(choices, k=draw.randint(0, 12))) for i in range(25)}
    rows = [(i, t, "", "") for i, t in docs.items()]
    found = repeated_lines.without_repeats(spark.createDataFrame(rows, DOCS).withColumn("doc", F.lit(1)), 9).collect()
    assert {r["doc_id"]: r["text"] for r in found} == brute_force_repeats(docs, 9)
    assert repeated_lines.without_repeats(none).count() == 0


def test_copies_can_be_left_whole(spark):
    text = "\n".join(prose(k, 20) for k in range(5))
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (3, text + "\n" + prose(9, 300)), (4, None), (None, "x")], "doc_id long, text string")
    found = Counter((r["doc_id"], r["removed_lines"]) for r in repeated_lines.without_repeats(docs, copies_from=0.5).collect())
    assert found == Counter({(1, 0): 1, (2, 0): 2, (3, 5): 1, (4, 0): 1, (None, 0): 1})


def test_schedules_stay_within_a_block_of_the_weights():
    parts = source_mix.whole_parts({"a": 0.5, "b": 0.3, "c": 0.1999, "d": 0.0001}, 200)
    slots, period = source_mix.fair_schedule(parts), sum(parts.values())
    assert sorted(s for places in slots.values() for s in places) == list(range(period)) and period == 200
    for source, places in slots.items():
        for upto in range(period + 1):
            assert abs(sum(p < upto for p in places) - upto * parts[source] / period) < 1


def test_every_block_has_a_slot_of_its_own(spark, odd, none):
    rows = [(k, prose(k, 20), "", "hot" if k % 3 else f"s{k % 5}") for k in range(300)]
    found = source_mix.mix(spark.createDataFrame(rows, DOCS), {"hot": 1, "s1": 3}, block_chars=300).collect()
    assert len(found) == 300 and len({r["slot"] for r in found}) == len({(r["source"], r["block"]) for r in found})
    assert source_mix.mix(odd.withColumn("slot", F.lit("clash"))).count() == len(ODD) and source_mix.mix(none).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    draw = random.Random(6)
    codes = [(k, draw.getrandbits(64) - (1 << 63)) for k in range(300)] + [(k, 7) for k in range(300, 340)] + [(7, None), (None, 7), (300, 7)]
    frame = spark.createDataFrame(codes, "id long, code long")
    found = code_search.nearest(frame, frame.filter("id % 60 = 0"), 5).collect()
    real = {(i, c) for i, c in codes if i is not None and c is not None}
    for query in range(0, 340, 60):
        code = dict(real)[query]
        want = sorted((((c ^ code) & (1 << 64) - 1).bit_count(), i) for i, c in real)[:5]
        assert sorted((r["distance"], r["neighbour_id"]) for r in found if r["query_id"] == query) == want
    assert code_search.nearest(frame.limit(0), frame).count() == 0
    assert code_search.nearest(frame.filter("id < 3"), frame.filter("id = 1")).count() == 3


def test_nearest_codes_are_merged_from_all_blocks(spark, monkeypatch):
    # Made-up codes in one cluster, and queries far away from all of them.
    monkeypatch.setattr(code_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(code_search, "BLOCK_QUERIES", 4)
    draw = random.Random(7)
    codes = {k: draw.getrandbits(20) for k in range(400)}
    queries = {k: (1 << 62) - 1 - draw.getrandbits(12) for k in range(10)}
    frames = [spark.createDataFrame(list(x.items()), "id long, code long") for x in (codes, queries)]
    found = {(r["query_id"], r["rank"]): (r["distance"], r["neighbour_id"]) for r in code_search.nearest(*frames, 3).collect()}
    want = {q: sorted(((c ^ code).bit_count(), i) for i, c in codes.items())[:3] for q, code in queries.items()}
    assert found == {(q, n + 1): best for q, nearest in want.items() for n, best in enumerate(nearest)}


def test_vectors_without_numbers_have_no_code(spark):
    rows = [(1, [1.0, -1.0]), (2, [2.0, -2.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [1.0])]
    found = {r["id"]: r["code"] for r in code_search.binary_codes(spark.createDataFrame(rows, "v long, e array<float>"), "v", "e").collect()}
    assert set(found) == {1, 2, 6} and found[1] == found[2]


def test_fingerprints_follow_shared_text(spark):
    a, b = prose(1, 600), prose(2, 600)
    half = a[: len(a) // 2] + b[: len(a) // 2]
    rows = spark.createDataFrame([(a, a), (a, half), (a, b), (None, ""), ("x", "y")], "a string, b string")
    marked = rows.select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    same, shared, other, empty, short = [r[0] for r in marked.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == empty == 1 and 0.3 < shared < 0.7 and other < 0.1 and short == 0
    longest = prose(3, 400_000)
    edited = longest[:1_500_000] + "!" + longest[1_500_000:]
    assert fingerprints.fingerprint_likeness(*map(fingerprints.fingerprint_text, (longest, edited))) > 0.9


def test_near_copies_are_found_among_texts_that_share_a_passage(spark):
    # Made-up words: every text opens with the same passage, and each second one copies the text before it.
    passage = " ".join(f"common{k}" for k in range(60))
    rows = []
    for pair in range(40):
        words = [f"own{pair}x{k}" for k in range(60)]
        rows.append((2 * pair, f"{passage} {' '.join(words)}"))
        rows.append((2 * pair + 1, f"{passage} {' '.join([*words[:30], 'edited', *words[31:]])}"))
    classes = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in classes.collect()} == {k: k - k % 2 for k in range(80)}


def test_the_search_goes_on_after_a_turn_without_links(spark):
    # Made-up words: 200 texts share a passage, and the only near copies consist of it.
    passage = " ".join(f"shared1x{k}" for k in range(100))
    rows = [(k, f"{passage} {' '.join(f'own{k}x{i}' for i in range(60))}") for k in range(200)]
    rows += [(200, passage), (201, f"{passage} edited")]
    classes = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in classes.collect()} == {k: min(k, 200) for k in range(202)}


def test_near_copies_are_found_in_large_buckets(spark):
    # Made-up words: each pair of near copies consists mostly of a passage that 1,500 longer texts also hold.
    passage = " ".join(f"shared{k}" for k in range(100))
    rows = [(k, f"{passage} {' '.join(f'own{k}x{i}' for i in range(60))}") for k in range(1500)]
    for pair in range(20):
        own = " ".join(f"pair{pair}x{i}" for i in range(30))
        rows += [(2000 + 2 * pair, f"{passage} {own}"), (2001 + 2 * pair, f"{passage} edited {own}")]
    classes = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r["class_id"] for r in classes.collect()}
    assert found == {k: k - k % 2 if k >= 2000 else k for k in found} and len(found) == 1540


def test_no_near_copy_is_lost_in_a_large_bucket(spark):
    # Made-up words: the copies of each passage differ in single words all over it, so they share few sketches, each with many longer texts.
    rows = []
    for k in range(16):
        passage = [f"shared{k}x{i}" for i in range(100)]
        edited = [f"edit{k}x{i}" if i % 18 == k else word for i, word in enumerate(passage)]
        texts = [passage, edited, *([*passage, *(f"own{k}x{n}x{i}" for i in range(60))] for n in range(60))]
        rows += [(100 * k + n, " ".join(words)) for n, words in enumerate(texts)]
    classes = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r["class_id"] for r in classes.collect()}
    assert found == {k: k - 1 if k % 100 == 1 else k for k in found} and len(found) == len(rows)


def test_texts_with_no_more_than_a_passage_in_common_are_not_all_compared(spark, monkeypatch):
    # Made-up words: the passage is just too short to make near copies of the texts that share it.
    passage = " ".join(f"shared{k}" for k in range(90))
    rows = [(k, f"{passage} {' '.join(f'own{k}x{i}' for i in range(25))}") for k in range(300)]
    compared, confirmed = [], near_copies.confirmed
    monkeypatch.setattr(near_copies, "confirmed", lambda pairs, *more: compared.append(pairs.count()) or confirmed(pairs, *more))
    classes = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(r["doc_id"] == r["class_id"] for r in classes.collect()) and sum(compared) < 20 * len(rows)


def test_texts_that_share_many_rare_words_meet_once(spark, monkeypatch):
    # Made-up words: the texts share a passage of 68 words and several of 32 others, which is just too little for near copies.
    draw, passage = random.Random(4), " ".join(f"shared{k}" for k in range(68))
    rows = [(k, f"{passage} {' '.join(f'rare{i}' for i in draw.sample(range(150), 32))}") for k in range(80)]
    met, candidates = [], near_copies.candidates

    def counted(buckets, turn, *more):
        pairs = candidates(buckets, turn, *more)
        if turn:
            met.append((pairs.count(), pairs.distinct().count()))
        return pairs

    monkeypatch.setattr(near_copies, "candidates", counted)
    near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).count()
    total, distinct = map(sum, zip(*met))
    assert 0 < total < 1.5 * distinct


def test_only_texts_of_open_buckets_are_passed_on(spark, monkeypatch):
    # Made-up words: 30 texts share a passage, 300 others have nothing in common.
    passage = " ".join(f"shared{k}" for k in range(100))
    rows = [(k, f"{passage if k < 30 else ''} {' '.join(f'own{k}x{i}' for i in range(20))}") for k in range(330)]
    passed, confirmed = [], near_copies.confirmed
    monkeypatch.setattr(near_copies, "confirmed", lambda pairs, texts, *more: passed.append(texts.count()) or confirmed(pairs, texts, *more))
    near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).count()
    assert passed and max(passed) <= 30


def test_copies_of_one_class_are_not_searched_by_rare_words(spark, monkeypatch):
    # Made-up words: 40 copies of one text, each with a word of its own.
    words = [f"shared{k}" for k in range(100)]
    rows = [(k, " ".join([*words[:50], f"own{k}", *words[50:]])) for k in range(40)]
    searched, by_rare_word = [], near_copies.by_rare_word
    monkeypatch.setattr(near_copies, "by_rare_word", lambda *given: searched.append(given) or by_rare_word(*given))
    classes = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["class_id"] for r in classes.collect()} == {0} and not searched


def test_a_repeated_word_leaves_the_labels_of_others_alone():
    words = np.arange(1, 30, dtype=np.uint64)
    assert set(near_copies.labelled_shingles(words, 1)) < set(near_copies.labelled_shingles(np.append(words, words[:1]), 1))


def test_joins_that_grow_with_the_corpus_are_not_broadcast(spark, odd):
    for found in (repeated_lines.without_repeats(odd), near_copies.near_copy_classes(odd), near_copies.without_near_copies(odd)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    draw, words = random.Random(8), prose(9, 300).split()
    texts = []
    for k in range(60):
        own = words[3 * k : 3 * k + 60] if k % 3 else texts[draw.randrange(len(texts))].split() if texts else words[:40]
        texts.append(" ".join([w for w in own if draw.random() > 0.03] + (["extra"] if k % 2 else [])))
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}

    def shingles(text):
        parts = text.split()
        return {tuple(parts[k : k + 5]) for k in range(len(parts) - 4)}

    for a in range(60):
        for b in range(a):
            x, y = shingles(texts[a]), shingles(texts[b])
            assert classes[a] == classes[b] or len(x & y) < 0.8 * len(x | y)
