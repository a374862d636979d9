"""Stages of the corpus pipeline on small documents. All texts are made up for the tests."""

import corpus_pipeline
from candlewick.llm import packing
from candlewick.llm.corpus import saved
from tests.llm.test_operators import prose


def test_repeated_passages_go_from_all_documents_but_near_copies_go_whole(spark):
    first, second = ([prose(10 * k + i, 20) for i in range(12)] for k in (1, 2))
    edited = [*first[:5], first[5] + " edited", *first[6:]]
    own = [prose(k, 20) for k in (50, 51, 52)]
    texts = {1: first, 2: second, 3: edited, 4: [*first[:4], own[0], *second[4:8]], 5: [*own[1:], prose(53, 20)] * 3}
    rows = [(k, "\n".join(lines), len("\n".join(lines))) for k, lines in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.keep_one_copy):
        docs = saved(stage(spark, docs, ""), "stage")
    found = {r["doc_id"]: r["text"].split("\n") for r in docs.collect()}
    assert found == {1: first, 2: second, 4: [own[0]], 5: texts[5][:3]}


def test_passages_that_documents_share_go_with_the_repeated_lines(spark):
    shared, own = [prose(k, 20) for k in range(5)], [[prose(20 * k + i, 20) for i in range(6)] for k in (1, 2, 3)]
    rows = [(k, "\n".join([*lines, *shared]), 0) for k, lines in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: r["text"].split("\n") for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()}
    assert found == {0: [*own[0], *shared], 1: own[1], 2: own[2]}


def test_repeated_lines_are_found_without_python_and_near_copies_stay_findable(spark, monkeypatch):
    # The near copy holds a passage first that a later document also has; it must not be lost with the copy.
    lines, passage, own = [prose(k, 20) for k in range(16)], [prose(k, 20) for k in (30, 31, 32)], [prose(k, 20) for k in range(40, 48)]
    texts = {1: lines, 2: [*lines, *passage], 3: [*own, *passage], 4: [lines[0] + " edited", *lines[1:8], lines[8] + " edited", *lines[9:]]}
    rows = [(k, "\n".join(t), 0) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    with monkeypatch.context() as patched:
        patched.setattr(type(docs), "mapInArrow", None)
        docs = saved(corpus_pipeline.remove_repeated_lines(spark, docs, ""), "stage")
    found = {r["doc_id"]: r["text"].split("\n") for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()}
    assert found == {1: lines, 3: texts[3]}


def test_sequences_follow_the_order_of_part_files(spark, scratch, monkeypatch):
    # Each text fills a group of its own; the largest files are neither first nor last.
    monkeypatch.setattr(packing, "GROUP_SEQUENCES", 1)
    rows = [(k, prose(k, 3000 + 500 * (k * 7 % 12))) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartitionByRange(12, "doc_id").write.parquet(f"{scratch}/mixed")
    docs = spark.read.parquet(f"{scratch}/mixed")
    assert len(docs.inputFiles()) > 6
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").select("sequence_id", "doc_id").collect()
    assert [doc for _, doc in sorted(pieces)] == sorted(doc for _, doc in pieces)
