"""Every stage of the corpus pipeline on odd rows, and the whole of it."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(seed: int, count: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioubdfgklmnprst", k=6)) for _ in range(count))


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([(1, prose(77, 20)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_languages_are_set_and_texts_without_letters_go(spark, documents, folder):
    english, german = "the cat sat on the mat and the dog ran after it ", "der Hund und die Katze sitzen auf der kleinen Matte "
    rows = documents((1, english * 5, "en"), (2, german * 5, "de"), (3, english, None), (4, None, "en"), (5, "123 ?!", "en"), (3, german, "en"))
    kept = corpus_pipeline.identify_languages(spark, rows, folder)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "en"), (2, "de"), (3, "de"), (3, "en")]


def test_without_labels_no_document_is_lost(spark, documents, folder):
    rows = documents((1, "some text"), (2, None), (3, ""))
    assert sorted(corpus_pipeline.identify_languages(spark, rows, folder).collect()) == sorted(rows.collect())


def test_documents_of_nothing_but_repeated_lines_go(spark, documents, folder):
    line = "All rights reserved by the owners of this page."
    rows = documents(*((k, line if k == 1 else f"{line}\nText {k}") for k in range(1, 7)), (8, None), (9, " "))
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.deduplicate_lines(spark, rows, folder).collect()}
    assert kept == {k: (f"Text {k}", 6) for k in range(2, 6)} | {6: (f"{line}\nText 6", len(line) + 7)}


def test_one_document_of_each_group_stays_and_rows_are_judged_by_id_and_text(spark, documents, folder):
    copied, other = prose(1), prose(2)
    rows = documents((1, copied), (2, copied + " more"), (2, other), (2, other), (3, None), (None, prose(3)), (None, prose(3)), (None, prose(4)))
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.deduplicate_documents(spark, rows, folder).collect()]
    assert len(kept) == 5 and ((1, copied) in kept) + ((2, copied + " more") in kept) == 1
    assert {(2, other), (3, None), (None, prose(4))} < set(kept) and [text for _, text in kept].count(prose(3)) == 1


def test_benchmark_passages_go(spark, documents, folder):
    rows = documents((1, f"before {prose(77, 20)} after"), (2, prose(5)), (3, None), (3, None))
    assert sorted(r.doc_id for r in corpus_pipeline.remove_benchmarks(spark, rows, folder).collect()) == [2, 3, 3]


def test_the_mix_lists_copies(spark, documents, folder):
    rows = documents(*((k, "w " * 10, "en", "a" if k % 2 else None) for k in range(40)), (50, None))
    mixed = corpus_pipeline.mix(spark, rows, folder).collect()
    assert 55 <= sum(r.copies for r in mixed) <= 65 and all(r.copies in (1, 2) and r.doc_id < 50 for r in mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_no_documents(spark, documents, folder, name, stage):
    assert stage(spark, documents(), folder).count() == 0


def test_all_stages(spark, documents, folder):
    texts = {k: prose(k) for k in range(20)} | {30: prose(3), 31: f"{prose(6)} {prose(77, 20)}", 32: "12345", 33: None}
    documents(*((k, text, "en", "web") for k, text in texts.items())).write.parquet(f"{folder}/documents.parquet")
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert mixed <= set(range(20)) | {30} and len(mixed & {3, 30}) <= 1 and len(mixed) >= 14
