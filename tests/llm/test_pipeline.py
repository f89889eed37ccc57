"""The pipeline's stages one after another over odd rows, and what each keeps."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_pass_documents_on(spark, odd_docs, no_docs):
    for docs in (odd_docs.select(COLUMNS), no_docs.select(COLUMNS)):
        filled = not docs.isEmpty()
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
            if name != "packing":
                assert docs.columns == COLUMNS
        rows = docs.collect()
        assert bool(rows) == filled and all(len(r.ids) == r.length for r in rows)


def test_each_stage_drops_what_it_should(spark, odd_docs):
    docs = odd_docs.select(COLUMNS)
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}
    sound = corpus_pipeline.keep_sound_documents(spark, docs, "")
    assert not ids(sound) & {60, 61, 62, 63, 67, 69, 70} and {1, 2, 3, 8} <= ids(sound)
    named = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert not ids(named) & {60, 61, 62, 63} and set(range(60)) <= ids(named)
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert not ids(single) & {65, 66, 68, 70} and {5, 7, 64, 69} <= ids(single)
    assert single.where("doc_id = 8").count() == 1


def test_run_goes_from_the_table_to_sequences(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) > 50 and all(r.offset + r.length <= 4096 for r in rows)
