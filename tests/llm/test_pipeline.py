"""Pipeline tests on synthetic data: each stage handles its target defect and leaves clean documents unchanged."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeworks.llm.queries import WORD_TOKENIZER, resolve_vocabulary_path
from gaugeworks.plans.workspace import store
from tests.llm.corpus import documents, edited, edge_case_documents, generate_text


def test_each_stage_takes_effect_and_preserves_schema(spark, cluttered):
    clean_texts = [generate_text(n, 150) for n in range(60)]
    original = generate_text("original", 3000)
    passage = generate_text("passage", 55)
    page_bodies = [generate_text(f"footer {n}", 100) for n in range(8)]
    rows = documents(clean_texts) + edge_case_documents()
    rows += documents(
        [generate_text("junk", 200).replace(" ", "### "), "too short"], 100
    )
    rows += documents(
        [f"{text}\nSubscribe to our newsletter" for text in page_bodies], 200
    )
    rows += documents([original, original, edited(original, 1)], 300)
    rows += documents(
        [
            f"{generate_text(-n, 60)}{delimiter}{passage}{delimiter}end"
            for n, delimiter in enumerate("[]", 1)
        ],
        400,
    )
    docs, texts_by_stage = cluttered(rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = store(stage(spark, docs, ""), name)
        output_rows = docs.filter("doc_id BETWEEN 0 AND 999").collect()
        texts_by_stage[name] = {row.doc_id: row.text for row in output_rows}
        assert docs.dtypes == input_df.dtypes and all(
            row.n_chars == len(row.text) and row.row == "row" for row in output_rows
        )
        assert [texts_by_stage[name][n] for n in range(60)] == clean_texts
    assert set(texts_by_stage["quality_rules"]) == {
        *range(60),
        *range(200, 208),
        300,
        301,
        302,
        400,
        401,
    }
    assert [texts_by_stage["line_dedup"][n] for n in range(200, 208)] == page_bodies
    assert set(texts_by_stage["line_dedup"]) - set(
        texts_by_stage["simhash_near_dedup"]
    ) == {301, 302}
    final_texts = texts_by_stage["suffix_array_dedup"]
    assert [final_texts[300], final_texts[400], final_texts[401]] == [
        original,
        f"{generate_text(-1, 60)}[[end",
        f"{generate_text(-2, 60)}]]end",
    ]

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, "")
        .filter("doc_id = 300")
        .sort("start")
        .collect()
    )
    expected = (
        Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER))
        .encode(original, add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist() == [
        *expected,
        2,
    ]


def test_downstream_stages_accept_unfiltered_edge_case_rows(spark, cluttered):
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert 2**40 in {
            row.doc_id
            for row in stage(spark, cluttered(edge_case_documents()), "").collect()
        }


def test_runs_end_to_end_on_sample_and_empty_table(spark, sample_dir, sample, stored):
    n_retained = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct().count()
    )
    assert 0.6 < n_retained / len(sample("documents")) < 0.9
    assert corpus_pipeline.run(spark, stored([])).count() == 0
