import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duebook.llm import queries
from duebook.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_text(120, doc_id) for doc_id in range(100)}
    junk_texts = {
        doc_id: "!! ".join(generate_text(80, doc_id).upper().split())
        for doc_id in range(100, 160)
    }
    passage = " ".join(clean_texts[3].split()[30:90])
    benchmark_text = generate_text(30, seed=999)
    duplicates_and_leaks = {
        200: clean_texts[1],
        201: clean_texts[2] + " kato",
        202: f"{generate_text(100, 202)}\n{passage}",
        203: f"{generate_text(50, 203)} {benchmark_text} {generate_text(50, 204)}",
        204: passage,
    }
    tables = {
        "documents": documents(
            list((clean_texts | junk_texts | duplicates_and_leaks).items())
        ),
        "labels": make_df(
            "doc_id long, quality int, toxic int",
            [(doc_id, int(doc_id < 100), 0) for doc_id in range(20, 150)],
        ),
        "benchmark": make_df("item_id long, text string", [(0, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.WORD_TOKENIZER))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = {
        doc_id: reference_tokenizer.encode(text).ids
        for doc_id, text in (clean_texts | {202: generate_text(100, 202)}).items()
    }
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    } == expected


def test_passage_removal_updates_n_chars_only_for_modified_texts(spark, small_data_dir):
    docs = documents([generate_text(13), f"{generate_text(13)} né", None], n_chars=-1)
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, small_data_dir)
    assert values(deduped_df, "doc_id", "text", "n_chars") == [
        (0, generate_text(13), -1),
        (1, " né", 3),
        (2, None, -1),
    ]
    assert (
        deduped_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, small_data_dir, name, stage):
    docs = with_conflicting_columns(documents(make_edge_case_pairs()))
    result = stage(spark, docs, small_data_dir)
    rows = result.collect()
    assert {None, -5, 100} <= {row.doc_id for row in rows}
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "extra"
        }
    assert stage(spark, documents([]), small_data_dir).count() == 0
