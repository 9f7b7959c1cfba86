"""Test each corpus pipeline stage. Toxic texts, emails and benchmark items are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.queries import SEQUENCE_END_ID, SEQUENCE_LENGTH, TRAINING_TOKENIZER
from shelfcast.llm.tokenization import ID_TYPE, tokenizer_path
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.stored_table import StoredTable
from tests.helpers import stopping_at
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

CLEAN = [(n, generate_text(60, n, vocabulary=40)) for n in range(200)]
TOXIC = [(n, f"{generate_text(30, n, vocabulary=40)} nitwit") for n in range(200, 240)]
BENCHMARK_ITEM = generate_text(25, 999, vocabulary=9000)
LONG_TEXT = generate_text(30_000, 5, vocabulary=40)
INJECTED_DOCS = {
    300: CLEAN[7][1].upper(),
    301: LONG_TEXT,
    302: f"{LONG_TEXT} more",
    303: f"{generate_text(40, 303, vocabulary=40)} {BENCHMARK_ITEM}",
    304: f"{generate_text(40, 304, vocabulary=40)} kim@post.example",
    305: None,
    306: "",
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline and returns each stage's input and the result."""

    def run_pipeline(rows):
        docs_df = make_documents_df(spark, rows).withColumns(
            {
                "lang": F.lit(None).cast("string"),
                "n_chars": F.length("text").cast("bigint"),
            }
        )
        labels = [(n, 0) for n, _ in CLEAN] + [(n, 1) for n, _ in TOXIC]
        tables = {
            "documents": with_conflicting_columns(
                docs_df, "score", "overlap", "pii", "length"
            ),
            "labels": create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
            "benchmark": create_local_dataframe(
                spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        stage_inputs = {}

        def spy_on_stage(name, stage):
            def wrapper(session, input_df, data_dir):
                assert input_df.dtypes == tables["documents"].dtypes
                stage_inputs[name] = sorted(
                    input_df.collect(), key=lambda row: row.doc_id
                )
                return stage(session, input_df, data_dir)

            return name, wrapper

        stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return stage_inputs, corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_pipeline


def test_each_stage_removes_only_its_target_content(run):
    stage_inputs, packed_rows = run([*CLEAN, CLEAN[0], *TOXIC, *INJECTED_DOCS.items()])

    clean_ids = [doc_id for doc_id, _ in CLEAN]
    ids = {name: [row.doc_id for row in rows] for name, rows in stage_inputs.items()}
    assert ids["simhash_near_dedup"] == [0, *clean_ids, *INJECTED_DOCS]
    assert ids["decontamination"] == [*clean_ids, 301, 303, 304, 305]
    assert ids["pii"] == ids["packing"] == [*clean_ids, 301, 304, 305]
    [masked] = [
        new
        for old, new in zip(stage_inputs["pii"], stage_inputs["packing"])
        if old != new
    ]
    assert masked.text == INJECTED_DOCS[304].replace("kim@post.example", "[EMAIL]")
    assert masked.n_chars == len(masked.text) and masked.pii == "mine"
    assert sorted({row.doc_id for row in packed_rows}) == ids["packing"]


def test_empty_corpus_runs_through_all_stages(run):
    stage_inputs, packed_rows = run([])
    assert len(stage_inputs) == 5 and packed_rows == []


def test_publish_resumes_after_failure_and_stores_all_retained_tokens(
    spark, small_dir, medium_dir, location
):
    with stopping_at(StoredTable(location / "decontamination")), pytest.raises(
        RuntimeError
    ):
        corpus_pipeline.publish(spark, small_dir, location.path)
    outputs = corpus_pipeline.publish(spark, small_dir, location.path)

    assert [StoredTable(location / name).version() for name in outputs] == [0] * 5
    encode = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER)).encode
    token_ids = [
        encode(row.text or "", add_special_tokens=False).ids
        for row in outputs["pii"].collect()
    ]
    sequences = [
        np.frombuffer(row.ids, ID_TYPE) for row in outputs["sequences"].collect()
    ]
    expected = [token for ids in token_ids for token in (*ids, SEQUENCE_END_ID)]
    assert sorted(np.concatenate(sequences).tolist()) == sorted(expected)
    assert max(map(len, sequences)) <= SEQUENCE_LENGTH
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.main(["--input", medium_dir, "--output", location.path])
