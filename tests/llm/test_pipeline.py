import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tabsift.sources import filesystem
from tests.support import read_pandas

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, tmp_path, library_tokenizer
):
    pieces = corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path)).toPandas()
    raw, labels = (read_pandas(corpus_dir, name) for name in ("documents", "labels"))
    stages = [
        raw,
        *(pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    for before, after in zip(stages, stages[1:]):
        assert after.dtypes.equals(raw.dtypes) and set(after.doc_id) <= set(
            before.doc_id
        )
    _, non_toxic, identified, deduplicated, redacted = stages

    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.99 and retention_rate[1] < 0.25
    assert len(identified) > 0.99 * len(non_toxic)
    assert (
        deduplicated.text.is_unique
        and len(deduplicated) > 0.95 * identified.text.nunique()
    )
    assert len(redacted) == len(deduplicated)
    assert deduplicated.text.str.contains("example.com").any()
    assert not redacted.text.str.contains("example.com").any()

    tokenizer = library_tokenizer("byte_bpe_50k.json")
    decoded_texts = {}
    for doc_id, doc_pieces in pieces.sort_values("start").groupby("doc_id"):
        decoded_texts[doc_id] = tokenizer.decode(
            np.frombuffer(b"".join(doc_pieces.ids), "<u4")[:-1].tolist()
        )
    assert decoded_texts == dict(zip(redacted.doc_id, redacted.text))


def test_deletes_intermediate_tables_when_no_output_dir_is_given(
    spark, data_dir, written, monkeypatch
):
    def increment_ids(spark, docs, input_dir):
        return docs.withColumn("doc_id", docs.doc_id + 1)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("shift", increment_ids)] * 3)
    result = corpus_pipeline.run_pipeline(spark, data_dir)
    assert [filesystem.exists(spark, path) for path in written] == [False, False, True]
    assert sorted(result.toPandas().doc_id) == sorted(
        read_pandas(data_dir, "documents").doc_id + 3
    )


@pytest.mark.parametrize(
    "stage, n_rows", list(zip(dict(corpus_pipeline.STAGES).values(), [5, 3, 3, 5, 5]))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, data_dir, stage, n_rows
):
    rows = [(1, "the and of that", "en", "a", 15)] * 2 + [
        (None,) * 5,
        (2, "", "en", None, 0),
    ]
    docs = frame(
        DOCUMENTS_SCHEMA, [*rows, (None, "und der die das nicht", None, None, None)]
    )
    docs = docs.selectExpr(
        "*", *[f"1 AS {name}" for name in ("score", "key", "node", "`a.b`")]
    )
    result = stage(spark, docs, data_dir)
    assert len(result.collect()) == n_rows
    assert stage is corpus_pipeline.pack or result.columns == docs.columns
    assert stage(spark, docs.limit(0), data_dir).isEmpty()
