import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from supplymart.llm import jobs, pii, token_ids
from supplymart.workspace import store
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import make_df, collect_tuples


def run_stages_separately(spark, docs_df, folder):
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = store(stage(spark, docs_df, folder))
    return results


@pytest.fixture(scope="module")
def stages(spark, small):
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
        (-3, generate_text(1, 200_000, "bfgjkvxz"), "en", None, 1),
        *[(-4, generate_text(2, 40, "bfgjkvxz"), None, "src1", 1)] * 3,
        (None, "no id", "en", "src1", 5),
    ]
    docs_df = jobs.read_documents(spark, small).union(
        make_df(spark, "a long, b string, c string, d string, e long", edge_case_rows)
    )
    return run_stages_separately(
        spark,
        add_conflicting_columns(
            docs_df, "score", "predicted", "pii", "domain", "epoch", "n_tokens"
        ),
        small,
    )


def ids(df):
    return [doc_id for (doc_id,) in collect_tuples(df, "doc_id")]


def test_all_stages_except_last_preserve_input_columns(stages):
    for df in list(stages.values())[:-1]:
        assert df.dtypes == stages["input"].dtypes
        assert set(collect_tuples(df, "score", "pii", "domain", "epoch", "row")) == {
            ("theirs",) * 5
        }


def test_drops_toxic_documents_and_keeps_clean_and_edge_case_rows(spark, small, stages):
    labels = dict(collect_tuples(jobs.read_labels(spark, small), "doc_id", "toxic"))
    retained_ids = set(ids(stages["toxicity"]))
    assert sum(
        (doc_id in retained_ids) == (toxic == 0) for doc_id, toxic in labels.items()
    ) >= 0.98 * len(labels)
    assert retained_ids >= {-1, -2, -3, -4, None}


def test_removes_duplicates(stages):
    texts = [text for (text,) in collect_tuples(stages["near_duplicates"], "text")]
    assert (
        len(set(texts))
        == len(texts)
        < stages["toxicity"].select("text").distinct().count()
    )
    assert ids(stages["near_duplicates"])[:5] == [None, -4, -3, -2, -1]


def test_redacts_pii_and_leaves_other_text_unchanged(stages):
    original_texts = dict(collect_tuples(stages["near_duplicates"], "doc_id", "text"))
    assert ids(stages["pii"]) == list(original_texts)
    for doc_id, text, n_chars in collect_tuples(
        stages["pii"].filter("text IS NOT NULL"), "doc_id", "text", "n_chars"
    ):
        assert not pii.find_pattern_spans(text) and n_chars == len(text)
        assert text == original_texts[doc_id] or re.search(
            "[0-9@]|AKIA", original_texts[doc_id]
        )


def test_mixture_is_a_subset_and_is_fully_packed(stages):
    sampled_ids = ids(stages["mixing"])
    assert len(set(sampled_ids)) == len(sampled_ids) and set(sampled_ids) < set(
        ids(stages["pii"])
    )
    assert ids(stages["packing"].filter("piece = 0")) == sampled_ids


def test_output_sequences_contain_token_ids_of_redacted_texts(spark, tiny, tmp_path):
    manifest_df = corpus_pipeline.run(spark, tiny, str(tmp_path))
    sequences = dict(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "sequences.parquet")),
            "sequence_id",
            "ids",
        )
    )
    restored = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_tuples(
        manifest_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    texts = dict(
        collect_tuples(jobs.read_documents(spark, str(tmp_path)), "doc_id", "text")
    )
    tokenizer = Tokenizer.from_file(
        token_ids.resolve_tokenizer_path(jobs.TRAINING_TOKENIZER)
    )
    assert restored == {
        key: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for key, text in texts.items()
    }
    assert any("[EMAIL]" in text for text in texts.values())


def test_empty_input_produces_no_sequences(spark, tiny, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
