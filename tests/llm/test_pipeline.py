"""Test the pipeline end to end on a synthetic corpus that exercises every filtering stage."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from clicktrail.llm.plans import TOKENIZER_FILE
from clicktrail.sources.files import materialize
from tests.helpers import create_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_text,
    records,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 25)
    clean_texts = {n: generate_text(rng, 60, ["aa", "bb"][n % 2]) for n in range(20)}
    texts = {
        n: f"{text}\nkaka mimi nono {n}" if n < 5 else text
        for n, text in clean_texts.items()
    }
    texts |= {
        20: None,
        21: "12 34",
        22: "kaka mimi nono 22",
        23: clean_texts[3],
        24: f"{generate_text(rng, 40)} {benchmark_text}",
    }
    texts[25] = clean_texts[9]
    texts[None] = generate_text(rng, 9000)
    rows = [
        (n, text, None if n is None else ["aa", "bb"][n % 2], None, None)
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, rows[7]]).coalesce(2)
    )
    create_df(spark, BENCHMARK_SCHEMA, [(0, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    input_dtypes = docs_df.dtypes
    doc_ids = set(texts)
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        output_rows = records(docs_df)
        removed_ids.append(
            doc_ids - (doc_ids := {row["doc_id"] for row in output_rows})
        )
    assert removed_ids == [{20, 21}, {22, 23}, {25}, {24}, set()]

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = clean_texts | {0: texts[0], None: texts[None]}
    encodings = tokenizer.encode_batch(
        list(expected.values()), add_special_tokens=False
    )
    assert [row["ids"] for row in output_rows] == [
        encoding.ids for encoding in encodings
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, BENCHMARK_SCHEMA, []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
