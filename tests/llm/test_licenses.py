"""Test license scanning against a naive phrase search and on deliberately edited notices."""

import random
import re

import pytest

from clicktrail.llm import plans
from clicktrail.llm.license_texts import NOTICES
from clicktrail.llm.licenses import scan_licenses
from tests.helpers import NO_BROADCAST, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    records,
    read_table_records,
    with_conflicting_columns,
)

LICENSE_BY_PHRASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICE_TEXT_BY_LABEL = {notice.label: notice.wording for notice in NOTICES}


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def phrase_search(text: str | None) -> tuple:
    tokens = words(text)
    matches = [
        (pos, label)
        for phrase, label in LICENSE_BY_PHRASE.items()
        for pos, token in enumerate(tokens)
        if phrase.startswith(token)
        and tokens[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_job_matches_phrase_search(spark, sample_dir, tmp_path):
    texts = [
        doc["text"] for doc in read_table_records(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "CC_BY cc-by cc cc by",
        "all rights",
        "cc byé, all rİghts reserved",
        "ALL\nrights... reserved " * 30_000,
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = records(plans.document_licenses(spark, str(tmp_path)))
    assert [tuple(row.values())[1:6] for row in actual] == list(
        map(phrase_search, texts)
    )
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in actual
    )
    assert {row["labels"] for row in actual} >= {
        "",
        "mit",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
    }


def test_matches_notices_with_insertions_deletions_and_substitutions(spark):
    mit = words(NOTICE_TEXT_BY_LABEL["mit"])
    prefix = generate_text(random.Random(0), 100)
    edited = [*mit[:10], "two", "more", *mit[10:30], "changed", *mit[31:50], *mit[51:]]
    cases = {
        f"{prefix} {NOTICE_TEXT_BY_LABEL['mit']} "
        * 2: [(100, len(mit), "mit", 1), (200 + len(mit), len(mit), "mit", 1)],
        f"{prefix} {' '.join(edited)} {prefix}": [
            (100, len(edited), "mit", pytest.approx(1 - 4 / len(edited)))
        ],
        " ".join(mit[3:]): [(0, len(mit) - 3, "mit", pytest.approx(1 - 3 / len(mit)))],
        " ".join(mit[:35]): [],
        " ".join(mit[35:] + mit[:35]): [],
        NOTICE_TEXT_BY_LABEL["bsd"].replace("permitted", "forbidden"): [],
        None: [],
    }
    with settings(spark, NO_BROADCAST):
        actual = records(
            scan_licenses(
                with_conflicting_columns(create_documents_df(spark, list(cases)))
            )
        )
    fields = ("first_word", "n_words", "label", "score")
    assert [
        [tuple(span[name] for name in fields) for span in row["spans"]]
        for row in actual
    ] == list(cases.values())


def test_handles_empty_input_and_rejects_empty_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="characters of templates"):
        scan_licenses(create_documents_df(spark, []), templates=[])
