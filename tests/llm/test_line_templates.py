"""Test recurring line removal against a pure Python reference. Footers and log lines are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from clicktrail.llm import plans
from clicktrail.llm.line_templates import (
    TemplateTreeConfig,
    clean_lines,
    remove_recurring_lines,
)
from tests.helpers import NO_BROADCAST, create_df, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    records,
    read_table_records,
    with_conflicting_columns,
)


def masked(line: str) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked_tokens = [None if re.search("[0-9]", token) else token for token in tokens]
    return tuple(masked_tokens if any(masked_tokens) else tokens)


def compute_expected_cleaned_texts(texts: list[str | None]) -> list[str | None]:
    leaves = defaultdict(set)
    for line in {
        masked(line) for text in texts for line in (text or "").split("\n")
    } - {()}:
        leaves[len(line), line[:2]].add(line)
    templates = {}
    for (length, _), lines in leaves.items():
        support = Counter(field for line in lines for field in enumerate(line))
        for line in lines:
            ranked_fields = sorted(
                enumerate(line), key=lambda field: (-support[field], field[0])
            )
            templates[line] = length, frozenset(
                ranked_fields[: max(math.ceil(length * 70 / 100), 3)]
            )
    texts_by_template = defaultdict(dict)
    for text in filter(None, texts):
        for line in filter(masked, text.split("\n")):
            texts_by_template[templates[masked(line)]].setdefault(text)

    def should_keep_line(line: str, text: str) -> bool:
        matching_texts = texts_by_template[templates.get(masked(line))]
        return (
            len(matching_texts) < (2 if len(masked(line)) > 50 else 3)
            or next(iter(matching_texts)) == text
        )

    return [
        text
        and "\n".join(line for line in text.split("\n") if should_keep_line(line, text))
        for text in texts
    ]


def test_job_matches_reference(spark, sample_dir):
    texts = [doc["text"] for doc in read_table_records(sample_dir, "documents")]
    actual = records(plans.documents_without_recurring_lines(spark, sample_dir))
    assert (
        texts
        != [row["text"] for row in actual]
        == compute_expected_cleaned_texts(texts)
    )


@pytest.mark.parametrize("tokens_per_task", [10**6, 150])
def test_large_leaves_and_edge_case_texts_match_reference(spark, tokens_per_task):
    rng = random.Random(2)

    def generate_line() -> str:
        tokens = rng.choices(
            ["a", "b", "c", "d", "e", "7", "x9"],
            [9, 5, 1, 1, 1, 1, 1],
            k=rng.randrange(9),
        )
        return " ".join(["the", *tokens])

    texts = [
        "\n".join(
            rng.choice([generate_line(), generate_line(), " ", "1 2", "1 3"])
            for _ in range(5)
        )
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:20], "\n".join(["the a", "kept"] * 20_000)]
    with settings(spark, NO_BROADCAST):
        docs_df = with_conflicting_columns(create_documents_df(spark, texts))
        actual = records(
            clean_lines(
                docs_df, tree=TemplateTreeConfig(tokens_per_task=tokens_per_task)
            )
        )
    assert [row["text"] for row in actual] == compute_expected_cleaned_texts(texts)


@pytest.mark.parametrize("tokens_per_task", [10**6, 150])
def test_keeps_unrelated_short_lines_in_large_leaf(spark, tokens_per_task):
    lines = [
        f"see also {''.join(letters)}" for letters in product("abcdefghijkl", repeat=4)
    ]
    texts = ["\n".join(lines[n::50]) for n in range(50)]
    actual = records(
        clean_lines(
            create_documents_df(spark, texts),
            tree=TemplateTreeConfig(tokens_per_task=tokens_per_task),
        )
    )
    assert sum(len(row["dropped_lines"]) for row in actual) == 0


@pytest.mark.parametrize("tokens_per_task", [10**6, 60])
def test_deduplicates_long_line_shared_by_two_distinct_texts(spark, tokens_per_task):
    rng = random.Random(4)
    long_line = generate_text(rng, 51)
    short_line = generate_text(rng, 50)
    duplicate_text = generate_text(rng, 80)
    texts = [
        f"one\n{long_line}\n{short_line}",
        f"two\n{long_line}\n{short_line}",
        duplicate_text,
        duplicate_text,
    ]
    actual = records(
        clean_lines(
            create_documents_df(spark, texts),
            tree=TemplateTreeConfig(tokens_per_task=tokens_per_task),
        )
    )
    assert [row["text"] for row in actual] == [
        texts[0],
        f"two\n{short_line}",
        duplicate_text,
        duplicate_text,
    ]


def test_generalises_variable_fields_and_drops_emptied_rows(spark):
    rng = random.Random(3)
    bodies = [generate_text(rng, 20) for _ in range(4)]
    fields = [
        ("Ann", "sports", 3),
        ("Bob", "travel", 41),
        ("Ann", "travel", 5),
        ("Cy", "food", 0),
    ]
    footers = [
        f"Posted by {name} in the {topic} section with {n} comments"
        for name, topic, n in fields
    ]
    duplicate_text = "Exact copies count as one text"
    docs = [
        (0, f"{bodies[0]}\n{footers[0]}"),
        (1, f"{footers[1]}\n\n{bodies[1]}"),
        (2, footers[2]),
        (3, None),
    ]
    docs += [(4, duplicate_text)] * 3 + [(None, f"{bodies[3]}\n{footers[3]}")]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", docs))
    cleaned_df = remove_recurring_lines(docs, keep_first=False)
    assert [row["text"] for row in records(cleaned_df)] == [
        bodies[0],
        f"\n{bodies[1]}",
        None,
        *[duplicate_text] * 3,
        bodies[3],
    ]
