"""Test benchmark contamination detection. All questions are synthetic."""

import random

from clicktrail.llm import decontamination, plans
from clicktrail.llm.decontamination import drop_contaminated, flag_contamination
from tests.helpers import NO_BROADCAST, create_df, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    records,
    read_table_records,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} each day and {1} walks {3} {4} each day. "
    "After {5} days, how many {4} has {6} walked more than {7}?"
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Ann", "Bob", 5, 3, "miles", 7, "Ann", "Bob")),
    (
        2,
        "Which river flows through the old town, past the paper mill, and finally empties into the northern sea?",
    ),
    (3, "Why is the sky blue?"),
    (3, "Why is the sky blue?"),
    (4, "Yes or no?"),
    (5, None),
    (None, ""),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def test_detects_verbatim_items_and_consistent_substitutions(spark):
    filler = generate_text(random.Random(0), 30_000)
    substituted = QUESTION_TEMPLATE.format(
        "Mary Jane", "Zoë", "12.5", "twenty-one", "km", "1,000", "Mary Jane", "Zoë"
    )
    partial_quote = "“Which river flows through the old\ntown — past the paper mill and finally”, he asked."
    cases = {
        f"{filler} {BENCHMARK_ITEMS[0][1].upper()}": [(1, True)],
        f"A riddle: {substituted}": [(1, False)],
        QUESTION_TEMPLATE.format("Cy", "Di", 9, 2, "km", 4, "Eve", "Flo"): [],
        f"{partial_quote} why is the SKY blue": [(2, True), (3, True)],
        "It runs past the paper mill, and finally empties into a lake. Yes or no?": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    with settings(spark, NO_BROADCAST):
        actual = records(
            flag_contamination(
                with_conflicting_columns(create_documents_df(spark, list(cases) * 2)),
                items(spark),
            )
        )
    matches = [
        [(match["item_id"], match["verbatim"]) for match in row["matches"]]
        for row in actual
    ]
    assert matches == list(cases.values()) * 2
    assert all(row["contaminated"] == bool(row["matches"]) for row in actual)
    # The template's first window is mostly placeholders, so the first of its 25 tokens is not covered.
    assert [row["matches"][0]["coverage"] for row in actual[:2]] == [1, 24 / 25]


def test_shared_boilerplate_is_aligned_only_once(spark, monkeypatch):
    rng = random.Random(1)
    boilerplate = "choose the one answer that fits the question best"
    questions = [f"{boilerplate} {generate_text(rng, 30, 'bb')}" for _ in range(300)]
    texts = [
        f"{'12.5 ka ' * (n % 7)}{generate_text(rng, 5 + n % 11)} {boilerplate} {generate_text(rng, 9)}"
        for n in range(900)
    ]
    pattern_counts = []
    original_matches = decontamination._matches

    def matches_spy(patterns, *args):
        pattern_counts.append(patterns.select("pattern").distinct().count())
        return original_matches(patterns, *args)

    monkeypatch.setattr(decontamination, "_matches", matches_spy)
    with settings(spark, NO_BROADCAST):
        docs = with_conflicting_columns(
            create_documents_df(spark, [*texts, questions[5]])
        )
        clean_rows = records(
            drop_contaminated(docs, items(spark, list(enumerate(questions))))
        )
    assert [row["text"] for row in clean_rows] == texts and pattern_counts == [2]


def test_empty_benchmark_keeps_all_documents(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_TEXTS), items(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_job_contamination_flags_match_substring_search(spark, sample_dir):
    passages = [
        " ".join(item["text"].lower().split())
        for item in read_table_records(sample_dir, "benchmark")
    ]
    texts = [
        " ".join(doc["text"].lower().split())
        for doc in read_table_records(sample_dir, "documents")
    ]
    expected_flags = [any(passage in text for passage in passages) for text in texts]
    actual = records(plans.benchmark_contamination(spark, sample_dir))
    assert (
        any(expected_flags)
        and [row["contaminated"] for row in actual] == expected_flags
    )
