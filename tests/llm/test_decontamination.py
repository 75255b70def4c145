"""Tests that benchmark leaks are detected at any offset and word overlap alone is not flagged."""

import random
from collections import Counter

import pytest

from loamwatch.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

QUESTION_SCHEMA = "item_id long, question string, answer string"
TEXT_ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("index_words", [2**20, 1500])
def test_finds_items_at_any_offset_with_single_or_multiple_indexes(spark, index_words):
    items = [generate_text(1000 + item_id, 6 + 3 * item_id) for item_id in range(50)]
    texts = [
        f"{generate_text(n, n)} {items[n % 50]} {generate_text(-n, n % 7 * 20)}"
        for n in range(150)
    ]
    texts += [generate_text(2000 + n, 500) for n in range(100)]
    items_df = spark.createDataFrame(enumerate(items), TEXT_ITEM_SCHEMA)
    settings = LeakSettings(index_words=index_words)
    leaks = find_leaks(documents(spark, texts), items_df, settings).collect()
    assert sorted(row[:6] for row in leaks) == [
        (n, n % 50, True, True, 1, 1) for n in range(150)
    ]
    assert [row.bm25_share for row in leaks] == pytest.approx([1] * 150)


def test_verifies_questions_and_answers_separately(spark):
    question = generate_text(1, 40)
    answer = generate_text(2, 20)
    short_question = generate_text(3, 12)
    items = [
        (1, question, answer),
        (2, short_question, "Forty-two"),
        (3, "Why?", "No"),
        (None, None, None),
    ]
    shuffled = " ".join(random.Random(0).sample(question.split(), 40))
    cases = {
        question: (1, True, False),
        answer: (1, False, True),
        f"{question}\n\n{answer}".upper().replace(" ", ", "): (1, True, True),
        f"{replace_random_words(question, 1, 3)} The answer is: {replace_random_words(answer, 2, 1)}": (
            1,
            True,
            True,
        ),
        f"{short_question}? I think forty two.": (2, True, True),
        f"{short_question}? I think seven.": (2, True, False),
        " ".join(question.split()[:15]): (1, True, False),
        shuffled: None,
        " ".join(question.split()[:12]): None,
        "Why? No. Forty-two": None,
    }
    texts = [
        f"{generate_text(10 + n, 90)} {text} {generate_text(30 + n, 90)}"
        for n, text in enumerate(cases)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), spark.createDataFrame(items * 2, QUESTION_SCHEMA)
    )
    expected = [(doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak]
    assert sorted(row[:4] for row in leaks_df.collect()) == expected


def is_contaminated_brute_force(text: str, question: str) -> bool:
    words, matched = question.split(), set()
    for start in range(len(words) - 3):
        if f" {' '.join(words[start : start + 4])} " in f" {text} ":
            matched.update(range(start, start + 4))
    has_long_match = any(
        matched.issuperset(range(start, start + 13)) for start in matched
    )
    return has_long_match or len(matched) >= max(8, len(words) / 2)


@pytest.mark.parametrize("settings", [LeakSettings(), LeakSettings(min_bm25_share=1.0)])
def test_retrieval_matches_brute_force_on_excerpts(spark, settings):
    questions, excerpts = [
        generate_text(1, 96),
        generate_text(2, 64),
        generate_text(3, 18),
    ], []
    for words in map(str.split, questions):
        for start in range(len(words)):
            excerpts += [words[start : start + size] for size in (9, 12, 13, 16)]
            excerpts.append(
                [*words[start : start + 6], "um", *words[start + 6 : start + 13]]
            )
        excerpts.append([word if i % 8 < 4 else "um" for i, word in enumerate(words)])
    texts = [
        "so " * (n % 70) + " ".join(e) + " on" * (n % 3 * 40)
        for n, e in enumerate(excerpts)
    ]
    items_df = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(questions)], QUESTION_SCHEMA
    )
    leaks = find_leaks(documents(spark, texts), items_df, settings).collect()
    assert sorted(row[:2] for row in leaks) == [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
        if is_contaminated_brute_force(text, question)
    ]
    assert all(0 < row.bm25_share <= 1 for row in leaks)


@pytest.mark.parametrize("schema", [TEXT_ITEM_SCHEMA, QUESTION_SCHEMA])
def test_long_contiguous_match_flags_every_part_it_overlaps(spark, schema):
    words = [f"word{i}" for i in range(90)]
    parts = [words] if schema == TEXT_ITEM_SCHEMA else [words[:60], words[60:]]
    spans = [
        (start, start + size) for size in (12, 13, 24) for start in range(91 - size)
    ]
    texts = [
        " ".join(
            [generate_text(start, start), *words[start:end], generate_text(end, 50)]
        )
        for start, end in spans
    ]
    items_df = spark.createDataFrame([(1, *map(" ".join, parts))], schema)
    leaks = find_leaks(documents(spark, texts), items_df).collect()
    expected = [
        (n, 1, start < 60, end > 60)
        for n, (start, end) in enumerate(spans)
        if end - start >= 13
    ]
    assert sorted(row[:4] for row in leaks) == expected


def test_verifies_very_long_item_in_linear_time(spark):
    long_item = generate_text(1, 60_000)
    texts = [
        long_item,
        generate_text(2, 60_000),
        " ".join(long_item.split()[1000:1030]),
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        spark.createDataFrame([(1, long_item)], TEXT_ITEM_SCHEMA),
    )
    assert sorted(row[:4] for row in leaks_df.collect()) == [
        (0, 1, True, True),
        (2, 1, True, False),
    ]


def test_drop_contaminated_scans_full_text_and_keeps_edge_cases_without_shuffle(spark):
    item = generate_text(1, 30)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "calm"), (3, "x")]
    contaminated_rows = [
        (50, f"{generate_text(2, 200_000)} {item}"),
        (None, f"{item} " * 500),
        (3, item),
        (3, item),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    items_df = spark.createDataFrame(
        [(None, item), (2, None), (3, "")], TEXT_ITEM_SCHEMA
    )
    filtered_df = drop_contaminated(input_df, with_conflicting_columns(items_df))
    assert (
        filtered_df.columns == input_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean_rows)
    assert find_leaks(input_df, items_df).count() == len(contaminated_rows)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, generate_text(1, 30))]), (EDGE_CASE_TEXTS, [])]
)
def test_finds_no_leaks_when_either_input_is_empty(spark, texts, items):
    items_df = spark.createDataFrame(items, TEXT_ITEM_SCHEMA)
    assert find_leaks(documents(spark, texts), items_df).count() == 0
