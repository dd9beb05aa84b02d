"""Tests for benchmark decontamination, using synthetic questions and documents."""

import re
from random import Random

import pytest

from studyfacts.llm import decontamination
from studyfacts.llm.decontamination import MatchRules
from studyfacts.operators.rows import create_small_dataframe
from tests.llm.plain_templates import find_reference_leaks
from tests.llm.support import (
    corpus,
    sort_by_repr,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, rows, collect_sorted_tuples

QUESTION_TEMPLATE = "{0} walks {2} {4} to the old mill, while {1} cycles {3} {5} to the lake. How much farther does {6} go than {7}?"
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 3, "12.5", "miles", "miles", "Bob", "Alice"
)
SHORT_QUESTION = "which river flows through both of these dry valleys"
NUMERIC_QUESTION = "Add up 11 23 35 47 59 61 73 85 97 109 121 133"
BENCHMARK_ITEMS = [
    (7, QUESTION),
    (7, QUESTION),
    (8, QUESTION),
    (None, SHORT_QUESTION),
    (9, NUMERIC_QUESTION),
]
BENCHMARK_ITEMS += [(10, None), (11, ""), (12, "too few words")]

# Case name -> (text, expected matched_tokens, expected changed_slots).
CASES = {
    "verbatim": (QUESTION, 24, 0),
    "lower case": (QUESTION.lower(), 24, 0),
    "upper case": (QUESTION.upper(), 24, 0),
    "title case": (QUESTION.title(), 24, 0),
    "other punctuation": (QUESTION.replace(" ", " |\n").replace("?", "!!"), 24, 0),
    "new parameters": (
        QUESTION_TEMPLATE.format(
            "Émile", "Zoe", "seven", "1,200", "km", "km", "Zoe", "Émile"
        ),
        24,
        8,
    ),
    "one word changed": (QUESTION.replace("cycles", "drives"), 23, 0),
    "most of it": (" ".join(QUESTION.split()[:13]), 13, 0),
    "all of a short item": (SHORT_QUESTION, 9, 0),
    "the same figures": (NUMERIC_QUESTION, 14, 0),
    "unrelated slots": (
        QUESTION_TEMPLATE.format("Carl", "Dana", 7, 8, "km", "feet", "Eve", "Finn"),
        0,
        0,
    ),
    "a few words": (" ".join(QUESTION.split()[:12]), 0, 0),
    "other figures": ("Add up 1 2 3 4 5 6 7 8 9 10 11 12", 0, 0),
    "a slot of another type": (
        QUESTION_TEMPLATE.format(4, 5, "Al", "Bo", "km", "km", 5, 4),
        0,
        0,
    ),
    "too short to tell": ("too few words", 0, 0),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
    )


@pytest.mark.parametrize("filter_cells", [2**20, 1])
def test_marks_contaminated_documents(spark, benchmark, filter_cells):
    rng = Random(0)
    docs_df = corpus(
        spark,
        enumerate(
            f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}"
            for text, _, _ in CASES.values()
        ),
    )
    rules = MatchRules(filter_cells=filter_cells)
    marked_rows = rows(
        decontamination.mark_contaminated(docs_df, benchmark, rules).orderBy("doc_id")
    )
    actual = {
        name: (row["matched_tokens"], row["changed_slots"])
        for name, row in zip(CASES, marked_rows, strict=True)
    }
    assert actual == {name: case[1:] for name, case in CASES.items()}
    assert all(
        row["contaminated"] == (row["matched_tokens"] > 0) for row in marked_rows
    )
    assert (
        marked_rows[0]["n_items"],
        marked_rows[0]["item_id"],
        marked_rows[0]["coverage"],
    ) == (2, 7, 1.0)


def matches(spark, items, texts):
    benchmark_df = create_small_dataframe(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    marked_df = decontamination.mark_contaminated(
        corpus(spark, enumerate(texts)), benchmark_df
    )
    return [
        (row["matched_tokens"], row["changed_slots"])
        for row in rows(marked_df.orderBy("doc_id"))
    ]


def test_matches_questions_with_mostly_template_slots(spark):
    def format_number_range(start, end):
        return " ".join(map(str, range(start, end)))

    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who was faster?"
    )
    items = [
        race_template.format("Tom", 5, 30, "Anna", 8, 45),
        f"What is the mean of {format_number_range(100, 120)}",
    ]
    expected = {
        race_template.format("Ben", 7, 40, "Mia", 9, 50): (18, 6),
        race_template.format("Ben", 7, 40, "then Mia", 9, 50): (18, 6),
        race_template.format("Tom", 7, 40, "Anna", 9, 50).title(): (18, 4),
        race_template.format("Ben", 7, 7, "Ben", 7, 7): (0, 0),
        f"What is the mean of {format_number_range(200, 220)}": (25, 20),
        format_number_range(200, 240): (0, 0),
        f"{format_number_range(100, 114)} {format_number_range(300, 320)}": (14, 0),
    }
    assert matches(spark, items, expected) == list(expected.values())


def test_items_shorter_than_window_match_in_full_or_by_template(spark):
    novel_question = "Who wrote the novel Pride and Prejudice?"
    filler = generate_text(Random(0), 20)
    items = [
        novel_question,
        "Name the largest moon.",
        "What is 17 times 23 plus 5?",
        "Multiply 12 by 13.",
        None,
    ]
    expected = {
        novel_question: (7, 0),
        f"{filler} {novel_question.upper()} {filler}": (7, 0),
        f"{filler} name the largest moon": (4, 0),
        "Who wrote the novel War and Peace?": (7, 2),
        "Who wrote the novel Pride and": (0, 0),
        f"{filler} what is 19 times 31 plus 8 {filler}": (7, 3),
        "What is 2 times 2 plus 2?": (0, 0),
        f"{filler}. Multiply 7 by 9. {filler}": (4, 2),
        f"{filler} multiply 7 by 9 {filler}": (0, 0),
        f"{filler} multiply 12 by 13 {filler}": (4, 0),
    }
    assert matches(spark, items, expected) == list(expected.values())


def test_matches_chinese_very_short_and_symbol_only_items(spark):
    chinese_template = (
        "小明每天早上从家里走路到学校需要{}分钟，请问他一个星期一共要走多长时间？"
    )
    items = [
        chinese_template.format(15),
        "Define photosynthesis briefly.",
        "Why?",
        "42",
        "<> + <> = ?\n😀",
    ]
    expected = {
        f"题目如下{chinese_template.format(15)}答案略": (34, 0),
        chinese_template.format(20): (34, 1),
        "小明每天早上喝牛奶。": (0, 0),
        "Question 3: define photosynthesis briefly. Then rest.": (3, 0),
        "We define photosynthesis briefly below.": (0, 0),
        "a line\n  WHY\nanother": (1, 0),
        "That is why.": (0, 0),
        "The answer: 42.": (1, 0),
        "The answer: 43.": (0, 0),
        "solve\n <> + <> = ?\r\n😀": (2, 0),
        "😀": (0, 0),
    }
    assert matches(spark, items, expected) == list(expected.values())


@pytest.mark.parametrize("largest", [0, 10**6], ids=["zeros", "random numbers"])
def test_numeric_document_does_not_cause_join_explosion(spark, monkeypatch, largest):
    rng = Random(5)
    joined_dfs = []
    original_leaks = decontamination._leaks

    def generate_numbers(count):
        return " ".join(str(rng.randint(0, largest)) for _ in range(count))

    monkeypatch.setattr(
        decontamination,
        "_leaks",
        lambda joined_df, rules: joined_dfs.append(joined_df)
        or original_leaks(joined_df, rules),
    )
    actual = matches(
        spark,
        [f"Sort all of these {generate_numbers(40)}" for _ in range(40)],
        [generate_numbers(100_000)],
    )
    assert actual == [(0 if largest else 40, 0)] and joined_dfs[0].count() <= 40 * 40


def test_injected_leaks_match_reference(spark):
    rng = Random(6)
    names = "Ada Ben Cleo Dirk Eve Finn Gus Hana".split()
    units = "km kg miles hours euros cups".split()

    def generate_template():
        slots = ["{0}", "{1}", "{2}", "{3}", "{4} {5}", "{2} {3} {4} " * 3]
        parts = (
            rng.choice(slots) if rng.random() < 0.3 else generate_text(rng, 1) + "x"
            for _ in range(rng.randint(1, 25))
        )
        return " ".join([generate_text(rng, 3), *parts, "why?"])

    def fill_template(template):
        return template.format(
            *rng.sample(names, 2), *rng.sample(range(500), 3), rng.choice(units)
        )

    def perturb_text(text):
        words = text.split()
        words[rng.randrange(len(words))] = rng.choice(
            ["", "7", "other", "Ada", "two more"]
        )
        return rng.choice([str, str.lower, str.title])(" ".join(words))

    templates = [generate_template() for _ in range(60)]
    items, injected = (
        [fill_template(template) for template in templates] for _ in range(2)
    )
    variants = [
        *injected,
        *map(perturb_text, injected),
        *map(perturb_text, items),
        *(fill_template(generate_template()) for _ in range(60)),
    ]
    texts = [
        f"{generate_text(rng, 15)}. {text} {generate_text(rng, 15)}"
        for text in variants
    ]

    benchmark_df = create_small_dataframe(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    leaks_df = decontamination.find_leaks(corpus(spark, enumerate(texts)), benchmark_df)
    actual = collect_sorted_tuples(
        leaks_df.select("row_key.doc_id", "item_id", "matched_tokens", "changed_slots")
    )
    assert actual == sort_by_repr(find_reference_leaks(texts, items))
    assert {(i, i) for i in range(60)} <= {row[:2] for row in actual}
    assert not [row for row in actual if row[0] >= 180]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(
    spark, odd, benchmark, as_on_a_cluster
):
    contaminated_docs = [
        (None, QUESTION),
        (2000, SHORT_QUESTION),
        (1, QUESTION),
        (1, QUESTION),
    ]
    contaminated_docs += [
        (4000, f"{generate_text(Random(1), 50_000)} {SHORT_QUESTION}")
    ]
    docs_df = corpus(spark, odd + contaminated_docs)
    marked_df = decontamination.mark_contaminated(docs_df, benchmark).select(
        "doc_id", "contaminated"
    )
    assert collect_sorted_tuples(marked_df) == sort_by_repr(
        [(doc[0], False) for doc in odd] + [(doc[0], True) for doc in contaminated_docs]
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df.select("doc_id", "text")
    ) == sort_by_repr(odd)


def test_sample_corpus_matches_substring_search(spark, sample_dir):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )

    def normalize_text(text):
        return " " + " ".join(re.findall(r"\w+", text.lower())) + " "

    item_texts = [normalize_text(row["text"]) for row in rows(benchmark_df)]
    doc_texts = {row["doc_id"]: normalize_text(row["text"]) for row in rows(docs_df)}
    expected = [
        (doc_id,)
        for doc_id, text in doc_texts.items()
        if any(item in text for item in item_texts)
    ]
    leaks_df = decontamination.find_leaks(docs_df, benchmark_df)
    assert (
        collect_sorted_tuples(leaks_df.select("row_key.doc_id").distinct())
        == sort_by_repr(expected)
        != []
    )
    plan = get_query_plan(decontamination.find_leaks(docs_df, benchmark_df))
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|InArrow|InPandas|NestedLoop", plan
    )


def test_empty_tables(spark, benchmark):
    assert (
        collect_sorted_tuples(
            decontamination.mark_contaminated(corpus(spark, []), benchmark)
        )
        == []
    )
    marked_df = decontamination.mark_contaminated(
        corpus(spark, [(1, QUESTION)]), benchmark.limit(0)
    )
    assert collect_sorted_tuples(marked_df) == [(1, False, 0, 0, 0.0, 0, None)]
