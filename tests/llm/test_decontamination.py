"""Test benchmark decontamination. All questions are synthetic."""

from __future__ import annotations

import re
from collections import Counter

from tests.comparing import row_multiset
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    prose,
)
from tillworks.llm.decontamination import drop_contaminated, find_contamination
from tillworks.llm.queries import decontamination
from tillworks.llm.recipe import table
from tillworks.storage.tables import create_small_df

QUESTION_TEMPLATE = "{0} walks {1} to meet {2} and then {3} and {4} walk back for {5}. How far do {6} and {7} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "5 km", "Bob", "Ann", "Bob", "2 hours", "Ann", "Bob"
)
BENCHMARK_ITEMS = [
    ORIGINAL_QUESTION,
    prose(70, 60),
    "Which planet has most moons?",
    "Yes or no",
    "1 2 3 4 5 6 7 8 9 10 11 12",
    None,
    "",
]


def make_benchmark(spark, texts):
    return create_small_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def test_flags_only_verbatim_copies_and_consistent_variants(spark):
    cases = {
        ORIGINAL_QUESTION: ("verbatim", [0]),
        ORIGINAL_QUESTION.upper().replace(" ", " \n| "): ("verbatim", [0]),
        QUESTION_TEMPLATE.format(
            "Raj", "12.5 miles", "Mia", "Raj", "Mia", "three days", "Raj", "Mia"
        ): ("reparameterised", [0]),
        QUESTION_TEMPLATE.format(
            "Raj", "12 miles", "Mia", "Tom", "Eve", "3 days", "Kim", "Lee"
        ): (None, []),
        QUESTION_TEMPLATE.format(
            "Raj", "7 km", "Raj", "Raj", "Raj", "7 km", "Raj", "Raj"
        ): (None, []),
        apply_random_edits(BENCHMARK_ITEMS[1], 3, 0): ("verbatim", [1]),
        " ".join(BENCHMARK_ITEMS[1].split()[20:33]): ("verbatim", [1]),
        " ".join(BENCHMARK_ITEMS[1].split()[20:29]): (None, []),
        f"{BENCHMARK_ITEMS[2]} {prose(5, 40)} {BENCHMARK_ITEMS[1]}": (
            "verbatim",
            [1, 2],
        ),
        BENCHMARK_ITEMS[3]: (None, []),
        BENCHMARK_ITEMS[4]: ("verbatim", [4]),
        "21 22 23 24 25 26 27 28 29 30 31 32": (None, []),
    }
    texts = [
        f"We like Mia. {prose(doc_id, 30)} {case} {prose(-doc_id, 30)}"
        for doc_id, case in enumerate(cases)
    ]
    results = index_by_doc_id(
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEMS)
        )
    )
    assert {
        case: (results[doc_id].leak_kind, results[doc_id].item_ids)
        for doc_id, case in enumerate(cases)
    } == cases
    assert (
        results[0].n_leaked_tokens
        == results[2].n_leaked_tokens
        == len(ORIGINAL_QUESTION.split())
    )


def test_flags_variants_with_sentence_initial_names_changed_pronouns_or_multiword_values(
    spark,
):
    variants = {
        "{} has {} red apples. {} gives him {} more apples. {} eats some of them. How many apples are left?": (
            ["Tom", "5", "Mary", "3", "John"],
            ["Raj", "7", "Mia", "4", "Omar"],
        ),
        "When {} sold {} clips, {} gave {} sister half of {} money. What did {} keep for {}?": (
            ["Ann", "her 48", "she", "her", "her", "she", "herself"],
            ["Bob", "his 12", "he", "his", "his", "he", "himself"],
        ),
        "If {} pays {} coins for a hat in {} and {} coins for a scarf, what does {} pay in all?": (
            ["Bob", "25", "York", "two hundred", "Bob"],
            ["Mary Ann", "forty-two", "New York", "nine", "Mary Ann"],
        ),
    }
    items, variant_texts = (
        [template.format(*values[i]) for template, values in variants.items()]
        for i in (0, 1)
    )
    texts = [
        f"{prose(doc_id, 33)} {text} {prose(-doc_id, 30)}"
        for doc_id, text in enumerate([*variant_texts, *items])
    ]
    results = index_by_doc_id(
        find_contamination(make_documents(spark, texts), make_benchmark(spark, items))
    )
    expected = [
        (kind, [item_id])
        for kind in ("reparameterised", "verbatim")
        for item_id in range(3)
    ]
    assert [
        (results[doc_id].leak_kind, results[doc_id].item_ids) for doc_id in range(6)
    ] == expected


def test_variants_with_many_numbers_and_units_match_in_full(spark):
    def format_sequence(start: int) -> str:
        return ", ".join(map(str, range(start, start + 20)))

    variants = {
        "{} drives {} in {} hours and {} drives {} in {} hours. Who is faster?": (
            ["Tom", "60 miles", 2, "Ann", "45 miles", 3],
            ["Raj", "80 km", 4, "Mary Lou", "fifty five km", 5],
        ),
        "What is the median of {}?": ([format_sequence(1)], [format_sequence(31)]),
        "{}: which of these are prime?": ([format_sequence(1)], [format_sequence(31)]),
        "Which of {} is largest?": ([format_sequence(1)], [format_sequence(31)]),
        "Convert {}, {} and {} to {}.": (
            ["5 km", "3 miles", "9 feet", "cm"],
            ["2 kg", "7 pounds", "4 oz", "grams"],
        ),
    }
    for template, values in variants.items():
        item, variant = (template.format(*args) for args in values)
        unrelated = [
            f"The scores were {format_sequence(61)} that night.",
            "Raj swims 80 km for 4 hours, Mia 50 km for 5 hours.",
        ]
        texts = [
            f"{prose(1, 33)} {text} {prose(2, 30)}"
            for text in (variant, item, *unrelated)
        ]
        results = index_by_doc_id(
            find_contamination(
                make_documents(spark, [variant, *texts]), make_benchmark(spark, [item])
            )
        )
        expected = [
            (kind, len(item.split()))
            for kind in ("reparameterised", "reparameterised", "verbatim")
        ]
        assert [
            (results[n].leak_kind, results[n].n_leaked_tokens) for n in range(5)
        ] == [*expected, (None, 0), (None, 0)]


def test_flags_exact_copy_adjacent_to_inconsistent_variants(spark):
    variant_a = QUESTION_TEMPLATE.format(
        "Raj", "12 miles", "Mia", "Tom", "Eve", "3 days", "Kim", "Lee"
    )
    variant_b = QUESTION_TEMPLATE.format(
        "Uma", "9 miles", "Ian", "Joe", "Zoe", "4 days", "Max", "Ada"
    )
    texts = [
        f"{ORIGINAL_QUESTION} {variant_a} {variant_b}",
        f"{variant_a} {ORIGINAL_QUESTION} {variant_b}",
        f"{variant_a} {variant_b}",
    ]
    results = index_by_doc_id(
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark, [ORIGINAL_QUESTION])
        )
    )
    assert (
        results[0][1:]
        == results[1][1:]
        == (True, len(ORIGINAL_QUESTION.split()), [0], "verbatim")
    )
    assert not results[2].contaminated


def test_reports_verbatim_item_when_items_share_a_template(spark):
    template = "A train leaves {} at {} and travels {} towards the coast before it stops at a small station by the sea."
    items = [
        template.format("Paris", 9, "120 km"),
        template.format("Rome", 7, "80 miles"),
    ]
    texts = [*items, template.format("Oslo", 6, "30 km"), " ".join(items)]
    results = index_by_doc_id(
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark, [*items, items[1]])
        )
    )
    assert [results[doc_id].item_ids for doc_id in range(4)] == [[0], [1], [0], [0, 1]]


def test_short_phrase_with_long_slot_value_is_not_flagged(spark):
    item = f"{prose(1, 22)} The sum of the numbers is equal to 7 {prose(2, 22)}"
    texts = [f"the sum of the numbers is equal to {' '.join(map(str, range(30)))}"]
    assert (
        not find_contamination(
            make_documents(spark, texts), make_benchmark(spark, [item])
        )
        .first()
        .contaminated
    )


def test_handles_skewed_documents_and_benchmark_with_auto_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [
        prose(doc_id, 20) + (f" {ORIGINAL_QUESTION}" if doc_id % 4 else "")
        for doc_id in range(1_000)
    ]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, [ORIGINAL_QUESTION] * 200)
    )
    assert row_multiset(result_df, "doc_id", "contaminated") == Counter(
        (doc_id, doc_id % 4 > 0) for doc_id in range(1_000)
    )


def test_drop_contaminated_filters_by_text_and_preserves_other_rows(spark):
    docs = make_edge_case_documents(spark)
    clean_df = drop_contaminated(
        docs,
        make_benchmark(
            spark, [prose(1)[:300], prose(3)[-300:], prose(5, 120_000)[-300:]]
        ),
    )
    assert clean_df.dtypes == docs.dtypes and row_multiset(clean_df) <= row_multiset(
        docs
    )
    assert row_multiset(docs, "doc_id") - row_multiset(clean_df, "doc_id") == Counter(
        {(1,): 2, (None,): 1, (2**63 - 1,): 1}
    )
    assert row_multiset(
        drop_contaminated(docs, make_benchmark(spark, []))
    ) == row_multiset(docs)


def test_query_flags_documents_sharing_a_12_gram_with_benchmark(spark, folders):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 12]) for start in range(len(words) - 11)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in table(spark, folders["sf0.01"], "benchmark").collect()
        )
    )
    docs = table(spark, folders["sf0.01"], "documents").collect()
    expected = Counter(
        (doc.doc_id, bool(extract_ngrams(doc.text) & benchmark_ngrams)) for doc in docs
    )
    assert (
        row_multiset(
            decontamination(spark, folders["sf0.01"]), "doc_id", "contaminated"
        )
        == expected
    )
