import re

import pytest

from daylake.llm import decontamination
from daylake.llm.decontamination import find_leaks
from daylake.llm.queries import benchmark_leaks
from daylake.operators.inline import inline_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_documents,
    collect_by_id,
    make_corpus,
    generate_text,
    sample_rows,
    sample_texts,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} to the market with {}, and then {} walks {} more while {} rests. How far did {} walk?"
QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "3 km", "Boris", "Anna", "2.5 km", "Boris", "Anna"
)
SHORT_QUESTION = "what is the größte lake here"
NUMERIC_TEXT = "the series is 1 1 2 3 5 8 13 21 34 55 89 144"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, "one"),
    (5, None),
    (None, "again " * 20),
]
UNCONTAMINATED_RESULT = (False, [], 0, 0)


def benchmark(spark, items):
    return inline_table(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id"
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    passages = {
        "copy": QUESTION,
        "capitals": QUESTION.upper(),
        "no capitals or signs": re.sub(r"[,?]", "", QUESTION.lower()).replace(
            " ", "\n "
        ),
        "other parameters": QUESTION_TEMPLATE.format(
            "Émile", "twelve miles", "Dora", "Émile", "1,200miles", "Dora", "Émile"
        ),
        "inconsistent": QUESTION_TEMPLATE.format(
            "Carl", "4 kg", "Dora", "Egon", "7 hours", "Fritz", "Gina"
        ),
        "one person": QUESTION_TEMPLATE.format(
            "Carl", "3 km", "Carl", "Carl", "2.5 km", "Carl", "Carl"
        ),
        "part": QUESTION[:75],
        "phrase": QUESTION[:45],
        "two items": f"{SHORT_QUESTION.upper()} {NUMERIC_TEXT}",
        "other figures": "the series is 2 2 4 6 8 10 12 14 16 18 20 22",
    }
    texts = {
        n: f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
        for n, passage in enumerate(passages.values())
    }
    results = collect_by_id(
        find_leaks(make_corpus(spark, texts), benchmark(spark, BENCHMARK_ITEMS))
    )
    return {name: results[n] for n, name in enumerate(passages)}


@pytest.mark.parametrize("case", ["copy", "capitals", "no capitals or signs"])
def test_matching_ignores_case_punctuation_and_whitespace(verdicts, case):
    assert verdicts[case] == (True, [1], 24, 0)


def test_detects_leak_with_substituted_names_numbers_and_units(verdicts):
    assert verdicts["other parameters"] == (True, [1], 24, 5)


@pytest.mark.parametrize(
    "case", ["inconsistent", "one person", "phrase", "other figures"]
)
def test_near_misses_are_not_flagged(verdicts, case):
    assert verdicts[case] == UNCONTAMINATED_RESULT


def test_detects_long_partial_matches_and_short_items(verdicts):
    assert verdicts["part"][:2] == (True, [1])
    assert verdicts["two items"][:2] == (True, [2, 3])


def test_common_phrase_counts_toward_leak_without_join_explosion(spark, monkeypatch):
    common_phrase = "which of the following is the best answer to this"
    items = [(n, f"{common_phrase} {generate_text(n, 12)}") for n in range(200)] + [
        (200, common_phrase.removesuffix(" to this"))
    ]
    texts = {
        n: f"{generate_text(1000 + n, 9)} {common_phrase} or not" for n in range(200)
    }
    texts |= {
        200: f"{common_phrase} {generate_text(7, 3)}",
        201: f"{common_phrase} {generate_text(7, 2)}",
    }
    joined_dfs = []
    original_consistent = decontamination._consistent
    monkeypatch.setattr(
        decontamination,
        "_consistent",
        lambda matches: joined_dfs.append(matches) or original_consistent(matches),
    )
    results = collect_by_id(
        find_leaks(make_corpus(spark, texts), benchmark(spark, items))
    )
    assert results == dict.fromkeys(texts, (True, [200], 8, 0)) | {
        200: (True, [7, 200], 13, 0)
    }
    assert joined_dfs[0].count() < 2 * len(texts)


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_corpus(
        spark, {1: SHORT_QUESTION[:11], 2: SHORT_QUESTION[11:]}, 1
    ).sortWithinPartitions("doc_id")
    assert collect_by_id(find_leaks(docs_df, benchmark(spark, BENCHMARK_ITEMS))) == {
        1: UNCONTAMINATED_RESULT,
        2: UNCONTAMINATED_RESULT,
    }


@pytest.mark.parametrize(
    "rows, items",
    [(EDGE_CASE_ROWS, BENCHMARK_ITEMS), (EDGE_CASE_ROWS, []), ([], BENCHMARK_ITEMS)],
)
def test_edge_cases_are_not_flagged(spark, rows, items):
    assert collect_by_id(
        find_leaks(make_corpus(spark, rows), benchmark(spark, items))
    ) == dict.fromkeys(as_documents(rows), UNCONTAMINATED_RESULT)


def test_sample_matches_brute_force_13_gram_search(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in sample_rows(sample_dir, "benchmark", "text")
        )
    )
    expected = {
        doc_id
        for doc_id, text in sample_texts(sample_dir).items()
        if benchmark_ngrams & extract_ngrams(text)
    }
    assert (
        {
            row.doc_id
            for row in benchmark_leaks(spark, sample_dir).collect()
            if row.contaminated
        }
        == expected
        != set()
    )
