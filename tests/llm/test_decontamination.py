"""Decontamination tests. All benchmark items are synthetic; none come from a real benchmark."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orelake.llm.decontamination import decontaminate, find_contamination
from orelake.llm.suffix_automaton import ItemAutomaton
from tests.building import create_df, get_query_plan
from tests.llm.corpus import collect_ordered_by_id, create_documents_df

WORDS = st.text("abc", max_size=14)


def words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.fixture
def items(spark):
    rows = [
        (9, words("q", 0, 20)),
        (10, words("q", 5, 30)),
        (7, "Über, short"),
        (8, "?!"),
    ]
    rows += [rows[0], (6, None), (None, "anonymous")]
    return create_df(spark, "item_id int, text string", rows)


@settings(max_examples=500)
@given(st.lists(WORDS, max_size=5), st.text("abcd", max_size=40), st.integers(1, 6))
def test_automaton_matches_brute_force(items, text, window):
    automaton = ItemAutomaton(list(enumerate(items)), window)
    expected_lengths = [
        max(
            size for size in range(end + 1) if text[end - size : end] in "|".join(items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length, _ in automaton.longest_matches(text)
    ] == expected_lengths

    occurrences = [
        (item_id, range(start, start + size))
        for item_id, item in enumerate(items)
        if (size := min(window, len(item)))
        for start in range(len(text) - size + 1)
        if text[start : start + size] in item
    ]
    spans, matched_ids = automaton.hits(text)
    assert matched_ids == {item_id for item_id, _ in occurrences}
    expected_positions = sorted(
        {pos for _, positions in occurrences for pos in positions}
    )
    assert [pos for span in spans for pos in range(*span)] == expected_positions


@pytest.mark.parametrize("bytes_per_pass", [10**6, 150])
def test_reports_hit_counts_item_ids_and_contamination_flag(
    spark, items, bytes_per_pass
):
    cases = {
        words("Q", 0, 30).replace(" ", ",\n"): (30, 30, ["10", "9"], True),
        words("q", 0, 12): (12, 0, [], False),
        f"{words('x', 0, 247)} {words('q', 0, 13)}": (260, 13, ["9"], True),
        f"{words('x', 0, 248)} {words('q', 0, 13)}": (261, 13, ["9"], False),
        f"{words('x', 0, 50_000)} {words('q', 17, 30)}": (50_013, 13, ["10"], False),
        "Über_SHORT über short anonymous": (5, 3, ["", "7"], True),
        "?!": (0, 0, [], False),
        None: (0, 0, [], False),
    }
    docs_df = create_documents_df(spark, [*cases, *cases]).selectExpr(
        "*", "1 AS n_hit", "2 AS _earlier"
    )
    result_df = find_contamination(docs_df, items, item_bytes_per_pass=bytes_per_pass)
    assert (
        collect_ordered_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == [*cases.values()] * 2
    )


def test_drops_contaminated_documents_and_strips_long_matches_from_the_rest(
    spark, items
):
    filler = words("é", 0, 300)
    passage = words("Q", 2, 15)
    texts = [passage, f"{filler} ({passage}). End", f"{filler} anonymous", None, ""]
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "'mine' AS contaminated"
    )
    cleaned_df = decontaminate(docs_df, items)
    assert get_query_plan(cleaned_df).count(") ArrowEvalPython") == 1
    expected = [f"{filler} (). End", *texts[2:]]
    assert collect_ordered_by_id(cleaned_df, "text", "contaminated") == [
        (text, "mine") for text in expected
    ]


def test_empty_benchmark_produces_no_hits(spark, items):
    result_df = find_contamination(
        create_documents_df(spark, ["some words"]), items.limit(0)
    )
    assert collect_ordered_by_id(result_df, "n_words", "n_hit") == [(2, 0)]
