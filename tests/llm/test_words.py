import tracemalloc

from hypothesis import given
from hypothesis import strategies as st

from orelake.llm.words import Words


@given(st.text("ab é\t\n\r\x0b\x0c\x1c\x85\xa0").map(str.encode), st.integers(1, 12))
def test_block_boundaries_do_not_split_words(text, block_bytes):
    words = Words(text, block_bytes)
    assert list(words) == list(words) == text.split()
    assert words.count == len(text.split())


def test_word_iteration_uses_less_memory_than_input_text():
    text = b"some short words " * 100_000
    tracemalloc.start()
    try:
        assert set(Words(text, block_bytes=4_096)) == {b"some", b"short", b"words"}
        assert tracemalloc.get_traced_memory()[1] < len(text) / 4
    finally:
        tracemalloc.stop()
