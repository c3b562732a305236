import pyarrow as pa
import pytest

from quillwort.llm.text_batches import Words, word_hashes
from tests.llm.support import make_edge_case_texts, words


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_word_hashes_are_consistent_and_collision_free(kind):
    texts = [
        *make_edge_case_texts(3000),
        "a" * 8,
        "a" * 9,
        "a" * 16,
        "a" * 17,
        "\0",
        "\0\0",
        "x" * 9999,
    ]
    texts += ["--------12345678abcdefgh", "--------abcdefgh12345678"]
    sliced = pa.array(["not these", *texts, "nor these"], kind)[1:-1]
    expected = [word for text in texts for word in words(text)]
    (counts, hashes), tokenized = word_hashes(sliced), Words.split(sliced)
    assert (
        counts.tolist()
        == tokenized.counts.tolist()
        == [len(words(text)) for text in texts]
    )
    assert tokenized.distinct.take(tokenized.codes).to_pylist() == expected
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_blank_texts_produce_no_hashes():
    counts, hashes = word_hashes(pa.array(["", " \n"]))
    assert (counts.tolist(), hashes.tolist()) == ([0, 0], [])
