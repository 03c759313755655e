import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import lower, split_text
from tickerflow.llm.frames import slice_text_batches
from tickerflow.llm.hashing import hash_words

TEXTS = st.lists(st.text("aA\u00c9 \t\n\x0b\x0c\r\x08\x0e\x1f\x85\xa0"), min_size=1)


@settings(deadline=None)
@given(TEXTS)
def test_hash_words_matches_scalar_reference(texts):
    words = hash_words(pa.array(texts))
    expected = [split_text(lower(text)) for text in texts]
    assert words.per_text.tolist() == [len(text_words) for text_words in expected]
    assert words.hashes[words.positions].tolist() == [
        xxhash.xxh3_64_intdigest(w.encode()) for w in sum(expected, [])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_batch_slicing_preserves_texts_and_order(texts):
    slices = slice_text_batches([pa.record_batch({"text": texts})], size=4)
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
