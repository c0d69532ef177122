import struct

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from newsloom.llm import bpe, jobs
from newsloom.llm.batches import BoundedCache, Texts, cut
from newsloom.llm.pretokenizer import Pretokenizer
from tests.llm import plain
from tests.llm.samples import make_documents_df, in_order, rows

TRICKY_TEXTS = st.lists(
    st.text("'strevmldS \n\t1.é \x1c한😀²", max_size=12), max_size=20
)


@pytest.fixture(scope="module")
def library():
    return plain.build_tiktoken_encoding()


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


def encode(texts: list[str], cache: BoundedCache | None = None) -> list[list[int]]:
    vocabulary = jobs.load_byte_vocabulary()
    batch = Texts.of(pa.array(texts, pa.string()))
    return vocabulary.encode(batch, cache or BoundedCache(vocabulary.merge))[
        0
    ].to_pylist()


@settings(max_examples=300)
@given(TRICKY_TEXTS)
def test_pretokenizer_matches_split_pattern(pretokenizer, texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    expected = [
        m.encode() for text in texts for m in regex.findall(plain.SPLIT_PATTERN, text)
    ]
    assert cut(batch.raw, pretokenizer.boundaries(batch)).to_pylist() == expected


@given(st.lists(st.text(max_size=40), max_size=10))
def test_encoding_matches_tiktoken(library, texts):
    assert encode(texts) == [library.encode_ordinary(text) for text in texts]


def test_long_pretokens_and_tied_pairs_merge_left_to_right(library):
    texts = [
        unit * n
        for unit in ("a", "ab", " ", "한", "=")
        for n in (3, 21, 22, 64, 65, 3001)
    ]
    assert encode(texts) == [library.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("block", [1, 7, 50])
def test_long_pretoken_encoding_is_independent_of_block_size(
    library, corpus, monkeypatch, block
):
    monkeypatch.setattr(bpe, "_HEAP_BYTES", block)
    texts = ["".join(filter(str.isalpha, text)) for _, text in corpus[:10]]
    texts += [unit * 301 for unit in ("a", "ab", " ", "한", "=", "-=")]
    assert encode(texts) == [library.encode_ordinary(text) for text in texts]


def test_full_cache_does_not_affect_encoding(library, corpus):
    cache = BoundedCache(jobs.load_byte_vocabulary().merge, max_bytes=2000)
    for _, text in corpus[:20]:
        assert encode([text], cache) == [library.encode_ordinary(text)]


def test_edge_cases_round_trip_with_correct_offsets(spark, docs, library):
    vocabulary = jobs.load_byte_vocabulary()
    encoded_df = bpe.encode(make_documents_df(spark, docs), vocabulary)
    decoded_df = encoded_df.withColumn("back", bpe.decode(col("token_ids"), vocabulary))
    actual = rows(
        decoded_df, "doc_id", "text", "token_ids", "token_offsets", "back", "extra"
    )
    assert [row[:2] for row in actual] == in_order(docs)
    for _, text, ids, offsets, decoded, _ in actual:
        assert (
            ids == library.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )
        pieces = [decoded[a:b] for a, b in zip(offsets, [*offsets[1:], len(decoded)])]
        assert pieces == library.decode_tokens_bytes(ids)


def test_rejects_incomplete_vocabulary_and_unknown_token_id():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.ByteBpe({b"a": 0})
    sparse_vocabulary = bpe.ByteBpe({bytes([byte]): 2 * byte for byte in range(256)})
    with pytest.raises(ValueError, match="lacks"):
        sparse_vocabulary.decode(pa.array([[1]]))


def test_job_hashes_token_ids_and_decoded_text(spark, corpus_dir, corpus, library):
    encoded = [(doc_id, text, library.encode_ordinary(text)) for doc_id, text in corpus]
    assert rows(jobs.token_round_trip(spark, corpus_dir)) == in_order(
        (
            doc_id,
            len(ids),
            plain.sha256(struct.pack(f"<{len(ids)}I", *ids)),
            plain.sha256(text),
        )
        for doc_id, text, ids in encoded
    )
