"""Token ids against the vocabulary's own library, exact round trips and counts by section."""

import hashlib
import os
import random
import tracemalloc

import pytest
from tokenizers import Tokenizer

from carelake.llm import bpe, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a  b", "it's we'll 'sx ''s\n\n x", "a <|endoftext|> b", "aaaa aaaaa", "\t\tx ",
       "naïve 日本語 🙂 x", "l'été\r\n 12 345%%%", "x" * 3000, "ab " * 5000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_equals_the_library_on_random_strings(library):
    rng = random.Random(2)
    signs = "aA's t\n\r\t  1２é'´日 \x85\x00re'll🙂́"
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(2000)]
    encoder = bpe.Encoder(bpe.read_vocabulary(VOCABULARY))
    tokens, bounds = encoder.tokens(encoder.encode(texts))
    for text, a, b, own in zip(texts, bounds, bounds[1:],
                               library.encode_batch(texts, add_special_tokens=False)):
        assert tokens[a:b].tolist() == own.ids
        assert encoder.decode(tokens[a:b].tolist()) == text


def thue_morse(letters, turns=10):
    """A regular word that polynomial hashes don't tell from the one with both letters swapped."""
    word, other = letters
    for _ in range(turns):
        word, other = word + other, other + word
    return word


def test_regular_words_are_told_apart(library):
    words = [thue_morse("ab"), thue_morse("ba")]
    for texts in ([" ".join(words)], words):
        encoder = bpe.Encoder(bpe.read_vocabulary(VOCABULARY))
        for text in texts:
            tokens, _ = encoder.tokens(encoder.encode([text]))
            assert tokens.tolist() == library.encode(text, add_special_tokens=False).ids
            assert encoder.decode(tokens.tolist()) == text


def test_memory_stays_small_however_many_texts_come_at_once():
    encoder = bpe.Encoder(bpe.read_vocabulary(VOCABULARY))
    rng = random.Random(5)
    texts = [" ".join(f"{rng.randrange(40_000):x}" for _ in range(2_000)) for _ in range(400)]
    tracemalloc.start()
    try:
        for group in bpe.text_groups(texts):
            encoder.tokens(encoder.encode(group))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 40 << 20


def test_columns_round_trip_and_digests(spark, library):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, None, "a"])] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = bpe.encode_documents(docs, VOCABULARY)
    decoded = bpe.decode_documents(encoded, VOCABULARY).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in decoded if r.doc_id is not None) \
        == [(False, i, t or "") for i, t, _ in rows[:-1]]
    for r in bpe.round_trip_digests(docs, VOCABULARY).collect():
        text = rows[-1 if r.doc_id is None else r.doc_id][1] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.round_trip_digests(docs.limit(0), VOCABULARY).count() == 0


def test_section_counts_match_token_offsets(spark, library):
    rows = [(0, "Title é", "one two\n\n\nthree 日本\n x"), (1, None, "a\nb"), (2, "", None),
            (3, "only", ""), (4, "t", "\n\n"), (4, "t", "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, title string, text string")
    got = token_counts.count_tokens(docs, VOCABULARY, ["title", "text"]).collect()
    assert len(got) == len(rows)
    for r in got:
        joined = "\n".join(v for v in rows[r.doc_id][1:] if v)
        encoded = library.encode(joined, add_special_tokens=False)
        assert r.n_tokens == len(encoded.ids) == sum(s.n_tokens for s in r.sections)
        for s in r.sections:
            begins = [max(a, 0) for (a, _), t in zip(encoded.offsets, encoded.tokens)]
            blank = [t.startswith(("Ġ", "Ċ")) and joined[a:a + 1] not in " \n"
                     for a, t in zip(begins, encoded.tokens)]
            begins = [a - b for a, b in zip(begins, blank)]
            assert s.n_tokens == sum(s.start <= a < s.end for a in begins), (joined, s)
