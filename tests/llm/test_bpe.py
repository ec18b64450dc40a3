"""Test the streaming BPE encoder and decoder against the tokenizers library."""

import json
import random
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhaul.llm.bpe import decode_documents, encode_documents
from tallyhaul.llm.transducer import ID_TYPE, Decoder, Encoder
from tallyhaul.llm.vocabulary import load_vocabulary, compute_lookahead
from tests.llm.support import EDGE_CASE_DOCUMENTS, table
from tests.support import to_multiset

# Tokenizer edge cases: contractions, special tokens, combining marks, casing and whitespace.
TEXT_FRAGMENTS = [
    *[
        "'",
        "'",
        "s",
        "l",
        "ll",
        "r",
        "e",
        "the",
        "Tion",
        "7",
        "½",
        "!",
        "...",
        "_",
        "</w>",
    ],
    *["<|endoftext|>", "<|start", "oftext|>", "<|ENDOFTEXT|>", "́", "̣", "̸"],
    *["Σ", "İ", "ẞ", "Å", "ᄀ", "ᅡ", "ᆨ", "େ", "ା", "中", "🚚"],
    *[" ", " ", "  ", "\n", "\t", "\r", "\x00", "\x1c", "\x85", " ", " ", "​"],
]


@pytest.fixture(params=["word_bpe", "byte_bpe"])
def either(request):
    return request.getfixturevalue(request.param)


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(buffers):
    return np.frombuffer(b"".join(buffers), ID_TYPE).tolist()


def split_randomly(rng, sequence):
    split_points = sorted(
        rng.choices(range(len(sequence) + 1), k=rng.randrange(len(sequence) + 1))
    )
    return [
        sequence[start:stop]
        for start, stop in pairwise([0, *split_points, len(sequence)])
    ]


def encode_chunks(encoder, chunks):
    return unpack_token_ids([*map(encoder.feed, chunks), encoder.feed("", last=True)])


def test_encoding_matches_reference_for_any_chunking(either):
    encoder = Encoder(either[0])
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40)))
        expected = expected_ids(either[1], text)
        assert unpack_token_ids(encoder.encode(text)) == expected, text
        assert encode_chunks(encoder, split_randomly(rng, text)) == expected, text


@pytest.mark.parametrize("letters", ["a", "theansrio", "é中", "!'-", " ", " \n", "7"])
def test_encodes_very_long_word_in_constant_memory(either, letters):
    (vocabulary, tokenizer), buffers = either, []
    text = "".join(random.Random(2).choices(letters, k=20_000))
    encoder = Encoder(vocabulary)
    for start in range(0, len(text), 100):
        buffers.append(encoder.feed(text[start : start + 100]))
        assert encoder.held <= 2 * vocabulary.lookahead + 150
    assert unpack_token_ids([*buffers, encoder.feed("", last=True)]) == expected_ids(
        tokenizer, text
    )


def test_lookahead_follows_merge_chains_of_increasing_rank():
    assert compute_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    assert compute_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    with pytest.raises(ValueError, match="merged further before"):
        compute_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(12))
def test_lookahead_is_sufficient_for_small_random_merge_lists(
    tokenizer_folder, tmp_path, seed
):
    config = json.loads((tokenizer_folder / "byte_bpe_50k.json").read_text())
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    for _ in range(7):
        merges.append(
            rng.choice([p for p in product(tokens, tokens) if "".join(p) not in tokens])
        )
        tokens.append("".join(merges[-1]))
    base_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    token_to_id = {
        token: token_id for token_id, token in enumerate(base_tokens + tokens[3:])
    }
    config |= {
        "added_tokens": [],
        "model": config["model"] | {"vocab": token_to_id, "merges": merges},
    }
    (path := tmp_path / "small.json").write_text(json.dumps(config))
    encoder = Encoder(load_vocabulary(path))
    tokenizer = Tokenizer.from_file(str(path))
    for _ in range(40):
        text = "".join(rng.choices(tokens, k=150))
        assert encode_chunks(encoder, text) == expected_ids(tokenizer, text)


def test_decoding_matches_reference_for_any_chunking(either):
    (vocabulary, tokenizer), rng = either, random.Random(3)
    decoder = Decoder(vocabulary)
    id_pool = [*range(512), *vocabulary.specials.values(), 99_999]
    for _ in range(1000):
        ids = np.array(rng.choices(id_pool, k=rng.randrange(12)), int)
        chunks = [
            *map(decoder.feed, split_randomly(rng, ids)),
            decoder.feed(ids[:0], last=True),
        ]
        assert "".join(chunks) == tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_restore_bytes_decodes_word_bpe_to_readable_text(word_bpe):
    ids = np.array(expected_ids(word_bpe[1], "Größe: 中"))
    assert (
        "".join(Decoder(word_bpe[0], restore_bytes=True).decode(ids)) == "größe : 中 "
    )


def test_edge_case_documents_round_trip(documents, byte_bpe):
    vocabulary, tokenizer = byte_bpe
    decoded_df = decode_documents(
        encode_documents(documents(EDGE_CASE_DOCUMENTS), vocabulary), vocabulary
    )
    assert to_multiset(
        (row.doc_id, row.text, *row.ids) for row in decoded_df.collect()
    ) == to_multiset(
        (doc_id, text or "", *expected_ids(tokenizer, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert decode_documents(
        encode_documents(documents([]), vocabulary), vocabulary
    ).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark, byte_bpe):
    df = table(
        spark, [(1, None), (2, [None, 0, -1, 10**6, 1])], "doc_id long, ids array<int>"
    )
    assert to_multiset(decode_documents(df, byte_bpe[0]).drop("ids")) == to_multiset(
        [(1, ""), (2, '!"')]
    )


def test_rejects_unsupported_tokenizer_config(tokenizer_folder, tmp_path):
    config = json.loads((tokenizer_folder / "byte_bpe_50k.json").read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        load_vocabulary(tmp_path / "other.json")
