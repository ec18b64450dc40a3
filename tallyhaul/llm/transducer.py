"""Streaming BPE encoding and decoding, with bounded memory use regardless of the input.

Token IDs are packed as little-endian int32 bytes, which are cheap to cache and concatenate.
"""

import codecs
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex

from tallyhaul.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<i4")

_CHUNK_SIZE = 2**16
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_LENGTH = 48

# For words up to this many bytes, a linear scan for the next merge is faster than a priority queue.
_MAX_SEARCH_LENGTH = 48

# Trailing characters of a partial word to buffer so that the regex resumes it as the same word type.
# No contraction is longer than this, so contractions are never split.
_CONTEXT_LENGTH = 3


class WordMerger:
    """Applies BPE merges to one word at a time. A word may arrive in any number of chunks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        # Sized so that the first token of a full window is always followed by enough lookahead.
        self._window = 2 * vocabulary.lookahead + max(map(len, vocabulary.tokens))
        self.pending = b""

    def feed(self, chunk: bytes) -> bytes:
        """Consume a non-final chunk of the word and return the IDs that can no longer change."""
        vocabulary, ids = self._vocabulary, []
        data, start = self.pending + chunk, 0
        while len(data) - start >= self._window:
            stable_end = start + self._window - vocabulary.lookahead
            symbols = [
                vocabulary.byte_ids[byte] for byte in data[start : start + self._window]
            ]
            for token in self._merge(symbols):
                if start + len(vocabulary.tokens[token]) > stable_end:
                    break
                ids.append(token)
                start += len(vocabulary.tokens[token])
        self.pending = data[start:]
        return _pack_ids(ids)

    def finish(self, chunk: bytes) -> bytes:
        """Consume the final chunk of the word and return its remaining IDs."""
        stable_ids = b""
        if self.pending or len(chunk) > self._window:
            stable_ids = self.feed(chunk[:-1])
            chunk, self.pending = self.pending + chunk[-1:], b""
        byte_ids = self._vocabulary.byte_ids
        symbols = [byte_ids[byte] for byte in chunk]
        symbols[-1] = self._vocabulary.last_byte_ids[chunk[-1]]
        return stable_ids + _pack_ids(self._merge(symbols))

    def _merge(self, ids: list[int]) -> list[int]:
        if len(ids) > _MAX_SEARCH_LENGTH:
            return self._merge_by_queue(ids)
        merge_ranks = self._vocabulary.ranks
        merged_ids = self._vocabulary.merged
        no_merge = len(merged_ids)
        ranks = [
            merge_ranks[left].get(right, no_merge) for left, right in zip(ids, ids[1:])
        ]
        while ranks and (rank := min(ranks)) != no_merge:
            i = ranks.index(rank)
            ids[i] = token = merged_ids[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merge_ranks[ids[i - 1]].get(token, no_merge)
            if i < len(ranks):
                ranks[i] = merge_ranks[token].get(ids[i + 1], no_merge)
        return ids

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        """Merge using a priority queue and a doubly linked list. Removed symbols become None."""
        merge_ranks = self._vocabulary.ranks
        merged_ids = self._vocabulary.merged
        ids, no_merge = [*symbols, None], len(merged_ids)
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(ids)))

        def get_rank(i: int) -> int:
            return (
                no_merge
                if ids[i] is None
                else merge_ranks[ids[i]].get(ids[next_idx[i]], no_merge)
            )

        heapify(queue := [(get_rank(i), i) for i in range(len(symbols))])
        while queue[0][0] != no_merge:
            rank, i = heappop(queue)
            if rank == get_rank(i):
                ids[i], ids[next_idx[i]] = merged_ids[rank], None
                next_idx[i] = next_idx[next_idx[i]]
                prev_idx[next_idx[i]] = i
                for changed_idx in prev_idx[i], i:
                    heappush(queue, (get_rank(changed_idx), changed_idx))
        return [token for token in ids if token is not None]


class _WordCache(dict[str, bytes]):
    """Caches token IDs for text segments made up of complete words.

    When full, it evicts the newest half of its entries, since frequent words tend to be seen first.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._words_of = regex.compile(vocabulary.pattern).findall
        self._encode_word = WordMerger(vocabulary).finish

    def __missing__(self, segment: str) -> bytes:
        if segment.isalpha() or (words := self._words_of(segment)) == [segment]:
            ids = self._encode_word(segment.encode())
        else:
            ids = b"".join(map(self.__getitem__, words))
        if len(segment) <= _MAX_CACHED_LENGTH:
            if len(self) >= _WORD_CACHE_SIZE:
                for _ in range(_WORD_CACHE_SIZE // 2):
                    self.popitem()
            self[segment] = ids
        return ids


# Reuse the word cache across tasks on the same worker.
_get_word_cache = lru_cache(maxsize=1)(_WordCache)


class Encoder:
    """Incrementally encodes texts to token IDs. The output does not depend on chunk boundaries.

    Between chunks, it buffers only what the next chunk could change: a partial special token, a
    letter with its combining marks, and the tail of a partial word within the lookahead.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words_of = regex.compile(vocabulary.pattern).findall
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._cache = _get_word_cache(vocabulary)
        self._merger = WordMerger(vocabulary)
        self._unread = self._unsplit = ""

    @property
    def held(self) -> int:
        """The number of characters and bytes currently buffered."""
        return len(self._unread) + len(self._unsplit) + len(self._merger.pending)

    def encode(self, text: str) -> Iterator[bytes]:
        """Encode a complete text, yielding its token IDs in chunks."""
        for start in range(0, len(text), _CHUNK_SIZE):
            yield self.feed(
                text[start : start + _CHUNK_SIZE], last=start + _CHUNK_SIZE >= len(text)
            )

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Consume a chunk and return the finalized IDs. `last` flushes and resets the encoder."""
        parts = self._specials.split(self._unread + chunk)
        ids = []
        for plain, special in zip(parts[::2], parts[1::2]):
            ids += self._feed_plain(plain, True), _pack_ids(
                [self._vocabulary.specials[special]]
            )
        tail = parts[-1]
        boundary = (
            len(tail)
            if last
            else _find_safe_boundary(tail, len(tail) - self._longest_special)
        )
        self._unread = tail[boundary:]
        return b"".join([*ids, self._feed_plain(tail[:boundary], last)])

    def _feed_plain(self, plain: str, last: bool) -> bytes:
        text = self._unsplit + self._vocabulary.normalize(plain)
        ids = []
        if self._merger.pending:
            word = regex.match(self._vocabulary.pattern, text).group()
            if last or len(word) < len(text):
                ids.append(self._merger.finish(word.encode()))
                text = text[len(word) :]
        segments = []
        if self._vocabulary.drops_spaces:
            # str.split is much faster than the regex, which these segments need only on a cache miss.
            *segments, text = text.replace("\n", " ").split(" ")
        words, partial_word = self._words_of(text), ""
        if not last and words and text.endswith(words[-1]):
            partial_word = words.pop()
            if words[-1:] == ["'"] and len(partial_word) == 1 and text[-2] == "'":
                # The next chunk could complete a contraction such as 'll.
                partial_word = words.pop() + partial_word
        ids += map(self._cache.__getitem__, segments + words)
        ids.append(self._merger.feed(partial_word[:-_CONTEXT_LENGTH].encode()))
        self._unsplit = partial_word[-_CONTEXT_LENGTH:]
        return b"".join(ids)


class Decoder:
    """Incrementally decodes token IDs to text, skipping unknown IDs.

    It tracks whether a text has started and buffers up to three bytes of an incomplete character.
    Invalid UTF-8 is replaced with U+FFFD. If the tokenizer file defines no decoder, the output is
    the token strings joined by spaces, unless `restore_bytes` is set.
    """

    def __init__(self, vocabulary: Vocabulary, restore_bytes: bool = False) -> None:
        if restore_bytes or vocabulary.decodes_bytes:
            self._separator = b""
            pieces = vocabulary.token_bytes()
        else:
            self._separator = b" "
            pieces = [f" {token}".encode() for token in vocabulary.tokens]
        self._pieces = np.array(pieces, dtype=object)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Decode a complete sequence of token IDs, yielding the text in chunks."""
        for start in range(0, len(ids), _CHUNK_SIZE):
            yield self.feed(
                ids[start : start + _CHUNK_SIZE], last=start + _CHUNK_SIZE >= len(ids)
            )

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Consume IDs and return the completed characters. `last` flushes and resets the decoder."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._pieces))]
        data = b"".join(self._pieces[valid_ids].tolist())
        if not self._begun:
            data = data.removeprefix(self._separator)
        self._begun = not last and (self._begun or len(valid_ids) > 0)
        return self._characters.decode(data, last)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _find_safe_boundary(text: str, max_index: int) -> int:
    """Return the last index up to `max_index` that does not split a combining character sequence."""
    for i in range(max_index, 0, -1):
        is_combining_jamo = "\u1160" <= text[i] <= "\u11ff"
        if not (is_combining_jamo or unicodedata.category(text[i]).startswith("M")):
            return i
    return 0
