"""Load a byte-level BPE vocabulary from a tokenizer.json file."""

import json
import os
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

# The two supported pre-tokenizer patterns for splitting text into words.
_WITHOUT_SPACES_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WITH_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_DROP_SPACES_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WITHOUT_SPACES_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_SPACES_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_COMPOSE = {"type": "NFC"}
_LOWER = {"type": "Lowercase"}


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables and settings for BPE encoding and decoding.

    Attributes:
        tokens: token string for each ID.
        specials: IDs of the special tokens, which are encoded as one token wherever they occur.
        byte_ids: ID of each byte within a word.
        last_byte_ids: ID of each byte at the end of a word.
        ranks: merge ranks, indexed by left ID and then by right ID.
        merged: ID produced by each merge, indexed by rank.
        lookahead: number of bytes of a word that must follow a token before it is final.
        drops_spaces: whether whitespace is dropped as a separator rather than kept in words.
        composes: whether text is normalized to NFC.
        lowers: whether text is lowercased.
        word_end: end-of-word suffix, if any.
        decodes_bytes: whether the file's decoder restores bytes rather than joining token strings.
    """

    tokens: list[str]
    specials: dict[str, int]
    byte_ids: list[int]
    last_byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    lookahead: int
    drops_spaces: bool
    composes: bool
    lowers: bool
    word_end: str
    decodes_bytes: bool

    @property
    def pattern(self) -> str:
        """The pre-tokenizer regex that matches a word."""
        return _WITHOUT_SPACES_PATTERN if self.drops_spaces else _WITH_SPACES_PATTERN

    def normalize(self, text: str) -> str:
        """Apply the configured normalization before pre-tokenization."""
        if self.composes:
            text = unicodedata.normalize("NFC", text)
        # Tokenizers lowercase each character independently, without Python's final-sigma rule.
        return text.replace("Σ", "σ").lower() if self.lowers else text

    def token_bytes(self) -> list[bytes]:
        """Return the bytes for each token ID, replacing the end-of-word suffix with a space."""
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}

        def decode_token(token: str) -> bytes:
            if token in self.specials:
                return token.encode()
            stem = token.removesuffix(self.word_end)
            return bytes(char_to_byte[char] for char in stem) + b" " * (stem != token)

        return [decode_token(token) for token in self.tokens]


def load_vocabulary(path: str | os.PathLike) -> Vocabulary:
    """Load a local tokenizer.json file. Raise ValueError for unsupported settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model, normalizers = config["model"], _get_pipeline_steps(
        config["normalizer"], "normalizers"
    )
    drops_spaces = _drops_spaces(
        _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    )
    if drops_spaces:
        normalizers = [
            step for step in normalizers if step != _COLLAPSE_SPACES_NORMALIZER
        ]
    _check_supported(config, normalizers)

    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_to_id = model["vocab"] | special_tokens
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    ranks = [{} for _ in range(max(id_to_token) + 1)]
    for rank, (left, right) in enumerate(merges):
        ranks[token_to_id[left]][token_to_id[right]] = rank
    word_end = model.get("end_of_word_suffix") or ""
    return Vocabulary(
        tokens=[id_to_token.get(token_id, "") for token_id in range(len(ranks))],
        specials=special_tokens,
        byte_ids=[token_to_id[char] for char in _bytes_to_unicode()],
        last_byte_ids=[token_to_id[char + word_end] for char in _bytes_to_unicode()],
        ranks=ranks,
        merged=[token_to_id[left + right] for left, right in merges],
        lookahead=compute_lookahead(merges),
        drops_spaces=drops_spaces,
        composes=_COMPOSE in normalizers,
        lowers=_LOWER in normalizers,
        word_end=word_end,
        decodes_bytes=config["decoder"] is not None,
    )


def compute_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return how many trailing bytes of a partial word may be retokenized as more input arrives.

    Merges are applied in list order. New input directly affects only whether the last token merges
    with it. The preceding token is affected only if a later merge joins it to a token that starts
    with the affected one, and so on to the left. The longest such chain bounds the lookahead
    (based on Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """
    lookaheads: dict[str, int] = {}
    merge_inputs: set[str] = set()
    for left, right in merges:
        if left + right in merge_inputs:
            raise ValueError(
                f"{left + right!r} is merged further before the list makes it"
            )
        merge_inputs.update((left, right))
        right_lookahead = max(
            lookaheads.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + right_lookahead)
    return max(lookaheads.values(), default=0)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    is_visible = [char.isprintable() and char != " " for char in map(chr, range(256))]
    return [chr(byte) if is_visible[byte] else next(substitutes) for byte in range(256)]


def _get_pipeline_steps(
    config: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return config.get(steps_key, [config]) if config else []


def _drops_spaces(steps: list[dict[str, Any]]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return False
        case [
            split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            if split == _DROP_SPACES_PRE_TOKENIZER:
                return True
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _check_supported(config: dict[str, Any], normalizers: list[dict[str, Any]]) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "model": model["type"] != "BPE" or any(model.get(option) for option in options),
        "normalizer": normalizers not in ([], [_COMPOSE], [_LOWER], [_COMPOSE, _LOWER]),
        "added tokens": any(
            token[flag] for token in config["added_tokens"] for flag in flags
        ),
        "decoder": decoder["type"] != "ByteLevel",
    }
    if sections := [
        section for section, is_unsupported in unsupported.items() if is_unsupported
    ]:
        raise ValueError(f"unsupported {', '.join(sections)}")
