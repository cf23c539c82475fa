"""Reading a byte-level BPE vocabulary from a `tokenizer.json`."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

from claimdock.llm.merges import MergeTransducer

# The two supported pre-tokenization patterns, as written in tokenizer files: one drops
# whitespace, the other keeps each word's leading space.
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_LEVEL_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class UnsupportedTokenizerError(ValueError):
    """Raised for a tokenizer configuration whose token ids the transducer cannot reproduce."""


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Data for encoding and decoding. Serialized with each task, so executors do not need the file."""

    transducer: MergeTransducer
    #: Pre-tokenization regex; each match is one word.
    word_pattern: str
    #: Whether text is NFC-normalized and lowercased, with whitespace removed.
    folds: bool
    #: Added tokens: strings that encode to a single token wherever they occur.
    added: dict[str, int]
    #: Each token's string in the file and its decoded bytes, by id. An end-of-word suffix decodes to a space.
    names: list[str]
    contents: list[bytes]
    #: Whether the file defines a byte-level decoder. Otherwise, decoding joins token names with spaces.
    has_decoder: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, raising `UnsupportedTokenizerError` for unsupported options."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model, normalizes = spec["model"], _folds(spec)
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    alphabet = _bytes_to_unicode()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}

    vocab_size = max([*ids.values(), *added_tokens.values()]) + 1
    names = [""] * vocab_size
    contents = [b""] * vocab_size
    sizes = [0] * vocab_size
    for name, token_id in (ids | added_tokens).items():
        stem = name.removesuffix(suffix)
        content = (
            name.encode()
            if name in added_tokens
            else bytes(map(char_to_byte.get, stem))
        )
        names[token_id], contents[token_id], sizes[token_id] = (
            name,
            content + b" " * (stem != name),
            len(content),
        )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    merge_ranks = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
    if any(
        merge_ranks.get(part, -1) >= rank
        for rank, rule in enumerate(rules)
        for part in rule[:2]
    ):
        raise UnsupportedTokenizerError(
            "a merge uses a token that a later merge makes, so no lookahead is known"
        )
    transducer = MergeTransducer(
        rules, sizes, [ids[c] for c in alphabet], [ids[c + suffix] for c in alphabet]
    )
    pattern = _BARE_WORD_PATTERN if normalizes else _SPACE_PREFIXED_WORD_PATTERN
    return Vocabulary(
        transducer,
        pattern,
        normalizes,
        added_tokens,
        names,
        contents,
        spec["decoder"] is not None,
    )


def _folds(spec: dict) -> bool:
    """Return whether the tokenizer normalizes text. Raise if it matches neither supported configuration."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])

    def matches_steps(*expected: dict) -> bool:
        return len(steps) == len(expected) and all(
            e.items() <= s.items() for e, s in zip(expected, steps)
        )

    is_standard_bpe = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (spec["decoder"] or _BYTE_LEVEL_PRE_TOKENIZER)["type"] == "ByteLevel"
        and all(map(_is_literal_token, spec["added_tokens"]))
    )
    if (
        is_standard_bpe
        and not spec["normalizer"]
        and matches_steps(_BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True})
    ):
        return False
    normalizers_match = (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
    if (
        is_standard_bpe
        and normalizers_match
        and matches_steps(
            _SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": False}
        )
    ):
        return True
    raise UnsupportedTokenizerError(
        "only byte-level BPE with one of the two standard word patterns is supported"
    )


def _is_literal_token(token: dict) -> bool:
    """Return whether an added token is matched verbatim and contains no delimiter used to split words."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(map(token.get, options)) and set(token["content"]).isdisjoint(" ,.")


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 onward."""
    unused_code_points = iter(range(256, 512))
    return [
        c if c.isprintable() and c != " " else chr(next(unused_code_points))
        for c in map(chr, range(256))
    ]
