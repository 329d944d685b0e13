"""Token ids and token bytes of public tokenizer files."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

# How byte-level vocabularies cut a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}


def _byte_of() -> dict[str, int]:
    """Vocabularies write a byte as the character of its code if that is
    printable, else as one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(path: str) -> dict[int, bytes]:
    """The bytes of each id of the byte-level vocabulary at ``path``, without
    special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special, byte_of = {token["content"] for token in spec.get("added_tokens", [])}, _byte_of()
    return {i: bytes(map(byte_of.get, token)) for token, i in spec["model"]["vocab"].items() if token not in special}


def load_tokenizer(path: str, *, special: bool = True) -> Callable[[str], np.ndarray]:
    """The ids of a text by the tokenizer file at ``path``, without added
    special tokens. Strings of special tokens inside a text give their ids,
    or are ordinary text if not ``special``.

    Byte-level vocabularies run in tiktoken, which gives the same ids in a
    quarter of the time; others in their own library. That also takes texts
    that tiktoken can't cut, such as a million blanks in a row.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    own = None

    def encode_slowly(text: str) -> np.ndarray:
        nonlocal own
        if own is None:
            from tokenizers import Tokenizer

            own = Tokenizer.from_file(path)
            own.encode_special_tokens = not special
        return np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)

    cut = {k: v for k, v in (spec.get("pre_tokenizer") or {}).items() if k != "use_regex" or not v}
    if spec.get("normalizer") is not None or spec["model"]["type"] != "BPE" or cut != _BYTE_LEVEL:
        return encode_slowly
    import tiktoken

    specials = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    ranks = {token: i for i, token in byte_level_tokens(path).items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=specials)
    allowed = "all" if special else set()

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()).astype(np.uint32, copy=False)
        except ValueError:
            return encode_slowly(text)

    return encode
