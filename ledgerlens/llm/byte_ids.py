"""Token ids of a byte-level tokenizer file, from tiktoken, which gives the same ids as the tokenizers library several times faster."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

from ledgerlens.llm.bpe import byte_letters

#: How a byte-level tokenizer splits texts into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes of each id of a byte-level tokenizer file, without its special tokens."""
    read = json.loads(definition)
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {token["content"] for token in read["added_tokens"]}
    return {i: bytes(value[letter] for letter in token) for token, i in read["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=2)
def encoding(definition: str) -> tiktoken.Encoding:
    """The encoding of a byte-level tokenizer file, whose merges must be numbered in order, as is usual.

    ``encode_ordinary`` takes special tokens in a text for text; ``encode_to_numpy`` with
    ``allowed_special="all"`` gives them their own ids, as the tokenizers library does.
    """
    read = json.loads(definition)
    vocabulary = read["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in read["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids don't follow the order of its merges")
    ranks = {data: i for i, data in token_bytes(definition).items()}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={token["content"]: token["id"] for token in read["added_tokens"]})
