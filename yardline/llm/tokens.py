"""Token ids of texts, from a folder of public tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 2


def tokenizer_folder() -> str:
    """The folder that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def byte_bpe_encoder(folder: str) -> Callable[[str], list[int]]:
    """Encode with the byte-level vocabulary of ``byte_bpe_50k``, as its tokenizer file does by default.

    The rank file holds the same vocabulary as the tokenizer file and encodes
    about five times as fast, but doesn't know the added tokens, such as
    ``<|endoftext|>``. Its pattern engine also gives up on some very long runs of
    white space. Texts with either go through the tokenizer file.
    """
    tokenizer_file = os.path.join(folder, "byte_bpe_50k.json")
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    with open(tokenizer_file, encoding="utf-8") as settings:
        added = [token["content"] for token in json.load(settings)["added_tokens"]]

    @lru_cache(maxsize=1)
    def exact() -> Tokenizer:
        return Tokenizer.from_file(tokenizer_file)

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or _has_long_space_run(text):
            return exact().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def _has_long_space_run(text: str, chunk: int = 5_000) -> bool:
    """Whether some run of white space has twice ``chunk`` characters (or nearly so)."""
    return len(text) >= 2 * chunk and any(text[i : i + chunk].isspace() for i in range(0, len(text), chunk))
