"""Byte-level BPE tokens inside Spark tasks."""

from __future__ import annotations

import base64
import functools

import numpy as np
import tiktoken

# The special token of the 50k byte-level vocabularies; rank files leave it out.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
# The split pattern that belongs to the 50k byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def encoder(ranks_path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file and the number of bytes of each of its ids; read once per Python worker."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(END_OF_TEXT_ID + 1, np.int64)
    sizes[END_OF_TEXT_ID] = len(END_OF_TEXT)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID}), sizes


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text; the special token's own string gives its id."""
    return encoding.encode_to_numpy(text or "", allowed_special="all")
