"""Byte-level BPE ids from a vocabulary file of the ``tokenizers`` library.

The ids are those of ``tokenizers`` for the same file. The merging itself runs
in ``tiktoken``, which takes the same ranks and is several times faster here.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as ``SPLIT`` knows it, in runs so long that its look-ahead could run out of stack.
LONG = 100_000
LONG_SPACE = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG},}}")
DEFAULT_FILE = "byte_bpe_50k.json"


def vocabulary_bytes(path: str | None = None) -> bytes:
    """The vocabulary file, by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoder(vocabulary: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """An encoder for the vocabulary; names of special tokens in a text are plain text."""
    described = json.loads(vocabulary)
    special = {token["content"] for token in described.get("added_tokens", [])}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in described["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, vocabulary: bytes) -> np.ndarray:
    """The ids of one whole text; null gives none.

    A very long run of white space is merged apart from the text around it. As
    in ``SPLIT``, its last character goes with what follows.
    """
    text, encoding, ids, start = text or "", encoder(vocabulary), [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start : run.start()])
        ids += encoder(vocabulary, r"\s+").encode_ordinary(text[run.start() : end])
        start = end
    return np.array(ids + encoding.encode_ordinary(text[start:]), dtype="<u4")
