"""A byte-level BPE tokenizer file as a fast encoder with the same token ids."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: The split pattern of byte-level pre-tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from 256 on, in order.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or (0xA1 <= b <= 0xFF and b != 0xAD)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder for a tokenizer file (JSON), kept for the life of the process.

    Raises ``ValueError`` for a file with steps beyond byte-level splitting and
    BPE merges in the order of their ids, since ids could then differ.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    vocab = {w: i for w, i in model["vocab"].items() if w not in added}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [vocab[a + b] for a, b in merges]
    plain = (model["type"] == "BPE" and not spec.get("normalizer") and not spec.get("post_processor")
             and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
             and split.get("use_regex", True) and made == sorted(made) and not model.get("ignore_merges")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])))
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte = byte_letters()
    ranks = {bytes(byte[c] for c in word): i for word, i in vocab.items()}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def encode(codec: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text; special tokens' strings in it become those tokens."""
    return codec.encode(text, allowed_special="all")
