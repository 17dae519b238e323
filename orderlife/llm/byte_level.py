"""Encoding texts with a byte-level BPE vocabulary, fast enough for a whole corpus.

The vocabulary is a file of the ``tokenizers`` library; ``tiktoken`` encodes with it to the same ids in a fraction of the time.
"""

from __future__ import annotations

import json

import tiktoken

from orderlife.llm.token_counts import PRE_TOKEN


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable, else the next from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def read_pieces(path: str) -> dict[bytes, int]:
    """The id of each token's bytes, special tokens left out. Ids must follow the order of merges, as they do in such vocabularies."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    alphabet = byte_alphabet()
    return {bytes(alphabet[c] for c in name): i for name, i in model["model"]["vocab"].items() if name not in special}


def opened(sent: dict) -> tiktoken.Encoding:
    """The encoding of a broadcast ``{"pieces": read_pieces(...)}``; a worker process builds it once for all its tasks.

    Its ``encode_ordinary`` adds no special token and takes their names in a text as plain text.
    """
    if "encoding" not in sent:
        sent["encoding"] = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN.pattern, mergeable_ranks=sent["pieces"], special_tokens={})
    return sent["encoding"]
