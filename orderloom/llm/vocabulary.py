"""Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges as (left, right, merged) ids in rank order, and special token ids."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]

    @property
    def specials(self) -> list[str]:
        """The special token strings in matching order, longest first."""
        return sorted(self.special_ids, key=len, reverse=True)


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes encode as themselves, the rest in order from U+0100."""
    printable = [
        byte
        for byte in range(256)
        if chr(byte).isprintable() and not chr(byte).isspace()
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), spec.get("normalizer"))
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.

    Only the driver needs the file. Raises ``ValueError`` if the tokenizer has a normalizer, a different pre-tokenizer
    or other options that would change its token ids.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")

    ids = spec["model"]["vocab"]
    byte_decoder = _unicode_to_bytes()
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    bytes_by_id = {
        ids[token]: bytes(map(byte_decoder.get, token))
        for token in ids.keys() - special_ids.keys()
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    return Vocabulary(
        tokens=[
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ],
        byte_ids=[ids[char] for char in sorted(byte_decoder, key=byte_decoder.get)],
        merges=[(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        special_ids=special_ids,
    )
