"""Loader for byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from blockweir.errors import ConfigurationError

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ids, merge rules, and special tokens that are never split."""

    ids: dict[bytes, int]
    # One row of (left id, right id, merged id) per merge, ordered by rank.
    merges: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a vocabulary from ``path``, which defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "give the path of a vocabulary, or set TOKENIZER_DIR"
            )
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ConfigurationError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = spec["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in ids.items()
            },
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                np.int32,
            ).reshape(-1, 3),
            {token["content"].encode(): token["id"] for token in spec["added_tokens"]},
        )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points back to bytes. Non-printable bytes are encoded starting at U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=0x100))
