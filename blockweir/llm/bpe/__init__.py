"""Byte-level byte-pair encoding and decoding with a given vocabulary."""

from blockweir.llm.bpe.codec import decode, decoded, encode
from blockweir.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "decode", "decoded", "encode"]
