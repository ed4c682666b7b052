"""Unigram models: ids equal those of the original library, also where several encodings score the same."""

import random
import struct

import pytest
import sentencepiece

from staylens.llm.sentencepieces import PieceCoder


def entry(number: int, value: bytes) -> bytes:
    return bytes([number << 3 | 2, len(value)]) + value


def small_model(byte_fallback: bool) -> bytes:
    """A made-up model whose longer pieces score as much as their parts, so that ties are common."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{b:02X}>", -9.0, 6) for b in range(256)] if byte_fallback else []
    pieces += [(p, -1.1 * len(p), 1) for p in ("▁", "a", "b", "c", "ab", "ba", "bc", "▁a", "▁ab", "aba", "cab")]
    data = b"".join(entry(1, entry(1, p.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))
                    for p, score, kind in pieces)
    trainer = bytes([0x18, 1]) + (bytes([0x98, 0x02, 1]) if byte_fallback else b"")
    return data + entry(2, trainer) + entry(3, entry(1, b"identity") + bytes([0x18, 1, 0x20, 0]))


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_tied_encodings_follow_the_original(byte_fallback):
    data = small_model(byte_fallback)
    coder, original = PieceCoder(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc dé", (5, 5, 4, 3, 0.2, 0.2), k=rng.randrange(60))) for _ in range(500)]
    assert [ids.tolist() for ids in coder.encode(texts)] == original.encode(texts)
    if byte_fallback:
        assert coder.decode(coder.encode(texts)) == texts


def test_another_difference_is_an_error():
    coder = PieceCoder(small_model(True))
    coder.original = sentencepiece.SentencePieceProcessor(model_proto=small_model(False))
    with pytest.raises(ValueError, match="differs"):
        coder.encode(["abc"])
