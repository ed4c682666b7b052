"""Encoding and decoding with a SentencePiece model, run by the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores and normaliser are read
here and rebuilt as a tokenizer that encodes whole batches on several threads.
Both model kinds are supported: unigram models keep their scores, and the merges
of pair-encoding models follow from them.
"""

from __future__ import annotations

import math
import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from staylens.llm.text import read_documents
from staylens.llm.word_hashes import slices

SPACE = "▁"  # the mark that stands for a space inside pieces
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, PAIRS = 1, 2
MODEL_FILE = "piece_bpe_32k.model"
# Appended to a model file, these normaliser settings (no character map, no prefix, all spaces kept)
# replace its own: the original library then takes normalised chunks as they are.
AS_IS = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
DIFFERENT = "the rebuilt tokenizer differs from the model on {!r}"


@dataclass
class PieceModel:
    """What the model file says; defaults are those of the format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield tag >> 3, data[at:at + size]
        at += size


def read_model(data: bytes) -> PieceModel:
    """Parse the content of a ``.model`` file."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def merges_of(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the joined piece first."""
    ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [(-pieces[i][1], i, ids[piece[:k]], ids[piece[k:]], piece[:k], piece[k:])
             for piece, i in ids.items() for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The equivalent tokenizer.

    Text is cut before each run of spaces, which is safe because no piece
    has a space mark after another character.
    """
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback))
    else:
        vocabulary = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        tokenizer = Tokenizer(models.BPE(vocabulary, merges_of(model.pieces), unk_token=model.pieces[unknown][0],
                                         fuse_unk=True, byte_fallback=model.byte_fallback))
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in piece.lstrip(SPACE) for piece, _, _ in model.pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(CHUNK.pattern), "isolated")
    own = [AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
        decoders.Strip(" ", int(model.dummy_prefix), 0)])
    return tokenizer


class PieceCoder:
    """Encodes and decodes batches of texts with one model.

    Texts are cut into chunks that the model never joins.  Most chunks recur, so only
    new ones are encoded, all at once and on as many threads as the library
    is given.  Each new chunk is also encoded by the original library, and a
    difference is an error.  Unigram models are compared by whole texts: where
    several encodings score the same, rounding over the whole text decides, so
    the original's choice is taken.
    """

    KNOWN_CHUNKS = 200_000  # bounds the memory for remembered chunks
    GROUP = 500

    def __init__(self, data: bytes):
        model = read_model(data)
        self.whole = build_tokenizer(model)
        plain = not model.charsmap and not model.squeeze_spaces
        self.prefix = SPACE if model.dummy_prefix else ""
        self.normalize = self._only_spaces if plain else self.whole.normalizer.normalize_str
        self.cut = CHUNK.findall if self.whole.pre_tokenizer else lambda text: [text]
        self.chunks = Tokenizer.from_str(self.whole.to_str())
        self.chunks.normalizer = normalizers.Sequence([])
        self.scores = np.array([score for _, score, _ in model.pieces]) if model.kind == UNIGRAM else None
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data + (AS_IS if self.scores is None else b""))
        self.known: dict[str, bytes] = {}  # the ids as 32-bit integers
        self.bytes_of = {i: bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(SPACE, " ").encode()
                         for i, (piece, _, kind) in enumerate(model.pieces)}

    def _only_spaces(self, text: str) -> str:
        """What the normalizer does for a model without a character map, at a fraction of its cost."""
        return self.prefix + text.replace(" ", SPACE) if text else ""

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        split = [self.cut(self.normalize(t)) for t in texts]
        coded = [list(map(self.known.get, own)) for own in split]
        gaps = [[i for i, found in enumerate(own) if found is None] for own in coded]
        new = list({own[i] for own, missing in zip(split, gaps) for i in missing})
        fresh = self._encode_chunks(new)
        for own, missing, found in zip(split, gaps, coded):
            for i in missing:
                found[i] = fresh[own[i]]
        if len(self.known) < self.KNOWN_CHUNKS:  # frequent chunks come early, so the first ones stay
            self.known |= fresh
        ids = [np.frombuffer(b"".join(found), np.int32) for found in coded]
        return ids if self.scores is None else list(map(self._settled, texts, ids, self.original.encode(texts, num_threads=1)))

    def _settled(self, text: str, ids: np.ndarray, want: list[int]) -> np.ndarray:
        """The original's ids, if they score the same."""
        wanted = np.array(want, np.int32)
        if not math.isclose(self.scores[ids].sum(), self.scores[wanted].sum(), rel_tol=1e-5):
            raise ValueError(DIFFERENT.format(text[:80]))
        return wanted

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of each chunk.  The library gets chunks as words of larger inputs, which costs it less than single ones."""
        groups = [chunks[i:i + self.GROUP] for i in range(0, len(chunks), self.GROUP)]
        found = {}
        for group, encoding in zip(groups, self.chunks.encode_batch(
                groups, is_pretokenized=True, add_special_tokens=False)):
            ends = 4 * np.searchsorted(encoding.word_ids, np.arange(len(group) + 1))
            ids, ends = np.array(encoding.ids, np.int32).tobytes(), ends.tolist()
            found |= {chunk: ids[begin:end] for chunk, begin, end in zip(group, ends, ends[1:])}
            if self.scores is None:
                for chunk, want in zip(group, self.original.encode(group, num_threads=1)):
                    if found[chunk] != array("i", want).tobytes():
                        raise ValueError(DIFFERENT.format(chunk[:80]))
        return found

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each sequence of ids."""
        return [self._decode(own.tolist()) for own in ids]

    def _decode(self, ids: list[int]) -> str:
        """Joins the bytes of the pieces; the library mends ids that are unknown or make no valid text."""
        try:
            text = b"".join(map(self.bytes_of.__getitem__, ids)).decode()
        except (KeyError, UnicodeDecodeError):
            return self.whole.decode(ids, skip_special_tokens=False)
        return text.removeprefix(" ") if self.prefix else text


@lru_cache(maxsize=1)
def coder_for(data: bytes) -> PieceCoder:
    """The coder of a model, kept with its known chunks for later tasks of the same process."""
    return PieceCoder(data)


def check_parity(coder: PieceCoder, data: bytes, texts: list[str]) -> None:
    """Fail if any text is encoded differently from the original library."""
    original = sentencepiece.SentencePieceProcessor(model_proto=data).encode(texts, num_threads=1)
    for text, ids, want in zip(texts, coder.encode(texts), original):
        if ids.tolist() != want:
            raise ValueError(DIFFERENT.format(text[:80]))


def encode_documents(docs: DataFrame, model_file: str, parity_texts: int = 100, threads: int = 2) -> DataFrame:
    """(doc_id, ids, round_trip) for every document.

    ``round_trip`` tells whether decoding the ids gives the text back; it is
    false for texts that hold the space mark itself.  A null text has null
    ids.  Every new chunk of text is compared with the original library; every task
    also compares ``parity_texts`` whole texts, which checks the normaliser.  A
    difference fails the task.  ``threads`` is the number of threads that encode
    a task's batches.
    """
    with open(model_file, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["RAYON_NUM_THREADS"] = str(threads)  # read when the library starts its threads
        coder, checked = coder_for(data), False
        for batch in batches:
            if not checked:
                check_parity(coder, data, batch["text"].dropna().head(parity_texts).tolist())
                checked = True
            for part in slices(batch["text"].str.len().fillna(0).tolist()):
                rows = batch.iloc[part]
                texts = rows["text"].dropna().tolist()
                ids = coder.encode(texts)
                coded = iter(zip(ids, [text == back for text, back in zip(texts, coder.decode(ids))]))
                pairs = [next(coded) if known else (None, None) for known in rows["text"].notna()]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "ids": [i for i, _ in pairs],
                                    "round_trip": [same for _, same in pairs]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, round_trip boolean")


def decode_documents(tokens: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give a null text."""
    with open(model_file, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = coder_for(data)
        for batch in batches:
            texts = iter(coder.decode([i for i in batch["ids"] if i is not None]))
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "text": [None if i is None else next(texts) for i in batch["ids"]]})

    return tokens.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")


def run_sentencepieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of every document, with the model in the folder that ``TOKENIZER_DIR`` names."""
    encoded = encode_documents(read_documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "round_trip")
