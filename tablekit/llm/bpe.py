"""Byte-pair encoding and decoding of whole texts, as columns.

A word begins as a doubly linked list of byte symbols. The pairs of neighbours that the
vocabulary can merge wait in a priority queue by merge rank. Each merge unlinks one symbol
and queues the two new pairs; entries whose symbols have meanwhile changed are skipped. A word
of n bytes thus takes n log n steps, however long it is. Decoding joins the vocabulary's
strings.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablekit.llm.text import slices

#: Words remembered with their ids, and stretches between spaces, which cost less to work out
#: again. Each memory is emptied when it is full.
CACHE_WORDS, CACHE_CHUNKS = 400_000, 150_000
CACHE_CHARS = 64


def rank_lookups(pairs: list[tuple[int, int]], symbols: int) -> list[Callable[[int], int | None]]:
    """For each symbol, a function from its right neighbour to the rank of their merge, if there is one."""
    followers: dict[int, dict[int, int]] = {}
    for rank, (left, right) in enumerate(pairs):
        followers.setdefault(left, {})[right] = rank
    none: dict[int, int] = {}
    return [followers.get(left, none).get for left in range(symbols)]


def merge_symbols(symbols: list[int], ranks: list[Callable[[int], int | None]], merged: list[int]) -> list[int]:
    """Merge neighbours, least rank first and from left to right, until no pair can be merged.

    ``ranks`` comes from :func:`rank_lookups`; ``merged`` has the symbol that the merge of each rank makes.
    """
    # Entries are single integers: the rank, then the place of the left symbol in 32 bits.
    pairs = enumerate(zip(symbols, symbols[1:], strict=False))
    queue = [rank << 32 | at for at, (left, right) in pairs if (rank := ranks[left](right)) is not None]
    if not queue:
        return symbols
    heapify(queue)
    end = len(symbols)
    symbols, before, after = symbols[:], list(range(-1, end - 1)), list(range(1, end + 1))
    while queue:
        entry = heappop(queue)
        rank, at = entry >> 32, entry & 0xFFFFFFFF
        symbol, other = symbols[at], after[at]
        if symbol < 0 or other == end or ranks[symbol](symbols[other]) != rank:
            continue  # one of the two has been merged with another neighbour since
        symbols[at] = symbol = merged[rank]
        symbols[other] = -1
        after[at] = right = after[other]
        if right < end:
            before[right] = at
            if (rank := ranks[symbol](symbols[right])) is not None:
                heappush(queue, rank << 32 | at)
        left = before[at]
        if left >= 0 and (rank := ranks[symbols[left]](symbol)) is not None:
            heappush(queue, rank << 32 | left)
    return [s for s in symbols if s >= 0]


class BytePairs:
    """The codec of one ``tokenizers`` file with a byte-level BPE model.

    The file's own rules normalize a text and split it into words; merging, and joining
    strings again, happen here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, decoder = spec["model"], spec["decoder"]
        if model["type"] != "BPE" or model["unk_token"] or model["continuing_subword_prefix"] or model["ignore_merges"]:
            raise ValueError(f"{path} holds no plain byte-level BPE model")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        vocab = self.vocab = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = rank_lookups([(vocab[a], vocab[b]) for a, b in pairs], max(vocab.values()) + 1)
        self.merged = [vocab[a + b] for a, b in pairs]
        self.suffix = model["end_of_word_suffix"] or ""
        rules = Tokenizer.from_file(path)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest)) + ")") if longest else re.compile("(?!)")
        # A vocabulary that marks word ends drops white space. Otherwise a space belongs to the
        # word behind it, and only a space right after visible ASCII surely begins a word.
        self.drops_space = bool(self.suffix)
        self.chunk = re.compile(r".+?(?<=[!-~])(?= )|.+", re.DOTALL)
        # Letters with punctuation behind them are parted here where that gives what the rules give.
        probe = [word for word, _ in self.split(self.normalize("Ab" + punctuation))]
        self.plain = re.compile(f"[A-Za-z]+[{re.escape(punctuation)}]*" if probe == ["ab", punctuation] else "(?!)")
        self.chunks: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}

        names = {i: t for t, i in (vocab | self.special).items()}
        if decoder is None:
            self.between, self.strings = b" ", {i: t.encode() for i, t in names.items()}
        elif decoder["type"] == "ByteLevel":
            # Byte-level vocabularies write each byte as one printable character: itself where
            # printable, the next free character from 256 on otherwise.
            printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
            free = iter(range(256, 512))
            byte = {chr(b if b in printable else next(free)): b for b in range(256)}
            self.between = b""
            self.strings = {i: bytes(map(byte.__getitem__, t)) if i not in self.special.values() else t.encode() for i, t in names.items()}
        else:
            raise ValueError(f"{path} decodes by rules other than joining strings")

    def _word(self, word: str) -> bytes:
        """Ids of one word, spelled in the vocabulary's characters."""
        ids = self.words.get(word)
        if ids is None:
            symbols = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.suffix]]
            ids = array("I", merge_symbols(symbols, self.ranks, self.merged)).tobytes()
            if len(word) <= CACHE_CHARS:
                self.words[word] = ids
        return ids

    def _words(self, text: str) -> list[str]:
        """Words of a text by the file's rules."""
        if self.plain.fullmatch(text):
            letters = text.rstrip(punctuation)
            return [w for w in (letters.lower(), text[len(letters) :]) if w]
        return [word for word, _ in self.split(self.normalize(text))]

    def _chunk(self, text: str) -> bytes:
        ids = self.chunks.get(text)
        if ids is None:
            found = []
            for k, part in enumerate(self.special_pattern.split(text)):
                if k % 2:
                    found.append(array("I", [self.special[part]]).tobytes())
                elif part:
                    found += map(self._word, self._words(part))
            ids = b"".join(found)
            if len(text) <= CACHE_CHARS:
                self.chunks[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(self.chunks) > CACHE_CHUNKS:
            self.chunks = {"": b""}
        if len(self.words) > CACHE_WORDS:
            self.words = {}
        if not self.drops_space:
            return b"".join(map(self._chunk, self.chunk.findall(text)))
        known, found = self.chunks.get, []
        for part in slices(text):
            found += [ids if (ids := known(c)) is not None else self._chunk(c) for c in part.replace("\n", " ").split(" ")]
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        """The text of token ids, in UTF-8. Bytes that are no UTF-8 become replacement characters."""
        text = self.between.join(map(self.strings.__getitem__, memoryview(ids).cast("I")))
        return text if self.between else text.decode(errors="replace").encode()


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairs:
    """The codec of a file, with its memory of words, shared by all tasks of a Python worker."""
    return BytePairs(path)


def token_ids(text: Column, tokenizer: str) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers in one binary value.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read, with a
    byte-level BPE model. Special tokens written out in a text get their own ids; none are
    added. A NULL or empty text has no ids and gives an empty value. Texts are read whole.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = codec(tokenizer).encode
        for batch in batches:
            yield pa.array([encoded(t.as_py() or "") for t in batch], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def token_text(ids: Column, tokenizer: str) -> Column:
    """The text that token ids stand for, special tokens included; the reverse of :func:`token_ids`.

    Vocabularies without a decoder of their own give their strings with single spaces between
    them. NULL or empty ids give an empty text. An id outside the vocabulary is an error.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoded = codec(tokenizer).decode
        for batch in batches:
            yield pa.array([decoded(i.as_py() or b"") for i in batch], pa.binary()).cast(pa.string())

    return F.arrow_udf(decode, "string")(ids)
