"""Packing of tokenized documents into fixed-length training sequences.

Documents keep their stored order. Inside each input partition the token stream is cut
into sequences by dynamic programming: a cut costs nothing after a document, a little
after a sentence and more elsewhere, and a sequence shorter than the maximum costs its
padding. The cheapest cut before each position lies in a sliding window, which a monotone
queue searches in constant time per position. Nothing is shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tablekit.llm.text import slices

SENTENCE_CUT = 2.0
WORD_CUT = 10.0
#: Distance in tokens between the cuts allowed inside sentences.
STRIDE = 32
#: Tokens cut at a time; bounds the memory of a task.
BLOCK_TOKENS = 1 << 19
CACHE_WORDS = 300_000


class WordTokens(dict):
    """Token ids of texts for a vocabulary whose tokens never span white space.

    Equal words have equal ids, so each is tokenized once and remembered, as little-endian
    unsigned 32-bit ids. The memory is emptied when it holds ``CACHE_WORDS`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.spell = self.tokenizer.model.tokenize
        self.words: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        # Byte-level vocabularies write each byte as one printable character: itself where
        # printable, the next free character from 256 on otherwise.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        free = iter(range(256, 512))
        self.letters = {b: b if b in printable else next(free) for b in range(256)}

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        """Ids of a text without spaces. Letters, with at most punctuation behind, go straight to
        the vocabulary's merges, which treat the two apart; all else takes the full path."""
        letters = chunk.rstrip(punctuation)
        word = letters.lower()
        if word.isalpha() and (word.isascii() or max(word) < "ɐ"):
            mark = chunk[len(letters) :]
            if mark not in self.marks:
                self.marks[mark] = self._plain(mark)
            ids = self.words.get(word)
            if ids is None:
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                ids = self.words[word] = array("I", [t.id for t in self.spell(spelled)]).tobytes()
            ids += self.marks[mark]
        else:
            ids = self._plain(chunk)
        self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        for memory in (self, self.words, self.marks):
            if len(memory) > CACHE_WORDS:
                memory.clear()
        return b"".join(b"".join(map(self.__getitem__, part.replace("\n", " ").split(" "))) for part in slices(text))

    def sentence_ends(self) -> np.ndarray:
        """Ids of the tokens that close a sentence."""
        vocabulary = self.tokenizer.get_vocab()
        return np.array([i for token, i in vocabulary.items() if re.fullmatch(r"[.!?]+(</w>)?", token)], dtype=np.int64)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, with its memory of words, shared by all tasks of a Python worker."""
    return WordTokens(path)


def cut_points(ends: np.ndarray, sentences: np.ndarray, n: int, length: int, final: bool) -> list[int]:
    """Positions that end the sequences of a stream of ``n`` tokens, at least cost.

    ``ends`` and ``sentences`` are the positions after documents and after sentences. When
    more tokens follow (``final`` is false), the last cut is the cheapest one within the
    last ``length`` tokens, and what lies behind it stays for the next call. At the end of
    the stream the remainder is cut into sequences whose lengths are powers of two.
    """
    price = np.full(n + 1, np.inf)
    price[::STRIDE] = WORD_CUT
    price[sentences] = SENTENCE_CUT
    price[ends] = 0.0
    at = np.flatnonzero(np.isfinite(price))
    spots, prices = at.tolist(), price[at].tolist()
    cost, back = [0.0] * len(spots), [0] * len(spots)
    # queue: (position, cost so far plus position, index), costs rising from left to right
    queue = deque([(0, 0.0, 0)])
    for k in range(1, len(spots)):
        here = spots[k]
        while queue[0][0] < here - length:
            queue.popleft()
        _, least, back[k] = queue[0]
        cost[k] = total = least + length - here + prices[k]
        total += here
        while queue and queue[-1][1] >= total:
            queue.pop()
        queue.append((here, total, k))
    # A stream's last partial sequence is not padded here, so it starts at the best cut.
    first = int(np.searchsorted(at, max(n - length + final, 0)))
    k = min(range(first, len(spots)), key=lambda i: (cost[i], -i))
    cuts = []
    while k:
        cuts.append(spots[k])
        k = back[k]
    cuts.reverse()
    if final:
        done = cuts[-1] if cuts else 0
        while done < n:
            done += 1 << ((n - done).bit_length() - 1)
            cuts.append(done)
    return cuts


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: the id column, ``start`` (the document's
    tokens before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before it in the sequence). Pieces
    of one sequence join without gaps, and each token lies in exactly one piece. Only the
    last few sequences of an input partition are much shorter than ``length``; their
    lengths are powers of two.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read, with
    a vocabulary that drops white space. A NULL text counts as empty; an empty text has
    only its end id. NULL and repeated ids are kept as they are; other columns are not
    read. An empty table gives no rows. ``sequence_id`` holds the input partition's number,
    so reruns over the same files agree.
    """
    source = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("__text"))
    schema = StructType(
        [
            StructField(id_col, source.schema[0].dataType),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
            StructField("doc_tokens", LongType()),
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    source = source.withColumn("__partition", F.spark_partition_id().cast(IntegerType()))
    return source.mapInArrow(_packer(tokenizer, length, end_id, schema.names), schema)


def _packer(tokenizer: str, length: int, end_id: int, names: list[str]):
    def fn(batches) -> Iterator:
        import pyarrow as pa

        words = word_tokens(tokenizer)
        closing = np.zeros(words.tokenizer.get_vocab_size() + 1, dtype=bool)
        closing[words.sentence_ends()] = True
        end = np.array([end_id], dtype="<u4").tobytes()
        pending, keys, totals, begins = [], [], [], []  # a document may begin before the kept tokens
        held, sequence, id_type = 0, 0, None

        def emit(final: bool):
            nonlocal pending, keys, totals, begins, held, sequence
            stream = b"".join(pending)
            tokens = np.frombuffer(stream, dtype="<u4")
            firsts, sizes = np.array(begins, dtype=np.int64), np.array(totals, dtype=np.int64)
            sentences = np.flatnonzero(closing[np.minimum(tokens, len(closing) - 1)]) + 1
            cuts = np.array(cut_points(firsts + sizes, sentences, len(tokens), length, final), dtype=np.int64)
            if not len(cuts):
                return None
            done = int(cuts[-1])
            opens = np.concatenate([[0], cuts[:-1]])
            edges = np.unique(np.concatenate([opens, firsts[(firsts > 0) & (firsts < done)]]))
            bounds = np.append(edges, done)
            owner = np.searchsorted(firsts, edges, side="right") - 1
            window = np.searchsorted(opens, edges, side="right") - 1
            buffer = pa.py_buffer(stream)
            ids = pa.Array.from_buffers(pa.binary(), len(edges), [None, pa.py_buffer((bounds * 4).astype(np.int32)), buffer])
            columns = [
                pa.array([keys[i] for i in owner], type=id_type),
                pa.array(edges - firsts[owner]),
                pa.array(np.diff(bounds)),
                ids,
                pa.array(sizes[owner]),
                pa.array(sequence + window),
                pa.array(edges - opens[window]),
            ]
            sequence += len(cuts)
            keep = int(np.searchsorted(firsts + sizes, done, side="right"))
            pending, held = [stream[done * 4 :]], len(tokens) - done
            keys, totals, begins = keys[keep:], totals[keep:], (firsts[keep:] - done).tolist()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            if id_type is None:
                id_type, sequence = batch.column(0).type, batch.column(2)[0].as_py() << 40
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = words.ids(text.as_py() or "") + end
                pending.append(ids)
                keys.append(key.as_py())
                totals.append(len(ids) // 4)
                begins.append(held)
                held += len(ids) // 4
                if held >= BLOCK_TOKENS and (out := emit(False)) is not None:
                    yield out
        if held and (out := emit(True)) is not None:
            yield out

    return fn
