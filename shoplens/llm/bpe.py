"""Byte-pair encoding of whole columns by numpy merge rounds.

The distinct words of a batch lie side by side in one flat symbol array.  A
round looks up all neighbouring pairs by binary search in the sorted pair
keys, finds each word's lowest-ranked pair and merges it everywhere in that
word.  Words without a known pair leave the array, so rounds get shorter.
The ids equal those of the ``tokenizers`` library for vocabularies with word
ends, lower case and byte symbols.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from shoplens.llm.tokens import bounded_slices, filled_texts, gather_runs, id_bytes

_NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level BPE.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeTable:
    """A BPE vocabulary as sorted numpy arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        model = config["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.pattern = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.last = np.array([vocab[c + suffix] for c in byte_symbols()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        # A pair listed twice keeps its later rank, as in a map filled in order.
        order = np.lexsort((-np.arange(len(keys)), keys))
        order = order[np.concatenate([[True], np.diff(keys[order]) > 0])]
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        words = [""] * self.size
        for token, i in {**vocab, **self.special}.items():
            words[i] = token
        self.tokens = pa.array(words, pa.string())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or a huge number for pairs that never merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_RANK)


@lru_cache(maxsize=2)
def load_merges(path: str) -> MergeTable:
    return MergeTable(path)


def merge_words(words: list[str], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty words: all ids in one array, and ids per word."""
    if not words:
        return np.array([], np.int64), np.array([], np.int64)
    raw = [w.encode() for w in words]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    data = np.frombuffer(b"".join(raw), np.uint8)
    symbols = table.inner[data]
    ends = np.cumsum(sizes) - 1
    symbols[ends] = table.last[data[ends]]
    word = np.repeat(np.arange(len(raw)), sizes)
    rank = np.full(len(symbols), _NO_RANK)
    rank[:-1] = np.where(word[:-1] == word[1:], table.rank(symbols[:-1], symbols[1:]), _NO_RANK)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        count = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        open_ = np.repeat(best != _NO_RANK, count)
        if not open_.all():
            done.append((word[~open_], symbols[~open_]))
            best, count = best[best != _NO_RANK], count[best != _NO_RANK]
            symbols, word, rank = symbols[open_], word[open_], rank[open_]
            if not len(symbols):
                break
        chosen = rank == np.repeat(best, count)
        # In a run such as "aaa" the pairs overlap: take every other one.
        where = np.arange(len(chosen))
        run = np.maximum.accumulate(np.where(chosen, -1, where))
        chosen &= (where - run) % 2 == 1
        at = np.flatnonzero(chosen)
        symbols[at] = table.merged[rank[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, word, rank, changed = symbols[keep], word[keep], rank[keep], chosen[keep]
        # Only pairs that touch a merged symbol need a new rank.
        stale = changed.copy()
        stale[:-1] |= changed[1:]
        at = np.flatnonzero(stale)
        after = np.minimum(at + 1, len(symbols) - 1)
        same = (after > at) & (word[at] == word[after])
        rank[at] = np.where(same, table.rank(symbols[at], symbols[after]), _NO_RANK)
    owner = np.concatenate([w for w, _ in done])
    ids = np.concatenate([s for _, s in done])
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(raw))


def split_words(pieces: list[str], table: MergeTable) -> list[str]:
    """Normalise pieces and cut them into words; a line feed follows each piece.

    Lower case goes character by character, so a capital sigma never takes
    its word-final form.
    """
    words: list[str] = []
    for part in table.marks.split("\n".join(pieces) + "\n"):
        if part in table.special:
            words.append(part)
        else:
            text = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            words += table.pattern.findall(text)
    return words


def encode_column(texts: pa.Array, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode a string column: all ids in one array, and ids per text (null: none)."""
    pieces = pc.ascii_split_whitespace(filled_texts(texts))
    offsets = pieces.offsets.to_numpy()
    coded = pieces.flatten().dictionary_encode()
    words = pa.array(split_words(coded.dictionary.to_pylist(), table),
                     pa.large_string()).dictionary_encode()
    distinct, codes = words.dictionary.to_pylist(), words.indices.to_numpy()

    plain = np.array([w != "\n" and w not in table.special for w in distinct], bool)
    ids, counts = merge_words([w for w, p in zip(distinct, plain) if p], table)
    sizes = np.zeros(len(distinct), np.int64)
    sizes[plain] = counts
    starts = np.cumsum(sizes) - sizes
    for i, word in enumerate(distinct):
        if not plain[i] and word in table.special:
            starts[i], sizes[i] = len(ids), 1
            ids = np.append(ids, table.special[word])
    ids = gather_runs(ids, starts[codes], sizes[codes])

    breaks = np.flatnonzero(codes == distinct.index("\n")) if distinct else np.array([], int)
    ends = np.cumsum(sizes[codes])[breaks]
    piece_starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    which = coded.indices.to_numpy()
    per_piece = (ends - piece_starts)[which]
    flat = gather_runs(ids, piece_starts[which], per_piece)
    return flat, np.diff(np.concatenate([[0], np.cumsum(per_piece)])[offsets])


def decode_column(ids: np.ndarray, sizes: np.ndarray, table: MergeTable) -> pa.Array:
    """The tokens of each text joined by one space, for vocabularies without a decoder."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, table.tokens.take(pa.array(ids))), " ")


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` per row: token ids and the text they decode to.

    ``ids`` is binary, one little-endian unsigned 32-bit integer per token, as
    ``numpy.frombuffer(ids, "<u4")`` reads it.  Null and empty texts have no
    ids and decode to an empty text.  Rows are independent, so repeated ids
    and rows stay as they are, and other columns are ignored.
    """
    def encode(batches):
        table = load_merges(vocabulary)
        for batch in bounded_slices(batches, text_col):
            ids, sizes = encode_column(batch.column(text_col), table)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), id_bytes(ids, sizes), decode_column(ids, sizes, table)],
                [id_col, "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"{id_col} {kind}, ids binary, decoded string")
