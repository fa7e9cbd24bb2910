"""Encode whole Arrow columns of text with a ``tokenizers`` vocabulary file.

Words repeat, so each distinct space-separated piece of a batch is encoded
once by the library and its ids are copied to every place where it occurs.
The result equals encoding each text as a whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A white-space character before a space: the two may share one token, so a
#: text holding such a run is not cut into pieces.
_SPACE_RUN = (r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] ")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of vocabulary file ``name``, by default below ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in ``path`` with truncation and padding off, and whether spaces make tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, bool(tokenizer.encode(" ", add_special_tokens=False).ids)


def filled_texts(column: pa.Array) -> pa.Array:
    """A text column with empty texts for nulls, copied to start at its buffers' begin.

    Some Arrow string functions misplace the values of a slice.
    """
    whole = column.take(pa.array(np.arange(len(column))))
    return pc.fill_null(whole.cast(pa.large_string()), "")


def gather_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``values[starts[i]:starts[i] + sizes[i]]`` over all ``i``."""
    ends = np.cumsum(sizes)
    shift = np.repeat(starts - (ends - sizes), sizes)
    return values[shift + np.arange(len(shift))]


#: Pieces that a worker remembers between batches, with their ids.
KNOWN_PIECES = 300_000


@lru_cache(maxsize=2)
def _known_pieces(path: str) -> dict[str, bytes]:
    return {}


#: Joined texts in one call of the library, which holds all their tokens as objects.
CALL_GROUPS = 128


def _encode_new(tokenizer, texts: list[str], together: int) -> list[bytes]:
    """Ids of each text, encoding ``together`` texts in one call, parted by a special token."""
    marks = [(t.content, i) for i, t in tokenizer.get_added_tokens_decoder().items()
             if t.special and not (t.normalized or t.single_word or t.lstrip or t.rstrip)]
    mark, mark_id = marks[0] if marks else ("", -1)
    together = together if marks else 1
    groups = [texts[i:i + together] for i in range(0, len(texts), together)]
    calls = (groups[i:i + CALL_GROUPS] for i in range(0, len(groups), CALL_GROUPS))
    coded = (e for call in calls
             for e in tokenizer.encode_batch_fast([mark.join(g) for g in call], add_special_tokens=False))
    out: list[bytes] = []
    for group, e in zip(groups, coded):
        ids = np.array(e.ids, np.uint32)
        ends = [*np.flatnonzero(ids == mark_id).tolist(), len(ids)]
        if len(ends) == len(group):
            raw = ids.tobytes()
            out += [raw[4 * s:4 * e] for s, e in zip([0, *(e + 1 for e in ends)], ends)]
        else:
            # A text holds the special token itself.
            out += [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in group]
    return out


def _encode_each(tokenizer, texts: list[str], known: dict | None = None,
                 common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and each text's number of ids.

    Texts in ``known`` are not encoded again; new ones flagged in ``common``
    are added to it while there is room.  Ids are held as bytes, which take
    less memory than lists and no garbage collection.
    """
    if known is None:
        found = _encode_new(tokenizer, texts, 1)
    else:
        found = list(map(known.get, texts))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, _encode_new(tokenizer, [texts[i] for i in new], 64)):
            found[i] = ids
            if common[i] and len(known) < KNOWN_PIECES:
                known[texts[i]] = ids
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    return np.frombuffer(b"".join(found), np.uint32), sizes


#: Bytes of text that are encoded at once; each takes about thirty more meanwhile.
SLICE_BYTES = 8 << 20


def encode_column(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Encode a string column: all ids in one ``uint32`` array, and ids per text.

    A null text counts as empty and has no ids.
    """
    tokenizer, spaces = load_tokenizer(path)
    whole = pa.RecordBatch.from_arrays([filled_texts(texts)], ["text"])
    parts = [(np.array([], np.uint32), np.array([], np.int64))]
    for part in bounded_slices([whole], "text", SLICE_BYTES):
        parts.append(_encode_slice(tokenizer, filled_texts(part.column("text")), spaces, _known_pieces(path)))
    ids, sizes = zip(*parts)
    return np.concatenate(ids), np.concatenate(sizes)


def _encode_slice(tokenizer, texts: pa.Array, spaces: bool, known: dict) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts, through their pieces where the vocabulary allows it."""
    if not spaces:
        return _encode_pieces(tokenizer, texts, spaces, known)
    runs = pc.match_substring_regex(texts, _SPACE_RUN)
    flat, sizes = _encode_pieces(tokenizer, pc.if_else(runs, "", texts), spaces, known)
    if not pc.any(runs).as_py():
        return flat, sizes
    whole = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
    more, more_sizes = _encode_each(tokenizer, texts.take(pa.array(whole)).to_pylist())
    starts = np.cumsum(sizes) - sizes
    starts[whole] = len(flat) + np.cumsum(more_sizes) - more_sizes
    sizes[whole] = more_sizes
    return gather_runs(np.concatenate([flat, more]), starts, sizes), sizes


def _encode_pieces(tokenizer, texts: pa.Array, spaces: bool, known: dict) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts through their distinct space-separated pieces."""
    pieces = pc.split_pattern(texts, " ")
    offsets = pieces.offsets.to_numpy()
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    distinct = coded.dictionary.to_pylist()
    if spaces:
        # Only the first piece of a text has no space before it.
        first = offsets[:-1]
        opening, place = np.unique(codes[first], return_inverse=True)
        codes[first] = place + len(distinct)
        distinct = [" " + p for p in distinct] + [distinct[i] for i in opening]
    ids, sizes = _encode_each(tokenizer, distinct, known, np.bincount(codes, minlength=len(distinct)) > 1)
    per_piece = sizes[codes]
    flat = gather_runs(ids, (np.cumsum(sizes) - sizes)[codes], per_piece)
    return flat, np.diff(np.concatenate([[0], np.cumsum(per_piece)])[offsets])


def bounded_slices(batches, column: str, limit: int = 32 << 20):
    """Cut Arrow record batches so that ``column`` holds about ``limit`` bytes each.

    Only a single longer text exceeds the limit.  Memory that Arrow keeps for
    later goes back after each batch, as workers stay for other steps.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def id_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary column of each text's ids as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]) * 4
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
