"""Token ids of texts under a public byte-level tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The split pattern of byte-level tokenizers that name no pattern of their own.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same splits for texts where no two white-space characters meet; without lookahead it runs much faster.
SINGLE_SPACE_SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
SPACES = re.compile(r"\s\s")
#: A run of white space that the split pattern's lookahead may not get through; it gives up at about a million.
LONG_SPACE = re.compile(r"\s{100000}")
#: Two white-space characters together, or the mark that is put between parts.
UNEVEN_PART = (r"[\t-\r\x1c-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2}|\x00")


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def id_type(spec: str) -> type:
    """The smallest integer type that holds every id of the tokenizer."""
    parts = json.loads(spec)
    ids = [*parts["model"]["vocab"].values(), *(t["id"] for t in parts["added_tokens"])]
    return np.uint16 if max(ids) < 1 << 16 else np.uint32


def added_tokens(spec: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}


def byte_ranks(spec: str) -> dict[bytes, int] | None:
    """The ids of a plain byte-level vocabulary whose ids follow the order of its merges, by the bytes they stand for.

    None for any other tokenizer."""
    parts = json.loads(spec)
    vocab, added = parts["model"]["vocab"], added_tokens(spec)
    merges = [m if isinstance(m, str) else " ".join(m) for m in parts["model"].get("merges", ())]
    made = [vocab["".join(m.split(" "))] for m in merges]
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (made and made == sorted(made) and parts["normalizer"] is None
            and plain.items() <= ({"use_regex": True} | (parts["pre_tokenizer"] or {})).items()
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])):
        byte = byte_alphabet()
        return {bytes(byte[c] for c in word): i for word, i in vocab.items() if word not in added}
    return None


def encoder(spec: str) -> Callable[[str], np.ndarray]:
    """A function from text to ids, as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    For a plain byte-level vocabulary whose ids follow the order of its merges, the same ids come several times
    faster from ``tiktoken`` with that vocabulary.  Any other tokenizer, and any text with a very long run of white
    space, is run as it is."""
    dtype, added, ranks = id_type(spec), added_tokens(spec), byte_ranks(spec)
    if ranks:
        import tiktoken

        general, single = (tiktoken.Encoding("corpus", pat_str=p, mergeable_ranks=ranks, special_tokens=added)
                           for p in (BYTE_LEVEL_SPLIT, SINGLE_SPACE_SPLIT))

        def encode(text: str) -> np.ndarray:
            if len(text) >= 100_000 and LONG_SPACE.search(text):
                return plain_encoder(spec)(text)
            if any(a in text for a in added):
                return np.array(general.encode(text, allowed_special="all"), dtype)
            return (general if SPACES.search(text) else single).encode_to_numpy(text, disallowed_special=()).astype(dtype)

        return encode
    return plain_encoder(spec)


def part_starts(data: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of texts start in their UTF-8 bytes ``data``, and the number of each text's first part.

    Text i reaches from ``ends[i]`` to ``ends[i + 1]``.  It is cut before each space that follows something other than
    white space, since no token reaches across such a place.  Texts marked in ``whole`` stay in one part."""
    space = data == 32
    space[ends[:-1][ends[:-1] < len(data)]] = False
    for i in np.flatnonzero(whole):
        space[ends[i]:ends[i + 1]] = False
    at = np.flatnonzero(space)
    last, second = data[at - 1], data[at - 2]
    # beyond ASCII, white space has one of these as its last byte but one
    wide = (last >= 128) & ~np.isin(second, (0xC2, 0x80, 0x81, 0x9A))
    at = at[(last > 32) & (last < 128) | wide]
    first = np.arange(len(ends)) + np.searchsorted(at, ends)
    starts = np.empty(len(ends) + len(at), np.int64)
    cuts = np.ones(len(starts), bool)
    cuts[first] = False
    starts[first], starts[cuts] = ends, at
    return starts, first


def batch_encoder(spec: str, end_id: int) -> Callable[[pa.Array], pa.Array]:
    """A function from an array of texts to the ids of each, followed by ``end_id``, as bytes.

    With a plain byte-level vocabulary, texts are cut before spaces and equal parts are encoded once.  Other tokenizers
    get whole texts.  The ids are those of :func:`encoder`."""
    encode, dtype, added, ranks = encoder(spec), id_type(spec), added_tokens(spec), byte_ranks(spec)
    special = "|".join(map(re.escape, added))
    uneven = f"{UNEVEN_PART}|{special}" if special else UNEVEN_PART
    if ranks:
        import tiktoken

        mark = max([*ranks.values(), *added.values()]) + 1
        marked = tiktoken.Encoding("parts", pat_str=SINGLE_SPACE_SPLIT, mergeable_ranks=ranks, special_tokens={"\0": mark})

    def encode_even(parts: pa.Array) -> pa.Array:
        """Ids of parts that hold neither the mark nor a run of white space, all in one call."""
        closed = pa.concat_arrays([parts, pa.array([""] if len(parts) else [], parts.type)])
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(closed)], closed), pa.scalar("\0", parts.type))[0].as_py()
        ids = marked.encode_to_numpy(joined, allowed_special="all")
        marks = np.flatnonzero(ids == mark)
        ends = np.append(0, marks - np.arange(len(marks))) * np.dtype(dtype).itemsize
        return binary_array(ends, pa.py_buffer(ids[ids != mark].astype(dtype)))

    def encode_batch(texts: pa.Array) -> pa.Array:
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        if not ranks:
            return pa.array([np.append(encode(t), dtype(end_id)).tobytes() for t in texts.to_pylist()], pa.large_binary())
        ends, buffer = value_buffers(texts)
        whole = pc.match_substring_regex(texts, special).to_numpy(zero_copy_only=False) if special else np.zeros(len(texts), bool)
        starts, first = part_starts(np.frombuffer(buffer, np.uint8)[:ends[-1]], ends, whole)
        parts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), buffer]).dictionary_encode()
        words = parts.dictionary
        odd = pc.match_substring_regex(words, uneven)
        even = pc.invert(odd)
        others = pa.array([encode(w).tobytes() for w in words.filter(odd).to_pylist()], pa.large_binary())
        table = pa.concat_arrays([encode_even(words.filter(even)), others, pa.array([dtype(end_id).tobytes()], pa.large_binary())])
        odd, row = odd.to_numpy(zero_copy_only=False), np.empty(len(words), np.int32)
        row[~odd], row[odd] = np.arange(len(words) - odd.sum()), np.arange(len(words) - odd.sum(), len(words))
        ids = table.take(pa.array(np.insert(row[parts.indices.to_numpy()], first[1:], len(words))))
        ends, buffer = value_buffers(ids)
        return binary_array(ends[first + np.arange(len(first))], buffer)

    return encode_batch


def value_buffers(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Where the values of a large string or binary array start and end, and their bytes."""
    _, ends, data = values.buffers()
    ends = np.frombuffer(ends, np.int64)[values.offset:values.offset + len(values) + 1]
    return ends, data or pa.py_buffer(b"")


def binary_array(ends: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), data])


@lru_cache(maxsize=1)
def plain_encoder(spec: str) -> Callable[[str], np.ndarray]:
    """The tokenizer itself."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    own, dtype = Tokenizer.from_str(spec), id_type(spec)
    return lambda text: np.array(own.encode(text, add_special_tokens=False).ids, dtype)
