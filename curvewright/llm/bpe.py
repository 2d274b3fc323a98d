"""Byte-pair encoding and decoding of a corpus with a pretrained byte-level vocabulary.

A word's symbols form a doubly linked list, and a priority queue holds candidate merges of adjacent
symbols, lowest rank first. A merge invalidates the queued entries for its two symbols; these are
skipped when popped. Each distinct word is encoded once per worker and then cached.

The vocabulary is a ``tokenizer.json`` file. Normalisation and pre-tokenisation are delegated to
the ``tokenizers`` package, because they depend on that package's Unicode tables.
"""

import json
import re
from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from curvewright.llm import arrays, frames
from curvewright.llm.texts import Texts, byte_class

# Texts are split into pieces (the cache keys) at safe word boundaries: before the last whitespace
# character preceding a word, and between a letter and punctuation. WORD_START excludes the UTF-8
# lead bytes of non-ASCII whitespace.
BLANK = byte_class(rb"[ \t\n\r]")
WORD_START = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")
LETTER = byte_class(rb"[A-Za-z]")
MARK = byte_class(rb"[.,;:!?]")
PRETOKENIZER_PROBE = "It's  1234 A.\n\nb \r\nc\td,\ne"

# Approximate size limit for each of a worker's two token caches.
MEMORY_BYTES = 20 << 20
KEY_BATCH_SIZE = 10_000

# Sentinel for both ends of a word and for symbols removed by a merge.
REMOVED_SYMBOL = -1

TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame, vocabulary_path: str, round_trip: bool = False
) -> DataFrame:
    """Add token ``ids`` and their count ``n_tokens`` for each full ``text``, without a shuffle.

    Null and empty texts have no tokens. Special tokens are recognised in the text, but none are
    added. With ``round_trip``, the ids are also decoded into ``decoded`` in the same pass.
    """
    get_codec = _broadcast_codec(docs, vocabulary_path)

    def encode_batch(texts: pa.Array) -> dict:
        ids = get_codec().encode(Texts.of(texts))
        # Arrow would otherwise retain its hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        result = {"ids": ids, "n_tokens": ids.value_lengths()}
        return result | {"decoded": get_codec().decode(ids)} if round_trip else result

    schema = "ids array<int>, n_tokens bigint" + (
        ", decoded string" if round_trip else ""
    )
    return frames.with_batch_columns(docs, ["text"], encode_batch, schema)


def decode(rows: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` column.

    If the vocabulary has no decoder, token strings are joined with spaces. Null and unknown ids
    are skipped, and a null list decodes to an empty string.
    """
    get_codec = _broadcast_codec(rows, vocabulary_path)
    return frames.with_batch_columns(
        rows,
        ["ids"],
        lambda ids: {"decoded": get_codec().decode(ids)},
        "decoded string",
    )


class MergeRules:
    """BPE merge rules as ``(left, right, merged)`` symbol triples, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], n_symbols: int):
        self.rules = rules
        # Indexed as ranks[left][right]. The extra last entry is empty, for REMOVED_SYMBOL (-1).
        self.ranks = [{} for _ in range(n_symbols + 1)]
        for rank, (left, right, _) in enumerate(rules):
            self.ranks[left][right] = rank

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge symbols until no rule matches, lowest rank first, breaking ties left to right."""
        ranks, size = self.ranks, len(symbols)
        symbols = [*symbols, REMOVED_SYMBOL]
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 2)]
        # Pack entries as rank * size + pos, which sorts like (rank, pos) but compares faster.
        queue = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = divmod(heappop(queue), size)
            left, right, merged = self.rules[rank]
            if symbols[pos] != left or symbols[next_pos[pos]] != right:
                continue
            symbols[pos], symbols[next_pos[pos]] = merged, REMOVED_SYMBOL
            next_pos[pos] = successor = next_pos[next_pos[pos]]
            prev_pos[successor] = pos
            if (rank := ranks[symbols[prev_pos[pos]]].get(merged)) is not None:
                heappush(queue, rank * size + prev_pos[pos])
            if (rank := ranks[merged].get(symbols[successor])) is not None:
                heappush(queue, rank * size + pos)
        return [symbol for symbol in symbols if symbol != REMOVED_SYMBOL]


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary.

    Visible Latin-1 characters map to their own byte; other bytes use code points from 256 up.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


class Codec:
    """Batch BPE encoder and decoder built from the contents of a ``tokenizer.json`` file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self.ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.merges = MergeRules(rules, max(self.ids.values()) + 1)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self.special, key=len, reverse=True))
        self.special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        tokenizer = Tokenizer.from_str(
            json.dumps(
                spec
                | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
            )
        )
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        pieces = re.split(r"(?=\s\S|[.,])", PRETOKENIZER_PROBE)
        if self._words(PRETOKENIZER_PROBE) != [
            word for piece in pieces for word in self._words(piece)
        ]:
            raise ValueError(
                "The vocabulary's words must end before marks and leading blanks."
            )
        self.piece_ids, self.word_ids = _TokenCache(self._encode_pieces), _TokenCache(
            self._encode_words
        )

        self.decodes_bytes = spec["decoder"] is not None
        self.strings = self._strings_by_id()

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text."""
        split_mask = texts.flag(BLANK) & np.roll(texts.flag(WORD_START), -1)
        pieces = texts.cut_before(
            split_mask | texts.flag(MARK) & np.roll(texts.flag(LETTER), 1)
        )
        indices, distinct_pieces = pieces.numbered()
        return _concat_lists(
            self.piece_ids.recall(distinct_pieces).take(indices), pieces.counts
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids by concatenating its token strings."""
        flat_ids, lengths = arrays.flatten_lists(ids)
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.strings))
        n_unknown = np.diff(
            np.searchsorted(
                np.flatnonzero(~in_vocab), arrays.lengths_to_offsets(lengths)
            )
        )
        token_lists = arrays.to_list_array(
            self.strings.take(flat_ids[in_vocab].astype(np.int32)), lengths - n_unknown
        )
        if not self.decodes_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _words(self, text: str) -> list[str]:
        normalized = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [word for word, _ in self.splitter.pre_tokenize_str(normalized)]

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        word_lists = [
            self._words_and_specials(piece.decode(errors="replace")) for piece in pieces
        ]
        words = pa.array([*chain(*word_lists)], pa.large_binary()).dictionary_encode()
        ids = self.word_ids.recall(words.dictionary).take(words.indices)
        return _concat_lists(ids, [len(piece_words) for piece_words in word_lists])

    def _words_and_specials(self, piece: str) -> list[str]:
        """Pre-tokenise a piece, marking special tokens with a leading space, which no word has."""
        words = []
        for part in self.special_pattern.split(piece):
            words += [f" {part}"] if part in self.special else self._words(part)
        return words

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        return pa.array(
            [self._encode_word(word.decode()) for word in words], TOKEN_IDS_TYPE
        )

    def _encode_word(self, word: str) -> list[int]:
        if word[0] == " ":
            return [self.special[word[1:]]]
        chars = [*word[:-1], word[-1] + self.word_end]
        return self.merges.apply([self.ids[char] for char in chars if char in self.ids])

    def _strings_by_id(self) -> pa.Array:
        alphabet = byte_alphabet()
        vocab = self.ids | self.special
        strings = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = self.decodes_bytes and alphabet.keys() >= set(token)
            strings[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(strings, pa.binary())


class _TokenCache:
    """Size-bounded FIFO cache of token ids, stored in Arrow to use a quarter of a dict's memory."""

    def __init__(self, compute: Callable[[list[bytes]], pa.ListArray]):
        self.compute = compute
        self.known = pa.schema(
            {"key": pa.large_binary(), "ids": TOKEN_IDS_TYPE}
        ).empty_table()

    def recall(self, keys: pa.Array) -> pa.ListArray:
        """Return the token ids for the distinct ``keys``, computing and caching any misses."""
        key_indices = pc.index_in(self.known["key"], keys)
        hits = key_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(keys)), hits)
        ids = self.known["ids"].filter(key_indices.is_valid()).chunks
        batches = self.known.to_batches()
        for block in np.array_split(misses, 1 + len(misses) // KEY_BATCH_SIZE):
            ids.append(
                self.compute(keys.take(block).to_numpy(zero_copy_only=False).tolist())
            )
            batches.append(pa.record_batch({"key": keys.take(block), "ids": ids[-1]}))
        within_limit = (
            np.cumsum([batch.nbytes for batch in reversed(batches)])[::-1]
            <= MEMORY_BYTES
        )
        self.known = pa.Table.from_batches(
            filter(len, compress(batches, within_limit)), self.known.schema
        )
        return pa.concat_arrays(ids).take(np.argsort(np.append(hits, misses)))


def _concat_lists(lists: pa.ListArray, counts: Sequence[int]) -> pa.ListArray:
    """Concatenate each group of ``counts[i]`` consecutive lists into a single list."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(arrays.lengths_to_offsets(counts)), lists.values
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = "single_word", "lstrip", "rstrip", "normalized"
    if (
        spec["model"].get("type") != "BPE"
        or any(spec["model"].get(option) for option in options)
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
        or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"])
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(
            "Only plain byte-level BPE with literal special tokens is supported."
        )


def _broadcast_codec(rows: DataFrame, vocabulary_path: str) -> Callable[[], Codec]:
    """Broadcast the vocabulary file and return a getter that caches one codec per worker.

    The file is safe to broadcast because its size does not depend on the corpus.
    """
    definition = Path(vocabulary_path).read_text(encoding="utf-8")
    _validate_tokenizer_spec(json.loads(definition))
    broadcast = rows.sparkSession.sparkContext.broadcast({"definition": definition})

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec
