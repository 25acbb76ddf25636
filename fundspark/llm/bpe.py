"""Byte-level BPE encoding and decoding, with merges vectorized across words.

Each chunk of a few MB of text is split into words, and the symbols of the distinct words are stored
in one flat array. Each iteration merges the lowest-ranked pair in every word, looking up ranks by
binary search over the sorted pair keys. There is no shuffle: a task only needs its own texts and
the vocabulary.

A merge cannot span two bytes that are never adjacent in any token, so words are first split into
segments at those boundaries. Text without spaces, such as Chinese, then takes a few iterations
instead of one per rank.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType

from fundspark.llm.batches import iter_chunks, to_list_array
from fundspark.llm.word_splitting import WordSplitter
from fundspark.operators.rows import unpack_struct

_CHUNK_BYTES = 2_000_000
_CHUNK_TOKENS = 1_000_000


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use code points from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported"
        )


def _build_mergeable_table(tokens: Iterable[bytes]) -> np.ndarray:
    pairs = np.array(
        list(set(chain.from_iterable(map(pairwise, tokens)))), int
    ).reshape(-1, 2)
    table = np.zeros((256, 256), bool)
    table[pairs[:, 0], pairs[:, 1]] = True
    return table


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a tokenizer, a few MB in total.

    A pair's key is `left_id * vocab_size + right_id`. `pair_keys` is sorted and ends with a
    sentinel, `pair_ranks` is aligned with it, and `merged_ids` maps each rank to its merged token.
    `joinable` records whether two bytes are adjacent in any token.
    """

    token_bytes: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    special_ids: dict[str, int]
    split_words: WordSplitter

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizers` JSON file. The file only needs to exist on the driver."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        alphabet = _build_byte_decoder()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: (
                text.encode() if text in special_ids else bytes(map(alphabet.get, text))
            )
            for text, token_id in (ids | special_ids).items()
        }
        size = max(id_to_bytes) + 1
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        keys = np.array(
            [*(ids[left] * size + ids[right] for left, right in merges), size * size]
        )
        order = np.argsort(keys)
        return cls(
            token_bytes=pa.array(
                [id_to_bytes.get(token_id, b"") for token_id in range(size)]
            ),
            byte_ids=np.array(
                [ids[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
            ),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            joinable=_build_mergeable_table(id_to_bytes.values()),
            special_ids=special_ids,
            split_words=WordSplitter(special_ids),
        )

    @property
    def no_rank(self) -> int:
        """The sentinel rank for pairs that have no merge rule."""
        return len(self.merged_ids)

    def ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position in `pos`."""
        next_pos = np.minimum(pos + 1, len(symbols) - 1)
        keys = symbols[pos].astype(np.int64) * len(self.token_bytes) + symbols[next_pos]
        idx = np.searchsorted(self.pair_keys, keys)
        can_merge = (
            (self.pair_keys[idx] == keys)
            & (word_ids[pos] == word_ids[next_pos])
            & (pos < next_pos)
        )
        return np.where(can_merge, self.pair_ranks[idx], self.no_rank)


def _drop_overlapping_pairs(pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions (e.g. `aaaa`), from the left."""
    run_start = np.maximum.accumulate(np.where(np.diff(pos, prepend=-2) > 1, pos, 0))
    return pos[(pos - run_start) % 2 == 0]


def _apply_merges(
    symbols: np.ndarray, word_ids: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Return the token ids of each word, given a flat symbol array and each symbol's word id."""
    ranks = vocabulary.ranks(symbols, word_ids, np.arange(len(symbols)))
    finished = [(symbols[:0], word_ids[:0])]
    while len(symbols):
        starts = np.flatnonzero(np.append(True, word_ids[1:] != word_ids[:-1]))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word_ids))
        )
        active = min_ranks < vocabulary.no_rank
        finished.append((symbols[~active], word_ids[~active]))

        merge_pos = _drop_overlapping_pairs(
            np.flatnonzero(active & (ranks == min_ranks))
        )
        symbols[merge_pos] = vocabulary.merged_ids[ranks[merge_pos]]
        active[merge_pos + 1] = False
        # Only the pairs on either side of a merge need a new rank.
        ranks[merge_pos] = ranks[merge_pos - 1] = -1
        symbols = symbols[active]
        word_ids = word_ids[active]
        ranks = ranks[active]
        stale = np.flatnonzero(ranks < 0)
        ranks[stale] = vocabulary.ranks(symbols, word_ids, stale)

    ids, word_ids = np.concatenate(finished, axis=1)
    return to_list_array(
        ids[np.argsort(word_ids, kind="stable")], np.bincount(word_ids)
    )


def _encode_words(words: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    lengths = pc.binary_length(words).to_numpy()
    raw_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, count=lengths.sum())
    symbols = vocabulary.byte_ids[raw_bytes]
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    is_segment_start = np.ones(len(word_ids), bool)
    is_segment_start[1:] = (word_ids[1:] != word_ids[:-1]) | ~vocabulary.joinable[
        raw_bytes[:-1], raw_bytes[1:]
    ]
    # Initialize each special token as a single symbol instead of one symbol per byte.
    keep_mask = np.ones(len(word_ids), bool)
    for text, special_id in vocabulary.special_ids.items():
        positions = np.flatnonzero(word_ids == words.index(text).as_py())
        symbols[positions[:1]], keep_mask[positions[1:]] = special_id, False
    segment_ids = np.cumsum(is_segment_start[keep_mask], dtype=np.int32) - 1
    ids = _apply_merges(symbols[keep_mask], segment_ids, vocabulary)
    first_segments = np.searchsorted(
        word_ids[keep_mask & is_segment_start], np.arange(len(words) + 1)
    )
    return pa.ListArray.from_arrays(ids.offsets.take(first_segments), ids.values)


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word only once."""
    words = pa.array(map(vocabulary.split_words, texts), pa.list_(pa.string()))
    distinct = words.flatten().dictionary_encode()
    ids = _encode_words(distinct.dictionary, vocabulary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    """Decode each list of token ids to a string."""
    tokens = ids.flatten()
    in_vocab = pc.and_(
        pc.greater_equal(tokens, 0), pc.less(tokens, len(vocabulary.token_bytes))
    )
    token_bytes = vocabulary.token_bytes.take(
        pc.if_else(in_vocab, tokens, None)
    ).fill_null(b"")
    joined = pc.binary_join(
        to_list_array(token_bytes, ids.value_lengths().fill_null(0).to_numpy()), b""
    )
    return [text.decode(errors="replace") for text in joined.to_pylist()]


def _iter_slices(array: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices whose `sizes` sum to roughly `limit`, to bound memory usage."""
    for chunk in iter_chunks(
        range(len(array)), limit, sizes.fill_null(0).to_pylist().__getitem__
    ):
        yield array[chunk[0] : chunk[-1] + 1]


def tokenize(
    documents: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full `text`, adding `token_ids` and `n_tokens` columns.

    With `round_trip`, also decode the ids into a `decoded` column. Existing columns with these
    names are replaced, and all rows are preserved, including duplicates. Null or empty text yields
    no tokens. Special tokens are never inserted, but any that appear in the text map to their ids.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["row"].field("text").cast(pa.string()))
            for rows in _iter_slices(batch["row"], sizes, _CHUNK_BYTES):
                ids = encode_texts(
                    [text or "" for text in rows.field("text").to_pylist()], vocabulary
                )
                decoded = (
                    decode_ids(ids, vocabulary) if round_trip else [None] * len(rows)
                )
                columns = {
                    "row": rows,
                    "ids": ids,
                    "decoded": pa.array(decoded, pa.string()),
                }
                yield pa.record_batch(columns)

    packed = documents.select(struct("*").alias("row"))
    schema = StructType(
        [*packed.schema, *StructType.fromDDL("ids array<int>, decoded string")]
    )
    output_columns = {"token_ids": col("ids"), "n_tokens": F.size("ids").cast("bigint")}
    if round_trip:
        output_columns["decoded"] = col("decoded")
    encoded = packed.mapInArrow(encode_batches, schema)
    return encoded.select(*unpack_struct("row", documents.columns, **output_columns))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = _iter_slices(id_lists, id_lists.value_lengths(), _CHUNK_TOKENS)
        return pa.array(
            chain.from_iterable(decode_ids(chunk, vocabulary) for chunk in chunks),
            "string",
        )

    return arrow_udf(decode_batch, "string")(ids)
