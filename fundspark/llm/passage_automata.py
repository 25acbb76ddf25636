"""Per-shard Aho-Corasick matching of excerpts for substring deduplication.

An excerpt is a span of consecutive words from a document, joined by single spaces, along with the
position of its `first` word. A window is identified by the position of its first word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa

from fundspark.llm.batches import iter_chunks
from fundspark.llm.text import coverage_mask, rolling_hashes, hash_tokens

# An automaton uses about 70 bytes of memory per byte of passage text.
_AUTOMATON_BYTES = 1_000_000

MATCH_SCHEMA = pa.schema(
    {
        "excerpt": pa.int64(),
        "first": pa.int32(),
        "windows": pa.int32(),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class _Shard:
    """Excerpts concatenated into one string, with a space before and after every word.

    `line` has one character per UTF-8 byte. `gaps` holds the offsets of the space before each word
    and of the trailing space. `excerpt`, `document` and `windows` have one entry per possible
    window start. `is_window` is false where the window would cross an excerpt boundary.
    """

    line: str
    gaps: np.ndarray
    excerpt: np.ndarray
    document: np.ndarray
    windows: np.ndarray
    is_window: np.ndarray
    window_words: int

    @classmethod
    def of(
        cls, texts: list[bytes], doc_ranks: np.ndarray, window_words: int
    ) -> "_Shard":
        line = b" ".join([b"", *texts, b""])
        space_offsets = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
        hashes = rolling_hashes(hash_tokens(line.split()), window_words)
        excerpt_idx = np.repeat(
            np.arange(len(texts)), [text.count(b" ") + 1 for text in texts]
        )
        start_excerpt = excerpt_idx[: len(hashes)]
        end_excerpt = excerpt_idx[window_words - 1 :]
        is_window = start_excerpt == end_excerpt
        line = line.decode("latin-1")
        return cls(
            line,
            space_offsets,
            start_excerpt,
            doc_ranks[start_excerpt],
            hashes,
            is_window,
            window_words,
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and exclusive ends of runs in `mask`, split at excerpt boundaries."""
        same_run = mask[1:] & mask[:-1] & (self.excerpt[1:] == self.excerpt[:-1])
        is_first = mask & ~np.append(False, same_run)
        is_last = mask & ~np.append(same_run, False)
        return np.flatnonzero(is_first), np.flatnonzero(is_last) + 1

    def passage(self, first: int, end: int) -> str:
        """Return the text of windows `[first, end)`, with a leading and a trailing space."""
        return self.line[self.gaps[first] : self.gaps[end + self.window_words - 1] + 1]


def _find_recurring_passages(shard: _Shard) -> Iterator[tuple[int, int]]:
    """Yield the first occurrence of each run of windows that recurs in a later document.

    Runs are split wherever a match in a later document starts or ends, so every later occurrence
    of a window lies within an occurrence of its whole passage.
    """
    positions = np.flatnonzero(shard.is_window)
    _, first_idx, inverse = np.unique(
        shard.windows[positions], return_index=True, return_inverse=True
    )
    first_seen = positions[first_idx][inverse]
    is_repeat = shard.document[first_seen] < shard.document[positions]
    positions = positions[is_repeat]
    first_seen = first_seen[is_repeat]
    if not len(positions):
        return
    is_break = (np.diff(positions) != 1) | (np.diff(first_seen) != 1)
    boundaries = np.union1d(
        first_seen[np.append(True, is_break)], first_seen[np.append(is_break, True)] + 1
    )
    is_recurring = np.isin(boundaries[:-1], first_seen)
    yield from zip(
        boundaries[:-1][is_recurring].tolist(), boundaries[1:][is_recurring].tolist()
    )


def _build_automata(shard: _Shard) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that together cover all of the shard's recurring passages."""
    passages = ((shard.passage(*run), run) for run in _find_recurring_passages(shard))
    for chunk in iter_chunks(passages, _AUTOMATON_BYTES, lambda entry: len(entry[0])):
        automaton = ahocorasick.Automaton()
        for passage, (first, end) in chunk:
            automaton.add_word(passage, (int(shard.document[first]), end - first))
        automaton.make_automaton()
        yield automaton


def _flag_repeated_windows(shard: _Shard) -> np.ndarray:
    """Scan the shard with each automaton and flag windows first seen in an earlier document."""
    is_repeated = np.zeros(len(shard.windows), bool)
    for automaton in _build_automata(shard):
        matches = np.array(
            [(offset, *payload) for offset, payload in automaton.iter(shard.line)]
        )
        end_offsets, first_document, window_counts = matches.T
        ends = np.searchsorted(shard.gaps, end_offsets) - shard.window_words + 1
        starts = ends - window_counts
        in_later_doc = first_document < shard.document[starts]
        is_repeated |= coverage_mask(
            starts[in_later_doc], ends[in_later_doc], len(is_repeated)
        )
    return is_repeated & shard.is_window


def scan_shard(
    texts: list[bytes], doc_ranks: np.ndarray, is_pending: np.ndarray, window_words: int
) -> pa.Table:
    """Find runs of windows that also occur in an earlier document of the shard.

    `texts` holds the excerpts, sorted by `doc_ranks`. Each output row gives the `excerpt` index,
    the run's `first` window within that excerpt and its number of `windows`. For excerpts flagged
    in `is_pending`, non-repeated runs are returned too, and only those rows have a non-null `text`.
    """
    shard = _Shard.of(texts, doc_ranks, window_words)
    is_repeated = _flag_repeated_windows(shard)
    repeated_runs = shard.runs(is_repeated)
    pending_runs = shard.runs(
        shard.is_window & ~is_repeated & is_pending[shard.excerpt]
    )
    pending_texts = [
        shard.passage(*run)[1:-1].encode("latin-1") for run in zip(*pending_runs)
    ]

    starts, ends = np.concatenate([repeated_runs, pending_runs], axis=1)
    excerpt_idx = shard.excerpt[starts]
    offsets = starts - np.searchsorted(shard.excerpt, excerpt_idx)
    columns = [
        excerpt_idx,
        offsets,
        ends - starts,
        [None] * len(repeated_runs[0]) + pending_texts,
    ]
    return pa.table(dict(zip(MATCH_SCHEMA.names, columns)), MATCH_SCHEMA)
