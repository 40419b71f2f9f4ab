"""Text deobfuscation with a noisy-channel model.

A token such as ``h3ll0``, ``h e l l o`` or ``heeello`` is modeled as a lattice in which each character has a few
candidates: a letter it may represent, a word boundary, or a deletion. The channel model scores each candidate, a
character language model trained on the corpus scores each spelling, and the Viterbi algorithm finds the lowest-cost
path.
"""

import heapq
import math
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import split_batches_by_text_size
from tillhouse.llm.columns import text_or_empty

# Maps leetspeak digits and symbols to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}

# Tokens and their decoded forms use many times the memory of the raw text, so batches are kept small.
SLICE_BYTES = 2 << 20

# Channel model costs, as negative log-probabilities.
_SUBSTITUTION_COST = 1.5
_MASKED_LETTER_COST = 4.0
_EXTRA_SYMBOL_COST = 8.0
_PUNCTUATION_COST = 2.0
_FILLER_COST = 1.0
_STRAY_ACCENT = _FIRST_REPEAT = 5.0
_ADDITIONAL_REPEAT_COST = 0.3

_NGRAM_ORDER = 5
_BUCKET_BITS = 21
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BACKOFF_WEIGHT = 8.0
_UNSEEN_LETTER_PROBABILITY = 1 / 64
# Beam pruning: the maximum cost above the best path, and the maximum number of paths to keep.
_BEAM_WIDTH, _BEAM_PATHS = 15.0, 32
_WORD_BOUNDARY = " "
# Cache limits. Longer tokens, such as addresses or sentences in unspaced scripts, rarely repeat and would fill memory.
_MOST_REMEMBERED = 500_000
_LONGEST_REMEMBERED = 64
_TOKENS_PER_BATCH = 20_000

_SINGLE_CHAR_PATTERN = r"^[\pL\pN_@$!|+€*][.,;:!?)\"']*$"
_MIN_SPACED_LETTERS = 3
_PLAIN_WORD = re.compile(r"[\"'\[]*([^\W\d_]++)[.,;:?)\]\"']*+(?:(\W)\2\2+)?")
_HAS_LETTER = re.compile(r"[^\W\d_]")
_DOUBLED_OR_ACCENTED = re.compile(r"(.)\1|[À-ɏ]")
_TRIPLED = re.compile(r"(.)\1\1")


class _BoundedCache(dict):
    """Memoizes a function, skipping long string keys and evicting all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: object) -> object:
        if isinstance(key, str) and len(key) > _LONGEST_REMEMBERED:
            return self._compute(key)
        if len(self) >= _MOST_REMEMBERED:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def _normalize_code_point(code_point: int) -> str:
    """NFKC-normalize and lowercase a code point (e.g. a full-width form), dropping marks and invisible characters."""
    normalized = unicodedata.normalize("NFKC", chr(code_point)).lower()
    return "".join(
        char
        for char in normalized
        if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
    )


def _strip_accents(letter: str) -> str:
    return unicodedata.normalize("NFD", letter)[0] if letter <= "ɏ" else letter


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the tokens with the index of each token's source text.

    Lowercasing ASCII letters and stripping trailing commas and periods leaves far fewer distinct tokens to process.
    """
    token_lists = pc.utf8_split_whitespace(pc.ascii_lower(texts))
    tokens = pc.ascii_rtrim(token_lists.flatten(), ".,")
    non_empty = pc.not_equal(tokens, "")
    return (
        tokens.filter(non_empty),
        pc.list_parent_indices(token_lists).filter(non_empty).to_numpy(),
    )


def _join_spaced_letters(
    tokens: pa.Array, text_indices: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Merge three or more consecutive single-character tokens into one. The last may have trailing punctuation.

    Returns the vocabulary, and the vocabulary index and source text index of each remaining token.
    """
    encoded = tokens.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    token_ids = encoded.indices.to_numpy().copy()
    is_single_char = pc.match_substring_regex(
        encoded.dictionary, _SINGLE_CHAR_PATTERN
    ).to_numpy(zero_copy_only=False)
    is_bare_char = is_single_char & (pc.utf8_length(encoded.dictionary).to_numpy() == 1)
    joins_next = (
        is_bare_char[token_ids[:-1]]
        & is_single_char[token_ids[1:]]
        & (text_indices[:-1] == text_indices[1:])
    )
    spans = np.flatnonzero(np.diff(joins_next, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    extended_vocab = vocab.tolist()
    keep_mask = np.ones(len(token_ids), dtype=bool)
    for start, stop in spans[spans[:, 1] - spans[:, 0] >= _MIN_SPACED_LETTERS].tolist():
        extended_vocab.append(_WORD_BOUNDARY.join(vocab[token_ids[start:stop]]))
        token_ids[start], keep_mask[start + 1 : stop] = len(extended_vocab) - 1, False
    return extended_vocab, token_ids[keep_mask], text_indices[keep_mask]


def count_character_ngrams(documents_df: DataFrame) -> np.ndarray:
    """Build the language model by counting n-grams of up to five characters in the unobfuscated words of ``text``.

    N-grams are hashed into a fixed-size table, so the model is 8 MB for any corpus and any script.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = np.zeros(1 << _BUCKET_BITS)
        for batch in split_batches_by_text_size(batches, SLICE_BYTES):
            token_counts = _tokenize(batch["text"])[0].value_counts()
            for start in range(0, len(token_counts), _TOKENS_PER_BATCH):
                _add_ngram_counts(
                    ngram_counts,
                    *token_counts.slice(start, _TOKENS_PER_BATCH).flatten(),
                )
        buckets = np.flatnonzero(ngram_counts)
        yield pa.record_batch(
            {"bucket": buckets.astype(np.int32), "count": ngram_counts[buckets]}
        )

    partial_counts_df = documents_df.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket int, count double"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    model = np.zeros(1 << _BUCKET_BITS, np.float32)
    model[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return model


def _add_ngram_counts(
    ngram_counts: np.ndarray, tokens: pa.Array, frequencies: pa.Array
) -> None:
    """Add the n-grams of unobfuscated tokens to ``ngram_counts``. A word boundary may only start or end an n-gram."""
    normalized_chars = _BoundedCache(_normalize_code_point)
    words = []
    word_counts = []
    for token, count in zip(
        tokens.to_numpy(zero_copy_only=False), frequencies.to_numpy().tolist()
    ):
        word_match = _PLAIN_WORD.fullmatch(
            token if token.isascii() else token.lower().translate(normalized_chars)
        )
        if word_match and not _TRIPLED.search(word_match[1]):
            words.append(word_match[1] + _WORD_BOUNDARY)
            word_counts.append(count)
    code_points = np.frombuffer(
        (_WORD_BOUNDARY + "".join(words)).encode("utf-32-le"), "<u4"
    )
    weights = np.repeat([0.0, *word_counts], [1, *map(len, words)])
    hashes = np.zeros(len(code_points), np.uint64)
    for order in range(1, _NGRAM_ORDER + 1):
        hashes = (hashes + code_points) * np.uint64(_HASH_MULTIPLIER)
        np.add.at(ngram_counts, hashes >> np.uint64(64 - _BUCKET_BITS), weights)
        can_extend = (order == 1) | (
            (weights[:-1] > 0) & (code_points[:-1] != ord(_WORD_BOUNDARY))
        )
        hashes = hashes[:-1]
        code_points = code_points[1:]
        weights = weights[1:] * can_extend


class Deobfuscator:
    """Decodes obfuscated text using the language model from :func:`count_character_ngrams`."""

    def __init__(self, ngram_counts: np.ndarray) -> None:
        self._table = memoryview(ngram_counts)
        self._forms = _BoundedCache(_normalize_code_point)
        self._counts = _BoundedCache(self._count)
        self._costs = _BoundedCache(self._cost)
        self._readings = _BoundedCache(self._decode)

    def restore(self, text: str) -> str:
        """Return the most likely decoding of a text as lowercase, space-separated words."""
        return self.restore_all(pa.array([text], pa.string()))[0].as_py()

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Apply :meth:`restore` to an array of texts, decoding each distinct token only once."""
        vocab, token_ids, text_indices = _join_spaced_letters(*_tokenize(texts))
        decoded = pa.array(list(map(self._readings.__getitem__, vocab)), pa.string())
        non_empty = (pc.binary_length(decoded).to_numpy() > 0)[token_ids]
        offsets = np.searchsorted(
            text_indices[non_empty], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, decoded.take(token_ids[non_empty])),
            _WORD_BOUNDARY,
        )

    def _count(self, ngram: str) -> float:
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value + ord(char)) * _HASH_MULTIPLIER % (1 << 64)
        return self._table[hash_value >> 64 - _BUCKET_BITS]

    def _is_usual(self, word: str) -> bool:
        """Check whether all doubled letters and accents in a word are too common in the corpus to be obfuscation."""
        padded = _WORD_BOUNDARY + word + _WORD_BOUNDARY
        for match in _DOUBLED_OR_ACCENTED.finditer(padded):
            prefix = padded[match.start() - 1]
            suffix = padded[match.end() : match.end() + 2]
            simplified_count = self._counts[
                prefix + (match[1] or _strip_accents(match[0])) + suffix
            ]
            if self._counts[prefix + match[0] + suffix] < simplified_count * math.exp(
                -_FIRST_REPEAT
            ):
                return False
        return True

    def _cost(self, ngram: str) -> float:
        """Return the negative log-probability of the last character given its context, smoothed by lower orders."""
        if len(ngram) == 1:
            return -math.log(_UNSEEN_LETTER_PROBABILITY)
        context_count = self._counts[ngram[:-1]]
        smoothed_count = min(
            self._counts[ngram], context_count
        ) + _BACKOFF_WEIGHT * math.exp(-self._costs[ngram[1:]])
        return -math.log(smoothed_count / (context_count + _BACKOFF_WEIGHT))

    def _decode(self, token: str) -> str:
        """Decode the lowest-cost path through a token's lattice. A state holds the current word's last characters."""
        token = token if token.isascii() else token.lower().translate(self._forms)
        word_match = _PLAIN_WORD.fullmatch(token)
        if (
            word_match
            and not _TRIPLED.search(word_match[1])
            and self._is_usual(word_match[1])
        ):
            return word_match[1]
        if not _HAS_LETTER.search(token):
            return ""
        paths = {_WORD_BOUNDARY: (0.0, ())}
        for candidates in _build_lattice(token):
            paths = self._extend(paths, candidates)
        backpointer = paths[_WORD_BOUNDARY][1]
        letters = []
        while backpointer:
            backpointer, letter = backpointer
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def _extend(
        self, paths: dict[str, tuple], candidates: list[tuple[str, float]]
    ) -> dict[str, tuple]:
        """Advance the beam by one character. Return each state's best path as its cost and a linked list of letters."""
        next_paths, best_cost = {}, math.inf
        for state, (path_cost, backpointer) in paths.items():
            for letter, cost in candidates:
                cost += path_cost
                if not letter or letter == state == _WORD_BOUNDARY:
                    next_state, next_backpointer = state, backpointer
                else:
                    cost += self._costs[state + letter]
                    next_state = (
                        _WORD_BOUNDARY
                        if letter == _WORD_BOUNDARY
                        else (state + letter)[1 - _NGRAM_ORDER :]
                    )
                    next_backpointer = backpointer, letter
                if next_state not in next_paths or cost < next_paths[next_state][0]:
                    next_paths[next_state] = cost, next_backpointer
                    best_cost = min(best_cost, cost)
        beam = [
            (state, path)
            for state, path in next_paths.items()
            if path[0] <= best_cost + _BEAM_WIDTH
        ]
        if len(beam) > _BEAM_PATHS:
            beam = heapq.nsmallest(_BEAM_PATHS, beam, key=lambda entry: entry[1][0])
        return dict(beam)


def _build_lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the ``(letter, cost)`` candidates for each character, followed by a final word boundary."""
    prev_char = prev_prev_char = ""
    for char, next_char in zip(token, token[1:] + _WORD_BOUNDARY):
        if char.isalpha():
            candidates = [(char, 0.0)]
            if (unaccented := _strip_accents(char)) != char:
                candidates.append((unaccented, _STRAY_ACCENT))
        elif char in HOMOGLYPHS:
            candidates = [(letter, _SUBSTITUTION_COST) for letter in HOMOGLYPHS[char]]
            candidates.append(
                (
                    _WORD_BOUNDARY,
                    (
                        _PUNCTUATION_COST
                        if char in "!(|" or char == prev_char
                        else _EXTRA_SYMBOL_COST
                    ),
                )
            )
        else:
            candidates = [("", _FILLER_COST), (_WORD_BOUNDARY, _PUNCTUATION_COST)]
            if char == "*" and prev_char.isalnum() and next_char.isalnum():
                candidates += [
                    (letter, _MASKED_LETTER_COST) for letter in ascii_lowercase
                ]
        if {char, *HOMOGLYPHS.get(char, "")} & {
            prev_char,
            *HOMOGLYPHS.get(prev_char, ""),
        }:
            candidates.append(
                (
                    "",
                    (
                        _ADDITIONAL_REPEAT_COST
                        if prev_char == prev_prev_char
                        else _FIRST_REPEAT
                    ),
                )
            )
        yield candidates
        if not char.isspace():
            prev_char, prev_prev_char = char, prev_char
    yield [(_WORD_BOUNDARY, 0.0)]
