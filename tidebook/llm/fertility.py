"""Compute tokenizer fertility metrics with public tokenizers, along with basic text statistics."""

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import sentencepiece
import tiktoken

from tidebook.llm import packets

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, chars_per_token double, byte_fallback_share double, token_entropy double"
)

DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Character classes for each Unicode script. Later entries take precedence where classes overlap.
SCRIPTS = {
    "Other": r"\p{L}",
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Hangul": r"\p{Hangul}",
    "Han and kana": r"\p{Han}\p{Hiragana}\p{Katakana}",
}

# Pre-tokenization pattern applied before byte-level BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_REPEAT_WINDOW = 5
# Tokenizers would treat these characters as the start of a word.
_OTHER_SPACE = re.compile("[^\\S ]|\N{LOWER ONE EIGHTH BLOCK}")
# BPE merging is superlinear in word length, so longer words are split with newlines.
_MAX_SEGMENT_LENGTH = 256
_BATCH_BYTES = 500_000
_MOST_KNOWN_WORDS = 600_000
_MOST_KNOWN_BYTES = 10_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a SentencePiece model (`.model`) or a byte-level BPE ranks file (`.tiktoken`)."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a local vocabulary file. Its contents are shipped to the executors, so they do not need the file."""
        if Path(path).suffix not in (".model", ".tiktoken"):
            raise ValueError(f"{path} is neither a .model nor a .tiktoken file.")
        return cls(Path(path).suffix, Path(path).read_bytes())


def default_vocabularies(directory: str | None = None) -> list[Vocabulary]:
    """Load the default SentencePiece and byte-level BPE vocabularies from `directory` (default: $TOKENIZER_DIR)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name a folder with {' and '.join(DEFAULT_VOCABULARIES)}, or set TOKENIZER_DIR."
        )
    return [Vocabulary.read(Path(directory, name)) for name in DEFAULT_VOCABULARIES]


class _Tokenizer:
    """A tokenizer for one vocabulary, with a token cache indexed by word id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if vocabulary.suffix == ".model":
            self._model = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.content
            )
            self._is_bytes = np.array(
                self._model.is_byte(list(range(self._model.vocab_size())))
            )
        else:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, vocabulary.content.splitlines())
            }
            self._model = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._is_bytes, self._opens_word = np.zeros(
                (2, max(ranks.values()) + 1), bool
            )
            self._is_bytes[list(ranks.values())] = [
                token.decode(errors="ignore").encode() != token for token in ranks
            ]
            self._opens_word[list(ranks.values())] = [
                token.startswith(b" ") for token in ranks
            ]
        self.forget()

    def forget(self) -> None:
        self._tokens, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: str) -> None:
        """Tokenize the space-separated words and append their tokens to the cache."""
        if isinstance(self._model, tiktoken.Encoding):
            tokens = np.array(self._model.encode_ordinary(" " + words), np.int32)
            ends = np.append(np.flatnonzero(self._opens_word[tokens])[1:], len(tokens))
        else:
            word_tokens = self._model.encode(words.split(" "), num_threads=1)
            tokens = np.fromiter(chain.from_iterable(word_tokens), np.int32)
            ends = np.cumsum(list(map(len, word_tokens)))
        self._tokens, self._ends = np.append(self._tokens, tokens), np.append(
            self._ends, ends + len(self._tokens)
        )

    def figures(
        self, words: np.ndarray, owners: np.ndarray, n_texts: int
    ) -> list[np.ndarray]:
        """Return each text's token count, byte-fallback (partial character) token count and token entropy."""
        ends = self._ends[words + 1]
        lengths = ends - self._ends[words]
        tokens = self._tokens[
            np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(lengths)
        ]
        text_token_keys, counts = np.unique(
            owners.repeat(lengths) * len(self._is_bytes) + tokens, return_counts=True
        )
        text_ids, token_ids = np.divmod(text_token_keys, len(self._is_bytes))
        n_tokens, n_fallback, n_pairs = (
            np.bincount(text_ids, counts * weight, n_texts)
            for weight in (1, self._is_bytes[token_ids], counts - 1)
        )
        return [
            n_tokens,
            n_fallback,
            np.log2((n_tokens * (n_tokens - 1) + 1) / (n_pairs + 1)),
        ]


class TextProfiler:
    """Compute a `METRICS_SCHEMA` row for each text.

    Words are tokenized independently, each with a leading space, so text layout has no effect and tokens can be
    cached per word. Token metrics are averaged across vocabularies so that no single one's coverage gaps dominate.
    Entropy is the collision entropy (Renyi order 2) in bits: the negative log probability that two tokens of the
    text are equal. Unlike Shannon entropy, it can be estimated without bias from text length.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self._tokenizers = list(map(_Tokenizer, vocabularies))
        self._forget_words()
        self._script_names = [None, *SCRIPTS]
        self._script_of = np.zeros(0x110000, np.uint8)
        characters = "".join(map(chr, range(0x34000)))
        for script_id, char_class in enumerate(SCRIPTS.values(), 1):
            for match in regex.finditer(f"[{char_class}]+", characters):
                self._script_of[match.start() : match.end()] = script_id

    def __call__(self, texts: Iterable[bytes]) -> Iterator[tuple]:
        for batch in packets.batched(texts, len, _BATCH_BYTES):
            word_ids, word_counts = self._numbered_words(batch)
            text_ids = np.arange(len(batch)).repeat(word_counts)
            repeat_counts = np.bincount(
                text_ids[_is_repeated(word_ids, text_ids)], minlength=len(batch)
            ).tolist()
            mean_metrics = np.mean(
                [
                    tokenizer.figures(word_ids, text_ids, len(batch))
                    for tokenizer in self._tokenizers
                ],
                axis=0,
            )
            yield from map(
                self._row, batch, word_counts, repeat_counts, *mean_metrics.tolist()
            )

    def _row(
        self,
        text: bytes,
        words: int,
        n_repeated: int,
        n_tokens: float,
        n_fallback: float,
        entropy: float,
    ) -> tuple:
        if not words:
            return 0, 0, 0, 0, 0, None, 0, None, None, None
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        script_counts = np.bincount(self._script_of.take(code_points))
        script_counts[0] = 0
        n_chars = len(code_points) - _count_characters(text, _WHITE_SPACE)
        n_tokens = max(n_tokens, 1)
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts = (
            words,
            n_chars,
            _count_characters(text, _SYMBOLS),
            len(lines) - len(set(lines)),
            n_repeated,
        )
        token_metrics = (n_chars + words) / n_tokens, n_fallback / n_tokens, entropy
        return (
            *counts,
            self._script_names[script_counts.argmax()],
            round(n_tokens),
            *token_metrics,
        )

    def _numbered_words(self, texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """Return the concatenated word ids and per-text word counts, caching the tokens of any new words."""
        if (
            len(self._numbers) > _MOST_KNOWN_WORDS
            or self._known_bytes > _MOST_KNOWN_BYTES
        ):
            self._forget_words()
        n_cached = len(self._numbers)
        word_ids = [
            np.fromiter(map(self._numbers.__getitem__, text.split()), np.int64)
            for text in texts
        ]
        if new_words := list(
            islice(reversed(self._numbers), len(self._numbers) - n_cached)
        )[::-1]:
            self._known_bytes += sum(map(len, new_words))
            joined = _OTHER_SPACE.sub(
                "_", b" ".join(new_words).decode(errors="replace")
            )
            if max(map(len, new_words)) > _MAX_SEGMENT_LENGTH:
                joined = re.sub(
                    rf"\S{{{_MAX_SEGMENT_LENGTH}}}(?=\S)", "\\g<0>\n", joined
                )
            for tokenizer in self._tokenizers:
                tokenizer.learn(joined)
        return np.concatenate(word_ids), list(map(len, word_ids))

    def _forget_words(self) -> None:
        self._numbers, self._known_bytes = defaultdict(count().__next__), 0
        for tokenizer in self._tokenizers:
            tokenizer.forget()


def _count_characters(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _is_repeated(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(
        owners[: 1 - _REPEAT_WINDOW] == owners[_REPEAT_WINDOW - 1 :]
    )
    word_hashes = window_hashes = packets.mix64((owners << 40 | words).view(np.uint64))
    for offset in range(1, _REPEAT_WINDOW):
        window_hashes = packets.extend(window_hashes[:-1], word_hashes[offset:])
    sorted_hashes = np.sort(window_hashes[starts])
    repeat_starts = starts[
        pd.Index(window_hashes[starts]).isin(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
    ]
    mask = np.zeros(len(words), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[repeat_starts + offset] = True
    return mask
