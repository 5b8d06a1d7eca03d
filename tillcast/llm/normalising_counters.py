"""Token counters with a single-token fast path, for tokenizers that normalise text before splitting it."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# SentencePiece replaces spaces with this marker. Consecutive markers belong to the following word.
_MARKED_WORD = re.compile("▁+[^▁]*")


class FastPathCounter(ABC):
    """Base token counter. `whole` holds the vocabulary entries verified, by encoding each one, to be a single token."""

    def __init__(self, vocabulary: Iterable[str]):
        self.whole = frozenset(
            entry for entry in vocabulary if self.merged_length(entry) == 1
        )

    @abstractmethod
    def pre_tokens(self, text: str) -> Iterable[str | None]:
        """Split a text into pre-tokens, which merges never cross. Special tokens are returned as None."""

    @abstractmethod
    def merged_length(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token after applying all merges."""

    def count(self, texts: pa.Array) -> np.ndarray:
        @cache
        def count_tokens(pre_token: str | None) -> int:
            return (
                1
                if pre_token is None or pre_token in self.whole
                else self.merged_length(pre_token)
            )

        return np.array(
            [
                sum(map(count_tokens, self.pre_tokens(text or "")))
                for text in texts.to_pylist()
            ],
            np.int64,
        )


class NormalisingCounter(FastPathCounter):
    """Token counter for a `tokenizers` file with a normaliser or an end-of-word suffix."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(str(tokenizer_file))
        model = self.tokenizer.model
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if getattr(model, "dropout", None) or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "the tokenizer must have no dropout, and no special token that depends on its neighbours"
            )
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if (
            pre_tokenizer is None
            or b'"prepend_scheme":"first"' in pre_tokenizer.__getstate__()
        ):
            raise ValueError(
                "the tokenizer must split texts into pre-tokens, and treat the first like all others"
            )
        self._raw_special = special_token_pattern(
            token.content for token in added_tokens if not token.normalized
        )
        self._normalised_special = special_token_pattern(
            self._normalised(token.content)
            for token in added_tokens
            if token.normalized
        )
        word_suffix = getattr(model, "end_of_word_suffix", None) or ""
        super().__init__(
            entry.removesuffix(word_suffix)
            for entry in self.tokenizer.get_vocab(with_added_tokens=False)
        )

    def pre_tokens(self, text: str) -> Iterator[str | None]:
        segments = map(self._normalised, self._raw_special.split(text)[::2])
        parts = (
            part
            for segment in segments
            for part in self._normalised_special.split(segment)[::2]
        )
        for i, part in enumerate(parts):
            if i:
                yield None
            yield from (
                pre_token
                for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)
            )

    def merged_length(self, pre_token: str) -> int:
        return len(self.tokenizer.model.tokenize(pre_token))

    def _normalised(self, text: str) -> str:
        return (
            text
            if self.tokenizer.normalizer is None
            else self.tokenizer.normalizer.normalize_str(text)
        )


class SentencePieceCounter(FastPathCounter):
    """Token counter for a SentencePiece model that marks the start of every word and has no multi-word pieces."""

    def __init__(self, model_file: str):
        self.processor = SentencePieceProcessor(model_file=str(model_file))
        pieces = [
            piece
            for piece in map(self.processor.id_to_piece, range(len(self.processor)))
            if "▁" in piece
        ]
        if self.processor.normalize("a b") != "▁a▁b" or not all(
            map(_MARKED_WORD.fullmatch, pieces)
        ):
            raise ValueError(
                "the model must mark the start of every word, and have no piece that spans several"
            )
        super().__init__(pieces)

    def pre_tokens(self, text: str) -> list[str]:
        return _MARKED_WORD.findall(self.processor.normalize(text))

    def merged_length(self, pre_token: str) -> int:
        # SentencePiece re-adds the leading marker, unless the remaining text is empty.
        return len(self.processor.encode(pre_token[1:])) or 1


def special_token_pattern(special_tokens: Iterable[str]) -> re.Pattern:
    """Build a longest-match regex whose `split` returns regular text at even indices and special tokens at odd ones."""
    return re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )
