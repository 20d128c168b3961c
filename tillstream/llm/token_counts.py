"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds all vocabulary pieces in a text. The Viterbi algorithm then tracks
only the best path's score and token count at each position.

Tokenization follows the Unigram model of the `tokenizers` library, with spaces replaced by `▁`,
one extra `▁` prepended to the text, and no other normalisation:

* Ties between paths to the same position go to the path with the longest last piece.
* A character with no single-character piece can match as unknown, at the minimum score minus 10.
* Consecutive unknown characters count as one token, or one per byte if byte fallback is enabled.

Scores are summed per word. This is exact as long as score sums are exact in 64 bits, which holds
for the 32-bit scores of a SentencePiece model.
"""

import math
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import doc_id, broadcast_model, text_or_empty
from tillstream.llm.subwords import UnigramVocabulary

SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_WORD_PATTERN = re.compile(" *[^ ]+| +")
_REMEMBERED_WORDS = 1 << 20
_REMEMBERED_LENGTH = 32


class TokenCounter(dict):
    """Token counter that uses its dict entries as a bounded cache of per-word token counts."""

    def __init__(self, vocabulary: UnigramVocabulary):
        if not any(vocabulary.scores):
            raise ValueError("The vocabulary has no pieces")
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._pieces_span_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary.scores
        )
        self._unknowns_span_words = (
            SPACE_MARKER not in vocabulary.scores and not vocabulary.byte_fallback
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        if not text:
            return 0
        if self._pieces_span_words or self._unknowns_span_words:
            return self[" " + text]
        return sum(
            map(
                self.__getitem__,
                _WORD_PATTERN.findall(" " + text.replace(SPACE_MARKER, " ")),
            )
        )

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word.replace(" ", SPACE_MARKER))
        if len(self) < _REMEMBERED_WORDS and len(word) <= _REMEMBERED_LENGTH:
            self[word] = count
        return count

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._vocabulary.scores.items():
            automaton.add_word(piece, (len(piece), score, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self._vocabulary.scores if len(piece) == 1)

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, longest first, so requiring a strictly higher score
        breaks ties in favour of the longest piece.
        """
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown = (1, self._unknown_score, True)
            unknown_matches = (
                (end, unknown)
                for end, char in enumerate(text)
                if char not in self._characters
            )
            matches = sorted(
                chain(matches, unknown_matches), key=lambda match: match[0]
            )
        # Index i holds the best path ending at character i; index -1 holds the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for end, (length, score, is_unknown) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                n_tokens = (
                    self._unknown_tokens(text[end], ends_with_unknown[prev_end])
                    if is_unknown
                    else 1
                )
                best_scores[end], counts[end] = score, counts[prev_end] + n_tokens
                ends_with_unknown[end] = is_unknown
        return counts[-2]

    def _unknown_tokens(self, character: str, follows_unknown: bool) -> int:
        if self._vocabulary.byte_fallback:
            return len(character.encode())
        return 0 if follows_unknown else 1


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row. Both counts are 0 for empty or null text.

    Requires no shuffle. Special token strings are treated as ordinary text.
    """
    counter = broadcast_model(docs.sparkSession, TokenCounter(vocabulary))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [counter.value.count(text.as_py()) for text in batch["text"]]
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(doc_id(), n_bytes, text_or_empty())
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
