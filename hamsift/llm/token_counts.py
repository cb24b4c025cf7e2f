"""Token counts of texts under a unigram model, without writing out the tokens.

Distinct words form a trie. Every node has the best score by which pieces of the
vocabulary can spell the path to it, and how many pieces that takes; words that
share a prefix share this work. The count at a word's last node is the number of
its tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column

from hamsift.llm.chunks import ChunkTable, slices, text_function

MARKER = "▁"


class UnigramTrie:
    """Counts the pieces of words' best segmentations.

    ``scores`` has a log probability for each piece. A character that no piece
    holds counts as one token for each of its UTF-8 bytes, at a score under that
    of the rarest piece. Ties go to fewer tokens.
    """

    def __init__(self, scores: dict[str, float]):
        #: Scores of pieces; None for what is only the end of some piece.
        self._endings: dict[str, float | None] = dict.fromkeys(p[start:] for p in scores for start in range(len(p)))
        self._endings.update(scores)
        self._unknown = min(scores.values()) - 10.0

    def count(self, words: list[str]) -> dict[str, int]:
        """Token count of every word.

        In sorted order the words visit their trie depth first, so each node is worked
        out once and only those on the path to the last word are held.
        """
        endings, unknown, nothing = self._endings.get, self._unknown, object()
        counts, last, best, tokens = {}, "", [0.0], [0]
        for word in sorted(words):
            shared = 0
            for one, other in zip(word, last):
                if one != other:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                width = len(word[end - 1].encode())
                top, count = best[-1] + width * unknown, tokens[-1] + width
                for start in range(end - 1, -1, -1):
                    score = endings(word[start:end], nothing)
                    if score is nothing:
                        break
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and tokens[start] + 1 < count:
                            top, count = score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            counts[word], last = tokens[-1], word
        return counts


def zipf_scores(model_path: str) -> dict[str, float]:
    """Log probabilities for a vocabulary that is listed from frequent to rare: piece r has p ~ 1 / r."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(usual) + 1))
    return {model.id_to_piece(i): -math.log(rank * total) for rank, i in enumerate(usual, 1)}


@lru_cache(maxsize=1)
def _trie(model_path: str) -> UnigramTrie:
    return UnigramTrie(zipf_scores(model_path))


def _count_table(model_path: str) -> ChunkTable:
    trie = _trie(model_path)

    def resolve(words: list[str]) -> list[int]:
        counts = trie.count([MARKER + word for word in words])
        return [counts[MARKER + word] for word in words]

    return ChunkTable(resolve)


def token_count(text: Column, model_path: str) -> Column:
    """Tokens in the whole text (bigint); words are split at white space. Null and empty texts have 0."""

    def count(table: ChunkTable, texts: Iterable[str | None]) -> pa.Array:
        totals = [sum(values) for group in slices(texts) for values in table.look_up([t.split() for t in group])]
        return pa.array(totals, pa.int64())

    return text_function("bigint", lambda: _count_table(model_path), count)(text)
