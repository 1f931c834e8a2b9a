"""Token counts under a unigram model, scoring each shared word beginning once.

The best way to cut a word into pieces is found by going through its
characters and keeping, for every prefix, the best score and its number of
pieces.  Words with a common beginning share these numbers.  So the distinct
words are laid into a trie, whose nodes are scored once each; a word's last
node holds its count.  The words are visited in sorted order, which walks the
trie branch by branch, so that only the current branch is kept in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.bytetext import slices

WORD_START = "▁"
BATCH_BYTES = 16 << 20
_SPACES = str.maketrans("\t\n\v\f\r", "     ")


def load_pieces(path: str) -> dict[str, float]:
    """The pieces of a vocabulary file with their scores.

    The file orders its pieces by how early they were merged, which follows
    their frequency, so a piece's log-probability is taken from its rank by
    Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usual = [k for k in range(model.get_piece_size())
             if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    return {model.id_to_piece(k): -math.log(rank + 1) for rank, k in enumerate(usual, 1)}


def count_words(words: list[str], pieces: dict[str, float], longest: int) -> Iterator[int]:
    """The number of pieces in the best cut of each word, for sorted words.

    A character that is no piece costs one token for each of its bytes.
    """
    least = min(pieces.values(), default=0.0) - 10
    scores, counts, last = [0.0], [0], ""
    for word in words:
        shared, most = 0, min(len(word), len(last))
        while shared < most and word[shared] == last[shared]:
            shared += 1
        del scores[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            best, count = scores[end - 1] + size * least, counts[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = pieces.get(word[start:end])
                if score is not None and scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
            scores.append(best)
            counts.append(count)
        last = word
        yield counts[-1]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for every document.

    Words are parted by ASCII white space and start with the vocabulary's
    word mark.  Null and empty texts have no words and no tokens; repeated rows
    are counted alike.  Other columns aren't read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(vocabulary)
        longest = max(map(len, pieces), default=1)
        for batch in batches:
            for part in slices(batch, most_bytes=BATCH_BYTES):
                texts = [[w for w in (text or "").translate(_SPACES).split(" ") if w] for text in part.column(1).to_pylist()]
                distinct = sorted(set().union(*texts))
                known = dict(zip(distinct, count_words([WORD_START + w for w in distinct], pieces, longest)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.array([len(t) for t in texts], np.int64)),
                     pa.array(np.array([sum(map(known.__getitem__, t)) for t in texts], np.int64))],
                    names=["doc_id", "n_words", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")
