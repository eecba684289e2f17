"""Token counts of documents under a unigram vocabulary, without making the tokens.

A unigram tokenizer picks the pieces of a word whose log probabilities have the largest sum.
To count them, it is enough to carry the best sum and its number of pieces along the word.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from qadump.llm.tables import text_table

SPACE = "▁"
#: Words whose counts a task remembers at most before it starts afresh.
REMEMBERED_WORDS = 500_000


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """``piece, log probability`` of a SentencePiece file, most frequent piece first.

    The files of merge-based tokenizers rank their pieces instead of giving probabilities;
    Zipf's law turns a rank into one.  Log probabilities are rounded to 1/1024, so sums are
    exact and equal sums are ties on every machine.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return [(piece, -round(1024 * (math.log(rank + 1) + total)) / 1024) for rank, piece in enumerate(pieces)]


@lru_cache(maxsize=1)
def piece_counter(model_file: str):
    """A function from a word to its number of pieces."""
    import ahocorasick

    vocabulary = unigram_vocabulary(model_file)
    pieces = ahocorasick.Automaton()
    for piece, score in vocabulary:
        pieces.add_word(piece, (len(piece), score))
    pieces.make_automaton()
    unknown = min(score for _, score in vocabulary) - 10.0
    never = -math.inf

    def count(word: str) -> int:
        best, pieces_to = [0.0] + [never] * len(word), [0] * (len(word) + 1)
        matches = pieces.iter(word)
        end, match = next(matches, (len(word), None))
        for i, char in enumerate(word):
            known = False
            # The automaton gives the pieces that end here from the longest to the shortest,
            # so with a strict comparison the longest last piece wins a tie.
            while end == i:
                length, score = match
                known |= length == 1
                start = i + 1 - length
                if best[start] + score > best[i + 1]:
                    best[i + 1], pieces_to[i + 1] = best[start] + score, pieces_to[start] + 1
                end, match = next(matches, (len(word), None))
            if not known and best[i] + unknown > best[i + 1]:
                # A character outside the vocabulary is written as its UTF-8 bytes.
                best[i + 1], pieces_to[i + 1] = best[i] + unknown, pieces_to[i] + len(char.encode())
        return pieces_to[-1]

    return count


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``documents``; an empty or NULL text has none.

    A word reaches from a space, which belongs to it, to the next one, and the text counts as
    if a space stood before it.  Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, known = piece_counter(model_file), {}
        blank = pieces_of(SPACE)
        for batch in batches:
            counts = []
            for text in batch.column(1):
                text = text.as_py() or ""
                total = 0
                for w, times in Counter(text.replace(SPACE, " ").split(" ")).items() if text else ():
                    n = known.get(w)
                    if n is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        n = known[w] = pieces_of(SPACE + w)
                    total += n * times
                if text[:1] in (" ", SPACE):
                    total -= blank  # the space that begins the text is not doubled
                counts.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(text_table(spark, folder, "documents"), model_file)
