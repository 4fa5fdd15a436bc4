"""Token counts of a unigram tokenizer, without making the tokens.

The best segmentation of a text is the one with the highest sum of piece scores.  An
Aho-Corasick automaton lists every vocabulary piece that ends at each character; the
dynamic program over those ends carries only the best score and the number of tokens.
Ties go to the piece that starts first.  Characters outside the vocabulary cost 10 more
than the worst piece and count as one token per UTF-8 byte where the vocabulary has byte
pieces, else one token for each run of them.

Spaces stand in pieces only in front of a word or by themselves, so a text is counted word by
word, each with all spaces before it, and repeated words are looked up.

Odd input: a null or empty text has no tokens and a score of 0; repeated rows are counted
each; input columns named like a result are replaced by it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aerolog.llm.tables import without

MARK = "▁"
SPACED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000


def load_vocabulary(path: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces with their scores, and whether unknown characters fall back to bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return pieces, any(model.is_byte(i) for i in ids)


class WordCounter(dict):
    """word -> (score, tokens); words not seen before are segmented on first use."""

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool):
        import ahocorasick

        super().__init__()
        self.byte_fallback = byte_fallback
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> tuple[float, int]:
        n = len(word)
        best: list[tuple[float, int, bool]] = [(0.0, 0, False)] * (n + 1)  # score, tokens, ends in unknown characters
        matches = self.automaton.iter(word)
        end, piece = next(matches, (n, None))
        for at in range(n):
            score, tokens, unknown, single = None, 0, False, False
            while end == at:  # longest first, so the earliest start keeps a tie
                length, value = piece
                single |= length == 1
                before = best[at + 1 - length]
                if score is None or before[0] + value > score:
                    score, tokens, unknown = before[0] + value, before[1] + 1, False
                end, piece = next(matches, (n, None))
            if not single:
                before = best[at]
                if score is None or before[0] + self.unknown > score:
                    cost = len(word[at].encode("utf-8", "surrogatepass")) if self.byte_fallback else 1 - before[2]
                    score, tokens, unknown = before[0] + self.unknown, before[1] + cost, True
            best[at + 1] = (score, tokens, unknown)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if n <= 64:
            self[word] = best[n][:2]
        return best[n][:2]

    def count(self, text: str | None) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        marked = text.replace(" ", MARK)
        found = [self[word] for word in SPACED_WORD.findall(marked if marked[0] == MARK else MARK + marked)]
        return sum(x[0] for x in found), sum(x[1] for x in found)


def count_tokens(documents: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``documents`` without the text, plus ``n_tokens`` and the segmentation's ``score``.

    ``vocabulary`` is a SentencePiece model file whose scores rank the pieces; by default
    the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    pieces, byte_fallback = load_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    results = ("n_tokens", "score")
    rest = without(documents, {"n_tokens", "score"} - {text.lower()})
    kept = [f for f in rest.schema if f.name != text]
    schema = T.StructType([*kept, T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(pieces, byte_fallback)
        for batch in batches:
            at = batch.schema.get_field_index(text)
            found = [counter.count(value) for value in batch.column(at).to_pylist()]
            own = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in own], pa.array([x[1] for x in found], pa.int64()), pa.array([x[0] for x in found], pa.float64())],
                [*[batch.schema.names[i] for i in own], *results])

    return rest.mapInArrow(run, schema)
