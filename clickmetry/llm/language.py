"""Language of each span of a text, and of the text as a whole.

Every word gets a log-likelihood under each language from its letter trigrams.
Only languages written in the word's script are candidates. Viterbi's algorithm
then finds the best labelling of the word sequence when each change of language
costs a penalty, so single foreign words do not break a span but passages do.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmetry.llm.words import blocks

CELLS = 1 << 16
SWITCH_PENALTY = 12.0
UNKNOWN = "und"

# Scripts by the first byte of a letter in UTF-8; ASCII and C3 to CB are Latin.
_SCRIPTS = np.zeros(256, np.uint16)
_SCRIPTS[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCC)]] = 1
for _bit, _first, _last in ((1, 0xCD, 0xCF), (2, 0xD0, 0xD4), (3, 0xD5, 0xD6), (4, 0xD7, 0xD7), (5, 0xD8, 0xDD),
                            (6, 0xE0, 0xE0), (7, 0xE1, 0xE1), (8, 0xE3, 0xE3), (9, 0xE4, 0xE9), (10, 0xEA, 0xED)):
    _SCRIPTS[_first:_last + 1] = 1 << _bit
_FOLD = np.array([32 if b < 65 or 90 < b < 97 or 122 < b < 128 else b + 32 if b < 91 else b for b in range(256)], np.uint8)


def _letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes in lower case with blanks for all else, trigram cells, word starts, first word of each text)``."""
    data = _FOLD[np.frombuffer(b" " + b" ".join(texts) + b"  ", np.uint8)]
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data[1:][capital] += 32
    codes = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    cells = np.concatenate([[0], codes * np.uint32(0x9E3779B1) >> np.uint32(16), [0]])
    blank = data == 32
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    begins = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return data, cells, starts, np.searchsorted(starts, begins)


class LanguageModel:
    def __init__(self, texts: list[bytes], languages: list[str]):
        self.names = sorted(set(languages))
        counts, scripts = np.zeros((CELLS, len(self.names))), np.zeros((16, len(self.names)))
        for number, name in enumerate(self.names):
            for text in (t for t, language in zip(texts, languages) if language == name):
                data, cells, *_ = _letters([text])
                np.add.at(counts[:, number], cells[data != 32], 1)
                scripts[:, number] += [np.count_nonzero(_SCRIPTS[data] == 1 << bit) for bit in range(16)]
        smooth = counts + 0.1
        self.table = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
        used = scripts > 0.01 * scripts.sum(axis=0)
        self.scripts = (used * (1 << np.arange(16))[:, None]).sum(axis=0).astype(np.uint16)

    def word_scores(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each word in each language, and the first word of each text."""
        data, cells, starts, offsets = _letters(texts)
        if not len(starts):
            return np.zeros((0, len(self.names)), np.float32), offsets
        scores = self.table[cells]
        scores[data == 32] = 0
        scores = np.add.reduceat(scores, starts)
        written = np.bitwise_or.reduceat(_SCRIPTS[data], starts)
        foreign = (written[:, None] & ~self.scripts) != 0
        scores[foreign & ~foreign.all(axis=1)[:, None]] = -1e4  # a word in a script of no language is no evidence
        scores[foreign.all(axis=1)] = 0
        return scores, offsets


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Number of the language of each word on the path with the highest score, less ``penalty`` for each change."""
    best = int(scores.sum(axis=0, dtype=np.float64).argmax())
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)])
    stretch = (gains - np.minimum.accumulate(gains, axis=0)).max()
    # No stretch in another language pays for one change, nor do one from the start and one to the end together, which need only one.
    if stretch <= penalty and gains.max() + (gains[-1] - gains).max() <= penalty:
        return np.full(len(scores), best)
    total, back = scores[0].astype(np.float64), np.empty(scores.shape, np.int64)
    stay = np.arange(len(total))
    for i in range(1, len(scores)):
        top = int(total.argmax())
        moved = total[top] - penalty > total
        back[i] = np.where(moved, top, stay)
        total = np.where(moved, total[top] - penalty, total) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(t or "", language) for batch in batches for t, language in zip(batch["text"].to_pylist(), batch["lang"].to_pylist())]
    if rows:
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(LanguageModel([t.encode() for t, _ in rows], [x for _, x in rows]))]})


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit the model in one task to ``labelled`` (``text, lang``), which must be a bounded sample; None without a row."""
    found = labelled.select("text", "lang").repartition(1).mapInArrow(_train, "model binary").first()
    return pickle.loads(found.model) if found else None


def _describe(model: LanguageModel, text: bytes, scores: np.ndarray) -> tuple[str, float, list[dict]]:
    if not len(scores) or not any(map(str.isalpha, text.decode())):
        return UNKNOWN, 0.0, []
    path = best_path(scores)
    turns = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
    spans = [{"lang": model.names[path[a]], "first_word": int(a), "words": int(b - a)} for a, b in zip(turns, turns[1:])]
    words = np.bincount(path, minlength=len(model.names))
    best = int(words.argmax())
    totals = scores[path == best].sum(axis=0, dtype=np.float64)
    return model.names[best], float(words[best] / len(path) / np.exp(np.minimum(totals - totals[best], 0)).sum()), spans


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` are stretches of words in one language. The language with most words is the text's, and ``score``
    (0 to 1) is its share of the words times its probability there. A text that is NULL or has no letters
    is ``und`` with score 0, as is every text without a model. An empty table gives no rows.
    """
    if model is None:
        spans = F.array().cast("array<struct<lang:string,first_word:long,words:long>>")
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), spans.alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, texts in blocks(batch["text"]):
                scores, offsets = model.word_scores(texts)
                found += [_describe(model, text, scores[a:b]) for text, a, b in zip(texts, offsets, offsets[1:])]
            spans = pa.array([f[2] for f in found], pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), spans],
                                             names=["doc_id", "lang_pred", "score", "spans"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:long,words:long>>"))
