"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic
passages.  Toxic documents consist mostly of ordinary words, so their passages are
the words whose beginnings are many times more frequent there than elsewhere.  Each
word of a text is a window: where the toxic dictionary compresses it to fewer bytes
than the ordinary one, it resembles toxic text.  A document's score comes from how
many windows pass each of several byte thresholds, calibrated on labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tapestry.llm import labelled, logistic

THRESHOLD = 0.3
#: Labelled documents to learn from, for each label.
MOST_LABELLED = 3000
DICTIONARY_BYTES = 32_768
#: Letters that words of one stem share, and how many times more frequent they are in toxic documents.
BEGINNING = 5
TELLING = 15
GAINS = (1, 2, 3, 4, 6)
#: Blanks before each window.  They compress alike with both dictionaries and keep
#: short windows from being stored uncompressed.
FRAME = b" " * 24
KEEP = 400_000


class Distance:
    """Bytes that the toxic dictionary saves on a word, remembered for words met before."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        options = zstandard.ZstdCompressionParameters.from_level(
            19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0
        )
        make = lambda data: zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(data), compression_params=options).compress
        self.ordinary, self.toxic = make(ordinary), make(toxic)
        self.known: dict[str, int] = {}

    def __call__(self, words: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > KEEP:
            known.clear()
        for word in set(words).difference(known):
            window = FRAME + word.encode("utf-8", "replace") + b" "
            known[word] = len(self.ordinary(window)) - len(self.toxic(window))
        return np.fromiter(map(known.__getitem__, words), "i8", len(words))


def features(text: str, distance: Distance) -> list[float]:
    """Log shares of the windows that reach each gain, with a prior for short texts."""
    gains = distance(text.lower().split())
    return [1.0, *(np.log((np.count_nonzero(gains >= g) + 0.2) / (len(gains) + 40)) for g in GAINS), np.log(len(gains) + 40)]


@dataclass(frozen=True)
class Classifier:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def scorer(self) -> Callable[[list[str]], list[float]]:
        distance = Distance(self.ordinary, self.toxic)
        return lambda texts: logistic.sigmoid(np.array([features(t, distance) for t in texts]) @ self.weights).tolist()


def _dictionary(words: list[str]) -> bytes:
    """A trained dictionary; few samples are repeated, as training needs many times its size."""
    samples = [f" {' '.join(x)} ".encode("utf-8", "replace") for x in batched(words, 12)]
    samples *= 1 + 10 * DICTIONARY_BYTES // (1 + sum(map(len, samples)))
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8, level=19).as_bytes()


def learn(ordinary: list[str], toxic: list[str], share: float) -> Classifier | None:
    """Dictionaries from half of the texts and calibration on the other half.

    `share` is the share of toxic documents outside the sample, where both labels may
    be drawn in other proportions.  None where there are too few labelled texts to train a dictionary.
    """
    begin = lambda word: word[:BEGINNING]
    ordinary, toxic = ([t.lower() for t in texts] for texts in (ordinary, toxic))
    plain, seen, holding = Counter(), Counter(), Counter()
    for text in ordinary[::2]:
        plain.update(map(begin, text.split()))
    for text in toxic[::2]:
        found = Counter(map(begin, text.split()))
        seen.update(found)
        holding.update(found.keys())
    ratio = TELLING * seen.total() / max(plain.total(), 1)
    least = min(5, 2 + len(toxic) // 100)
    telling = {x for x, n in seen.items() if holding[x] >= least and n > ratio * (plain[x] + 1)}
    passages = [w for t in toxic[::2] for w in t.split() if begin(w) in telling]
    language = [w for t in ordinary[::2] for w in t.split()][:: max(1, len(ordinary) // 500)]
    try:
        trained = _dictionary(language), _dictionary(passages)
    except zstandard.ZstdError:
        return None
    distance = Distance(*trained)
    x = np.array([features(t, distance) for t in ordinary[1::2] + toxic[1::2]])
    y = np.repeat([0.0, 1.0], [len(ordinary[1::2]), len(toxic[1::2])])
    weights = logistic.fit(x, y, 0.1)
    weights[0] += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    return Classifier(*trained, weights)


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Learns from at most `most` documents of each toxicity label; with too few to train
    a dictionary, every score is 0.  Null texts count as empty; repeated rows are
    scored alike.  An empty table gives no rows.
    """
    share = labelled.share(labels, "toxic") or 0.0
    model = learn(*labelled.sample(docs, labels, "toxic", most), share) if 0 < share < 1 else None
    return labelled.scored(docs, model.scorer if model else lambda: lambda texts: [0.0] * len(texts), THRESHOLD)
