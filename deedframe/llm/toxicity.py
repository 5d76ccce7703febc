"""Toxicity scores from compression distance.

Two zstandard dictionaries are built from labelled texts. Both hold the same
ordinary language; before it, one holds the words that mark toxic texts, the
other what is left of those words without their telling beginnings. A window of
text that compresses better with the first holds such words; in all other
windows the two lengths are nearly equal. How much is saved over a text's windows
is turned into a probability by a calibration fitted on the same labelled sample.

The dictionaries are small and fitted on a bounded sample (``sample_size`` texts
of each class); every text is then scored whole, window by window, where it was
read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

WINDOW_WORDS = 12
ORDINARY_BYTES = 60_000
TOXIC_BYTES = 8_000
#: Lengths in bytes of the word beginnings that are compared, a leading blank included.
STEM_BYTES = range(5, 13)
#: How many standard errors more often toxic texts hold a beginning than ordinary ones.
TELLING = 6.0
#: A toxic text with this many telling beginnings supports no further ones.
EXPLAINED = 3
#: Bytes saved in a window that holds a toxic word.
CLEAR_SAVING = 3


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _bare(word: bytes) -> bytes:
    """The word without punctuation, between blanks that mark its ends."""
    return b" " + word.strip(b".,;:!?\"'()") + b" "


def _stems(text: str) -> set[bytes]:
    """The beginnings of a text's words, and the words themselves."""
    words = {_bare(w) for w in _words(text)}
    return words.union(w[:n] for w in words for n in STEM_BYTES if n < len(w))


def _contrast(toxic: int, ordinary: int, n_toxic: int, n_ordinary: int) -> float:
    """Standard errors by which a share of toxic texts exceeds one of ordinary texts."""
    share = min((toxic + ordinary) / (n_toxic + n_ordinary), 0.999)
    error = (share * (1 - share) * (1 / n_toxic + 1 / n_ordinary)) ** 0.5
    return (toxic / n_toxic - ordinary / n_ordinary) / error if error else 0.0


def _telling_stems(toxic: list[str], ordinary: list[str]) -> tuple[bytes, ...]:
    """Beginnings of words that mark toxic texts.

    The most telling come first. Each next one has to tell among the texts that
    those before it leave unexplained, so that the other words of a toxic text
    with many near copies are not taken for toxic ones.
    """
    sizes = len(toxic), len(ordinary)
    counts = Counter(stem for text in toxic for stem in _stems(text))
    in_toxic = {stem: n for stem, n in counts.items() if n >= 3}
    del counts
    in_ordinary = Counter(stem for text in ordinary for stem in _stems(text) & in_toxic.keys())
    excess = {
        stem: n / sizes[0] - in_ordinary[stem] / sizes[1]
        for stem, n in in_toxic.items()
        if _contrast(n, in_ordinary[stem], *sizes) > TELLING
    }
    holders = defaultdict(list)
    for i, text in enumerate(toxic):
        for stem in _stems(text) & excess.keys():
            holders[stem].append(i)
    explained = np.zeros(len(toxic), int)
    chosen: list[bytes] = []
    for stem in sorted(excess, key=lambda s: (-excess[s], len(s), s)):
        if any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            continue
        open_texts = int((explained[holders[stem]] < EXPLAINED).sum())
        if _contrast(open_texts, in_ordinary[stem], *sizes) > TELLING:
            chosen.append(stem)
            explained[holders[stem]] += 1
    return tuple(chosen)


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The contents of the ordinary and of the toxic dictionary."""
    stems = _telling_stems(toxic, ordinary)
    marked = Counter(w for text in toxic for w in {_bare(w) for w in _words(text)} if w.startswith(stems))
    marked_words = [w for w, _ in marked.most_common()]
    rests = [w[next(len(s) for s in stems if w.startswith(s)) - 1 :] for w in marked_words]
    frequent = Counter(w for text in ordinary for w in _words(text)).most_common(ORDINARY_BYTES // 4)
    common = _joined((w for w, _ in frequent if not _bare(w).startswith(stems)), ORDINARY_BYTES, b" ")
    return _joined(rests, TOXIC_BYTES, b"") + common, _joined(marked_words, TOXIC_BYTES, b"") + common


def _joined(strings: Iterable[bytes], most: int, between: bytes) -> bytes:
    """The strings up to ``most`` bytes, the first ones last, where zstandard reaches them cheapest."""
    chosen, size = [], 0
    for string in strings:
        size += len(string) + len(between)
        if size > most:
            break
        chosen.append(string)
    return between.join(reversed(chosen))


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    parameters = zstd.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=4, target_length=32,
        strategy=zstd.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False,
    )
    dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstd.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


class WindowSavings:
    """Bytes saved by the toxic dictionary over a text's windows."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.plain, self.toxic = _compressor(ordinary).compress, _compressor(toxic).compress

    def __call__(self, text: str) -> tuple[float, ...]:
        """Root of the mean saving, largest saving, and number (as a logarithm) and share of windows with a clear saving."""
        words = _words(text)
        windows = [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]
        savings = [max(0, len(self.plain(w)) - len(self.toxic(w))) for w in windows]
        n = len(savings) or 1
        clear = sum(s >= CLEAR_SAVING for s in savings)
        return (sum(savings) / n) ** 0.5, float(min(max(savings, default=0), 12)), float(np.log1p(clear)), clear / n


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration of what they save."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from a text to the probability that it is toxic."""
        savings = WindowSavings(self.ordinary, self.toxic)

        def score(text: str) -> float:
            z = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], savings(text), strict=True))
            return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

        return score


def _calibrate(features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression with a light penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * features.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (labels - p)) - penalty @ w
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + penalty
        w = w + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return tuple(w.tolist())


def fit_toxicity(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_size: int = 5_000, sample_bytes: int = 64 << 20
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` texts and ``sample_bytes`` of each class.

    ``labels`` gives ids of ``df`` a label of 1 (toxic) or 0; rows with another
    label or without an id are ignored, a null text is empty, equal texts count
    once. The sample is drawn from the labels by a hash of the id, so only the
    texts drawn leave their place. The calibration weights the classes as they
    occur in all labels. Without texts of both classes every score is the share
    of toxic labels.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label in (0, 1)")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 53))
    drawn = [
        # a little more than the sample needs passes the bound, whatever the number of labels
        rows.where((F.col("label") == label) & (place <= F.lit(int(min(1.0, 1.5 * sample_size / n) * (1 << 53)))))
        .orderBy(place, "id")
        .limit(sample_size)
        for label, n in counts.items()
    ]
    texts: dict[int, list[str]] = {0: [], 1: []}
    if drawn:
        sample = F.broadcast(reduce(DataFrame.unionAll, drawn))
        named = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        so_far = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
        drawn_texts = named.join(sample, "id").dropDuplicates(["id", "label"]).withColumn("bytes", F.sum(F.octet_length("text")).over(so_far))
        found = {(r.label, r.text) for r in drawn_texts.where(F.col("bytes") <= sample_bytes).select("label", "text").collect()}
        for label, text in sorted(found):
            texts[label].append(text)
    total = sum(counts.values())
    if not (texts[0] and texts[1]):
        share = min(max(counts.get(1, 0) / total if total else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0))
    ordinary, toxic = _dictionaries(texts[1], texts[0])
    savings = WindowSavings(ordinary, toxic)
    features = np.array([savings(text) for label in (0, 1) for text in texts[label]])
    labels = np.repeat([0.0, 1.0], [len(texts[0]), len(texts[1])])
    importance = np.where(labels == 1, counts[1] / len(texts[1]), counts[0] / len(texts[0])) * len(labels) / total
    return ToxicityModel(ordinary, toxic, _calibrate(features, labels, importance))


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Append the probability that each text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without any toxic string.
    Other columns pass through; a column already named ``score_col`` is replaced.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = pa.array((score(text.as_py() or "") for text in batch.column(text_col)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_col])

    df = df.drop(score_col)
    return df.mapInArrow(apply, StructType([*df.schema.fields, StructField(score_col, DoubleType())]))
