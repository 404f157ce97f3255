"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

A single insult makes a sentence toxic, so each sentence is modelled as a bag of windows of one or
more words and takes the maximum window score (Andrews et al., "Support vector machines for
multiple-instance learning", 2002). Every window of a clean sentence is a negative example. In a
toxic sentence, only the top-scoring window (the witness) is positive. Longer texts are scored the
same way.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import nlargest
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.corpus import Batches, map_batches, deduplicate_by_id, texts, without
from clickloom.llm.evidence import label_sentences, extract_top_phrases
from clickloom.llm.spelling import BOUNDARY, FILLER, EncodedTexts
from clickloom.llm.string_kernel import LENGTH, WIDTH, KernelSVM, fit_svm
from clickloom.operators.selection import RowSelection
from clickloom.operators.skew import LookupTable
from clickloom.session import materialize, materialize_with_metrics, scratch_scope

_BLOCK_BYTES = 1 << 20
_SIGMOID_STEEPNESS = 4.0
_COST, _DISGUISE_COST = 3.0, 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the data used for training. They do not apply to scoring.

    Per class, the sample holds at most `sample_texts` whole texts totalling at most `sample_bytes`.
    The model is trained on the `positives` most frequent witnesses of the toxic sentences. Each of
    the `rounds` adds the `negatives` top-scoring clean windows as hard negatives; in the last two
    rounds, the executors mine them from about `search_bytes` of clean text. The kernel is
    approximated with at most `landmarks` windows, half from each class.
    """

    sample_texts: int = 4000
    sample_bytes: int = 10 << 20
    search_bytes: int = 128 << 20
    rounds: int = 5
    positives: int = 1000
    negatives: int = 1000
    landmarks: int = 1536


def margins(machine: KernelSVM, raw_texts: pa.Array | Sequence[bytes]) -> np.ndarray:
    """Return the maximum window margin of each text, or -inf for a text with no words."""
    encoded = EncodedTexts.of(raw_texts)
    max_margins = np.full(len(raw_texts), -np.inf)
    for windows in machine.scan(encoded):
        np.maximum.at(max_margins, encoded.text_of(windows.starts), windows.margins)
    return max_margins


def _score_batches(machine: Broadcast, batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text", _BLOCK_BYTES):
        score = (
            1 + np.tanh(_SIGMOID_STEEPNESS / 2 * margins(machine.value, batch["text"]))
        ) / 2
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": score})


def score_texts(docs: DataFrame, machine: KernelSVM) -> DataFrame:
    """Return `doc_id` and a toxicity `score` in [0, 1], where 0.5 or higher means toxic.

    Every window is scored regardless of text length. The score depends only on the text, so
    identical texts score the same. A text that is null, empty or has no letters or digits scores 0.
    See `corpus` for how null ids, duplicate ids and extra columns are handled. Empty input yields
    an empty result.
    """
    score_fn = partial(
        _score_batches, docs.sparkSession.sparkContext.broadcast(machine)
    )
    return map_batches(texts(docs), score_fn, "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, machine: KernelSVM, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    return without(docs, score_texts(docs, machine).filter(F.col("score") >= threshold))


def _interleave_filler(window: bytes) -> bytes:
    return bytes([FILLER]).join(window[i : i + 1] for i in range(len(window)))[:WIDTH]


def _obfuscate_window(window: bytes) -> list[bytes]:
    """Return obfuscated variants: interleaved with filler, split into letters, split into pairs."""
    boundary = bytes([BOUNDARY])
    letters = window.replace(bytes([BOUNDARY]), b"")
    splits = (
        [letters[max(i, 0) : i + size] for i in range(start, len(letters), size)]
        for size, start in ((1, 0), (2, 0), (2, -1))
    )
    return [
        _interleave_filler(window),
        *(boundary.join([b"", *chunks, b""])[:WIDTH] for chunks in splits),
    ]


def _positive_landmarks(window: bytes) -> list[bytes]:
    """Return the window and its n-grams, so that a word stem can outweigh its suffix."""
    ngrams = [window[i : i + LENGTH] for i in range(len(window) - LENGTH + 1)]
    return [window, *ngrams, *map(_interleave_filler, ngrams)]


def _find_margin_violations(machine: KernelSVM, clean: Batches) -> Batches:
    """Yield each `window` of the clean texts that violates the SVM margin, with its `margin`.

    A window is skipped if it scores at least as high without its first word.
    """
    for batch in arrays.rebatch_by_size(clean, "text", _BLOCK_BYTES):
        encoded = EncodedTexts.of(batch["text"])
        starts, ends, scores = machine.windows(encoded)
        is_dominated = np.append(
            (ends[:-1] >= ends[1:]) & (scores[:-1] <= scores[1:]), False
        )
        violations = np.flatnonzero((scores > max(-1, machine.bias)) & ~is_dominated)
        windows = pa.array(
            encoded.cut(starts[violations], ends[violations]), pa.binary()
        )
        yield pa.record_batch({"window": windows, "margin": scores[violations]})


def _mine_negatives_from_sentences(
    clean: Sequence[bytes], most: int, machine: KernelSVM
) -> Counter:
    text_array = arrays.to_binary_array(*EncodedTexts.joined(clean))
    counts, margin_by_window = Counter(), {}
    for violations in _find_margin_violations(
        machine, [pa.record_batch({"text": text_array})]
    ):
        windows = arrays.to_object_array(violations["window"])
        counts.update(windows)
        margin_by_window.update(zip(windows, violations["margin"].to_numpy()))
    return Counter(
        {
            window: counts[window]
            for window in nlargest(most, counts, margin_by_window.get)
        }
    )


def _mine_negatives_from_table(
    clean: DataFrame, weight: float, most: int, machine: KernelSVM
) -> Counter:
    violations_df = map_batches(
        clean, partial(_find_margin_violations, machine), "window binary, margin double"
    )
    ranked_df = (
        violations_df.groupBy("window", "margin")
        .count()
        .orderBy(F.desc("margin"), "window")
    )
    return Counter(
        {bytes(window): weight * n for window, _, n in ranked_df.limit(most).collect()}
    )


def _fit_windows(
    witnesses: list[bytes],
    negatives: Counter,
    negative_landmarks: list[bytes],
    config: TrainingConfig,
) -> KernelSVM:
    """Fit the SVM, augmenting repeated witnesses with obfuscated variants at a lower cost."""
    positives = dict(Counter(witnesses).most_common(config.positives))
    costs = {}
    landmarks = dict.fromkeys(chain.from_iterable(map(_positive_landmarks, positives)))
    for window, count in positives.items():
        variants = [
            v for v in _obfuscate_window(window) if count > 1 and v not in negatives
        ]
        costs |= dict.fromkeys(variants, _DISGUISE_COST * np.log(count))
    costs |= {window: _COST * np.log1p(count) for window, count in positives.items()}
    # The empty window is a negative example representing all text unlike anything in the sample.
    return fit_svm(
        [*costs, *negatives, b""],
        np.repeat([1.0, -1.0], [len(costs), len(negatives) + 1]),
        np.array(
            [
                *costs.values(),
                *_COST * np.log1p([*negatives.values()]),
                sum(costs.values()),
            ]
        ),
        [
            *islice(landmarks, config.landmarks - config.landmarks // 2),
            *negative_landmarks,
        ],
    )


def _update_witnesses(
    witnesses: list[bytes], machine: KernelSVM, bags: EncodedTexts
) -> list[bytes]:
    """Replace each misclassified witness with its sentence's top-scoring window, if toxic."""
    distinct = list(dict.fromkeys(witnesses))
    predicted_toxic = set(compress(distinct, machine.margins(distinct) >= 0))
    windows = machine.windows(bags)
    top_idx = arrays.argmax_per_group(bags.text_of(windows.starts), windows.margins)
    candidates = bags.cut(windows.starts[top_idx], windows.ends[top_idx])
    return [
        candidate if witness not in predicted_toxic and margin >= 0 else witness
        for witness, candidate, margin in zip(
            witnesses, candidates, windows.margins[top_idx], strict=True
        )
    ]


def fit_sentences(
    toxic: Sequence[bytes],
    clean: Sequence[bytes],
    config: TrainingConfig = TrainingConfig(),
    mine_negatives: Callable[[KernelSVM], Counter] | None = None,
) -> KernelSVM:
    """Train an SVM on labelled sentences.

    Each toxic sentence's witness (its positive window) starts as its most discriminative phrase.
    Each round updates the witnesses and mines hard negatives from twice as many clean sentences as
    the previous one; the hardest become landmarks. If given, `mine_negatives` is used in the last
    two rounds to search a larger corpus instead. It must return the model's hard negatives, hardest
    first, with their expected counts in the clean sentences.

    If no toxic sentence contains a word, the model classifies everything as clean.
    """
    bags = EncodedTexts.of(toxic)
    witnesses = extract_top_phrases(bags, EncodedTexts.of(clean))
    if not witnesses:
        return KernelSVM([], np.empty(0), -1.0)
    negatives, negative_landmarks = Counter(), []
    machine = _fit_windows(witnesses, negatives, negative_landmarks, config)
    for round_num, rounds_left in enumerate(reversed(range(config.rounds)), 1):
        if mine_negatives and rounds_left < 2:
            hard_negatives = mine_negatives(machine)
        else:
            clean_sample = clean[:: 1 << max(rounds_left - 2, 0)]
            hard_negatives = _mine_negatives_from_sentences(
                clean_sample, config.negatives, machine
            )
        negatives |= hard_negatives
        max_landmarks = config.landmarks // 2 * round_num // config.rounds
        negative_landmarks = list(
            dict.fromkeys([*negative_landmarks, *hard_negatives])
        )[:max_landmarks]
        witnesses = _update_witnesses(witnesses, machine, bags)
        machine = _fit_windows(witnesses, negatives, negative_landmarks, config)
    return machine


def _draw_stratified_sample(
    corpus_df: DataFrame, labelled_df: DataFrame, config: TrainingConfig
) -> list[tuple]:
    """Return (text, label) pairs, sampled per class in order of text hash."""
    label_by_id = {}
    for is_toxic in (False, True):
        bytes_left = config.sample_bytes
        class_df = labelled_df.filter(F.col("toxic") == is_toxic).orderBy("hash")
        for row in class_df.limit(config.sample_texts).collect():
            if row.size <= bytes_left:
                bytes_left, label_by_id[row.doc_id] = bytes_left - row.size, is_toxic
    ids_df = corpus_df.sparkSession.createDataFrame(
        [(doc_id,) for doc_id in label_by_id], "doc_id long"
    )
    sample_rows = corpus_df.join(F.broadcast(ids_df), "doc_id", "semi").collect()
    return [(bytes(text), label_by_id[doc_id]) for doc_id, text in sorted(sample_rows)]


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> KernelSVM:
    """Train a toxicity classifier on `docs` and `labels` (`doc_id`, `toxic`).

    Labels may apply to sentences or longer texts. Identical texts are deduplicated. Null labels are
    ignored, and the maximum is used when an id has several labels. If there are no labels, or no
    toxic text contains a word, the model classifies everything as clean.
    """
    with scratch_scope(docs.sparkSession):
        valid_labels_df = deduplicate_by_id(
            labels.select("doc_id", "toxic").dropna(), content="toxic"
        )
        corpus_df = texts(docs)
        text_stats_df = corpus_df.select(
            "doc_id",
            F.xxhash64("text").alias("hash"),
            F.octet_length("text").alias("size"),
        )
        labelled_df, metrics = materialize_with_metrics(
            text_stats_df.join(valid_labels_df, "doc_id")
            .groupBy((F.col("toxic").cast("int") != 0).alias("toxic"), "hash", "size")
            .agg(F.min("doc_id").alias("doc_id")),
            clean=F.sum(F.when(~F.col("toxic"), F.col("size"))),
        )
        toxic, clean = label_sentences(
            _draw_stratified_sample(corpus_df, labelled_df, config)
        )
        if not metrics["clean"]:
            return fit_sentences(toxic, clean, config)
        search_bytes = min(metrics["clean"], config.search_bytes)
        is_sampled = F.col("hash") / 2.0**64 + 0.5 <= search_bytes / metrics["clean"]
        search_ids = LookupTable.of(
            labelled_df.filter(is_sampled & ~F.col("toxic")).select("doc_id")
        )
        search_df = materialize(RowSelection.of(corpus_df, search_ids).marked())
        mine_negatives = partial(
            _mine_negatives_from_table,
            search_df,
            sum(map(len, clean)) / search_bytes,
            config.negatives,
        )
        return fit_sentences(toxic, clean, config, mine_negatives)
