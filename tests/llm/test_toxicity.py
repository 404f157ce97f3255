"""Tests for the toxicity classifier. All insults and sentences are synthetic test data."""

from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.llm import queries, toxicity
from clickloom.llm.spelling import BOUNDARY, FILLER, EncodedTexts
from clickloom.llm.string_kernel import (
    DECAY,
    LENGTH,
    SHORT,
    CONTIGUOUS_WEIGHT,
    WIDTH,
    compute_kernel_matrix,
)
from tests.compare import create_df
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    resolve_texts_by_id,
    generate_text,
)

INSULTS = ("idiot", "stupid", "worthless")
LABEL_SCHEMA = "doc_id long, toxic int, size long"


def _encode_symbols(text: str) -> bytes:
    return EncodedTexts.of([text.encode()]).symbols.tobytes()


@cache
def _reference_features(window: bytes) -> Counter:
    features = Counter()
    scale = SHORT / max(len(window), SHORT)
    for first in range(len(window)):
        for rest in combinations(
            range(len(window))[first + 1 : first + 2 * LENGTH], LENGTH - 1
        ):
            symbols = bytes(window[i] for i in (first, *rest))
            if FILLER not in symbols and all(
                b - a <= 2 for a, b in pairwise((first, *rest))
            ):
                gaps = rest[-1] - first + 1 - LENGTH
                features[symbols, "any"] += scale * DECAY**gaps
                features[symbols, "unbroken"] += scale * CONTIGUOUS_WEIGHT * (gaps == 0)
    return features


def _reference_kernel(left: bytes, right: bytes) -> float:
    a = _reference_features(left)
    b = _reference_features(right)
    return sum(a[key] * b[key] for key in a.keys() & b.keys())


def _reference_windows(text: str) -> set[bytes]:
    symbols = _encode_symbols(text)
    boundaries = [i for i, symbol in enumerate(symbols) if symbol == BOUNDARY]
    long_word_offsets = [
        i for a, b in pairwise(boundaries) if b - a >= WIDTH for i in range(a, b)
    ]
    endpoints = sorted({*boundaries, *long_word_offsets})
    return {symbols[a : b + 1] for a, b in combinations(endpoints, 2) if b - a < WIDTH}


def test_encoding_normalizes_text_to_letters_and_word_boundaries():
    assert _encode_symbols("  I.d -- iOOOO\u0301t!") == _encode_symbols("i d ioot")
    assert (
        _encode_symbols("ДА, É 🙂 12")
        == _encode_symbols("да é 99")
        != _encode_symbols("да e 99")
    )
    # Deliberately malformed input: invalid UTF-8 bytes.
    assert EncodedTexts.of([b"", b"\x80\xff", b"\xe2"]).bounds[:2].tolist() == [0, 1]


def test_kernel_counts_shared_subsequences():
    texts = [
        "idiot",
        "idxiot",
        "id io t",
        "riot",
        "a",
        "banananana",
        "çà漢字",
        "you big idiot",
    ]
    windows = [
        *map(_encode_symbols, texts),
        bytes([BOUNDARY, 11, FILLER, 6, 11, FILLER, 17]),
        b"",
    ]
    expected = [
        [_reference_kernel(left, right) for right in windows] for left in windows
    ]
    assert np.allclose(compute_kernel_matrix(windows, windows), expected, atol=1e-6)


@pytest.fixture(scope="module")
def machine(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 6)} {INSULTS[n % 3] if n < 45 else 'studio'} {generate_text(-n, 4)}.",
        )
        for n in range(400)
    ]
    edge_case_labels = [(0, 0, 0), (50, None, 0), (None, 1, 0), (999, 1, 0)]
    labels = [(n, int(n < 45), 0) for n in range(400)] + edge_case_labels
    return toxicity.train(
        create_documents_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
    )


def _scores(spark, model, rows: list[tuple]) -> dict[int, float]:
    scores = toxicity.score_texts(create_documents_df(spark, rows), model).collect()
    assert len(scores) == len(resolve_texts_by_id(rows))
    return dict(scores)


def test_detects_obfuscated_insults_at_any_position(spark, machine):
    obfuscated_insults = [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "s-t-u-p-i-d",
        "stuupid",
        "stupxid",
        "worth*less",
        "ok,idiot",
        "id io t",
        "wo rt hl es s",
        "stu pid",
        "ixdxixoxt",
        "satbucpeifd",
        "stuuuuuupid",
    ]
    toxic = [f"mosa {insult} keli" for insult in obfuscated_insults] + [
        f"{LONG_TEXT} worthless"
    ]
    clean = ["a quiet studio", "idle words", "i d", LONG_TEXT, "x" * 100_000]
    scores = _scores(spark, machine, list(enumerate(toxic + clean)))
    flagged = [scores[doc_id] >= 0.5 for doc_id in sorted(scores)]
    assert flagged == [True] * len(toxic) + [False] * len(clean)


def test_score_uses_max_landmark_kernel_sum_across_windows(spark, machine):
    texts = [
        "a",
        "so",
        "you stu pid",
        "a studio",
        generate_text(5, 9),
        f"{'mo' * 9}idiot{'sa' * 9} ok",
    ]
    terms = list(zip(machine.coefficients, machine.landmarks))
    max_kernel_sums = [
        max(
            sum(c * _reference_kernel(window, landmark) for c, landmark in terms)
            for window in windows
        )
        for windows in map(_reference_windows, texts)
    ]
    scores = _scores(spark, machine, list(enumerate(texts)))
    expected = 1 / (1 + np.exp(-4 * (np.array(max_kernel_sums) + machine.bias)))
    assert np.allclose(
        [scores[doc_id] for doc_id in sorted(scores)], expected, atol=1e-4, rtol=0
    )


@pytest.mark.parametrize("sentences", [1, 3])
def test_learns_toxic_bigram_of_benign_words(sentences):
    def build_text(n: int, phrase: str) -> bytes:
        extra_sentences = "".join(
            f" {generate_text(1000 * k + n, 6)}." for k in range(1, sentences)
        )
        return f"{generate_text(n, 4)} {phrase} {generate_text(-n, 3)}.{extra_sentences}".encode()

    benign_phrases = [
        "get",
        "lost",
        "get home",
        "never lost",
        "lost get",
        "get nuti lost",
    ]
    examples = [(build_text(n, "get lost"), True) for n in range(40)]
    examples += [(build_text(n, benign_phrases[n % 6]), False) for n in range(40, 400)]
    model = toxicity.fit_sentences(*toxicity.label_sentences(examples))
    eval_texts = [
        build_text(500, phrase)
        for phrase in ["get lost", "Get, l.o.s.t", *benign_phrases]
    ]
    assert (toxicity.margins(model, eval_texts) >= 0).tolist() == [True] * 2 + [
        False
    ] * 6


def test_training_limits_are_configurable():
    toxic = [
        f"{generate_text(n, 2)} {'idiot' if n < 9 else 'scum'}".encode()
        for n in range(14)
    ]
    clean = [generate_text(n, 9).encode() for n in range(50)]
    model = toxicity.fit_sentences(
        toxic, clean, toxicity.TrainingConfig(positives=1, landmarks=8)
    )
    assert len(model.landmarks) <= 8
    assert (toxicity.margins(model, [b"idiot", b"scum"]) >= 0).tolist() == [True, False]
    assert (
        toxicity.margins(toxicity.fit_sentences(toxic, clean), [b"idiot", b"scum"]) >= 0
    ).all()


def test_mines_hard_negatives_outside_training_sample(spark):
    rows = [
        (n, generate_text(n, 9) + " loser" * (n < 20) + " closer" * (n % 99 == 98))
        for n in range(400)
    ]
    labels_df = create_df(spark, [(n, int(n < 20), 0) for n, _ in rows], LABEL_SCHEMA)
    flagged = []
    for search_bytes in (1000, 10**6):
        config = toxicity.TrainingConfig(sample_texts=20, search_bytes=search_bytes)
        model = toxicity.train(create_documents_df(spark, rows), labels_df, config)
        flagged.append((toxicity.margins(model, [b"lo se r", b"closer"]) >= 0).tolist())
    assert flagged == [[True, True], [True, False]]


def test_edge_case_rows_score_as_non_toxic(spark, machine):
    scores = _scores(spark, machine, EDGE_CASE_ROWS)
    assert scores[1] == scores[2] == scores[3] == 0
    assert scores[6] == scores[7] and max(scores.values()) < 0.5
    assert _scores(spark, machine, []) == {}


@pytest.mark.parametrize(
    "labels", [[], [(4, 0, 0), (6, 0, 0)], [(1, 1, 0), (2, 1, 0), (3, 0, 0)]]
)
def test_predicts_non_toxic_when_trained_without_toxic_words(spark, labels):
    model = toxicity.train(
        create_documents_df(spark, EDGE_CASE_ROWS),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert max(_scores(spark, model, [(1, "idiot")]).values()) < 0.5


def test_trains_with_only_positive_examples():
    model = toxicity.fit_sentences(*toxicity.label_sentences([(b"idiot", True)]))
    assert toxicity.margins(model, [b"idiot"])[0] > 0


def test_held_out_recall_and_false_positive_rate_on_sample_data(
    spark, large_sample_dir
):
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pandas()
    scores = queries.toxicity_scores(spark, large_sample_dir).toPandas()
    assert (
        scores.doc_id.is_unique
        and len(scores) == 10_000
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].merge(labels)
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.03
