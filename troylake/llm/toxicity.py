"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of the `string_kernel` over their word pairs, so an insult is still recognised
with letters inserted or deleted. Punctuation and symbols are stripped from words, and spaced-out letters are joined.
The kernel is approximated on a set of landmark words (the Nystrom method; Williams and Seeger, 2001), which makes the
SVM linear and a sentence's margin a sum over its words.

The SVM is trained on sentences. For document-level labels, all sentences of a clean text are treated as clean, and
the toxic sentences of a toxic text are those containing the words that best explain the labels. The training data is
augmented with single-character insertions into these words, which calibrates how far a spelling can differ from a
known insult and still be flagged.

A text's margin is the sum of its positive sentence margins, or the maximum if none is positive. If clean texts contain
occasional false-positive sentences, the model learns a decision threshold (`allowance`) to tolerate them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, length

from troylake.llm.batches import concat_ranges, run_starts, iter_text_slices
from troylake.llm.corpus import sample_labelled_documents, text_or_empty
from troylake.llm.string_kernel import Landmarks, SubsequenceKernel
from troylake.llm.words import TokenizedTexts
from troylake.session import Workspace

_MAX_SENTENCE_WORDS = 32
_MIN_SPACED_LETTERS = 4
_REMEMBERED_WORDS = 400_000
# An empty sentence is classified as clean with a full margin.
_BIAS = -1.0
# Maps a margin of 1 to a score of 0.95.
_SCORE_SLOPE = 3.0
_TRAINING_ROUNDS = 4
_NEWTON_STEPS = 30
_STEM_KERNEL = SubsequenceKernel(length=5, max_gaps=0)
_CLEAN_DISCOUNT = 20
_MIN_EVIDENCE = 3
# Placeholder for any inserted character; never appears in a normalised word.
_INSERTED_CHAR = "*"
# Decay applied to a text's weight in landmark selection each time one of its words is selected.
_MIN_REMAINING_WEIGHT = 0.8
_THRESHOLD_STEP = 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for the toxicity model.

    Each class is capped at `examples_per_class` whole texts and `characters_per_class` characters. From these, the SVM
    trains on about `sentences_per_class` sentences with at most `landmarks` landmarks. `cost` trades training error
    against margin width. The decision threshold is tuned on all examples, including those beyond the character limit.
    """

    examples_per_class: int = 3000
    characters_per_class: int = 4_000_000
    sentences_per_class: int = 4000
    landmarks: int = 384
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of a trained toxicity classifier.

    A sentence's margin is `bias` plus each word's kernel values against `landmarks`, weighted by `coefficients`.
    A text is toxic if its margin reaches the decision threshold `allowance`. At 0, any toxic sentence is enough.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    coefficients: tuple[float, ...]
    bias: float
    allowance: float = 0.0


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the sentences or longer texts in `docs` whose `doc_id` has a `label` in `labels` (1 toxic, 0 clean).

    Sampling is deterministic and bounded by `config`. Null labels, conflicting labels and texts without words are
    dropped. With only one class, the model always predicts that class; with no examples, it predicts clean.
    """
    with Workspace("toxicity-examples") as workspace:
        sample = sample_labelled_documents(docs, labels, config.examples_per_class)
        sample = workspace.spool(
            sample.filter(length("text") <= config.characters_per_class)
        )
        running_total = F.sum("length").over(
            Window.partitionBy("label").orderBy("draw")
        )
        lengths = sample.select(
            "draw", "label", length("text").alias("length")
        ).withColumn("so_far", running_total)
        within_limit = lengths.filter(
            col("so_far") <= config.characters_per_class
        ).select("draw")
        examples = (
            sample.join(broadcast(within_limit), "draw").toArrow().sort_by("draw")
        )
        model = _fit(
            _Sentences(examples["text"].combine_chunks()),
            examples["label"].to_numpy(),
            config,
        )
        scored = sample.select("label", _text_margin(model).alias("margin")).toArrow()
    if not model.landmarks:
        return model
    return replace(
        model,
        allowance=choose_threshold(
            scored["margin"].to_numpy(), scored["label"].to_numpy()
        ),
    )


def choose_threshold(margins: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the lowest threshold on `margins` whose error count is within one standard error of the minimum."""
    clean_margins = np.sort(margins[~is_toxic])
    toxic_margins = np.sort(margins[is_toxic])
    candidates = np.append(
        0.0,
        (clean_margins[clean_margins >= 0] // _THRESHOLD_STEP + 1) * _THRESHOLD_STEP,
    )
    errors = (
        len(clean_margins)
        - clean_margins.searchsorted(candidates)
        + toxic_margins.searchsorted(candidates)
    )
    return float(candidates[errors <= errors.min() + np.sqrt(errors.min() + 1)][0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the columns `score` (0 to 1) and `predicted` (1 if the score is at least 0.5).

    The score depends only on the full `text`, so null ids and duplicate rows need no special handling. Null or empty
    text is scored as an empty sentence. Runs in a single pass without a shuffle.
    """
    # Round to hide floating-point differences caused by the summation order of a sentence's words.
    score = F.round(
        1 / (1 + exp(-_SCORE_SLOPE * (_text_margin(model) - model.allowance))), 6
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def _text_margin(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def text_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [scorer.text_margins(chunk) for chunk in iter_text_slices(texts)]
                )
            )

    return text_margin(text_or_empty())


class _Sentences:
    """Binary bag-of-words representation of the sentences in a batch of texts.

    `word` and `sentence` are parallel arrays holding each entry's `vocabulary` index and sentence index.
    `text` maps each sentence to its source text.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(pc.replace_substring(texts, "\n", " . "))
        normalized = _normalize_words(words.vocabulary)
        codes = words.codes.copy()

        single_chars = np.flatnonzero(pc.utf8_length(normalized).to_numpy()[codes] == 1)
        starts = run_starts(
            single_chars - np.arange(len(single_chars)), words.owner[single_chars]
        )
        lengths = np.diff(starts, append=len(single_chars))
        spaced_starts = single_chars[starts[lengths >= _MIN_SPACED_LETTERS]]
        lengths = lengths[lengths >= _MIN_SPACED_LETTERS]
        codes[spaced_starts] = len(normalized) + np.arange(len(spaced_starts))
        normalized = pa.concat_arrays(
            [normalized, _normalize_words(words.join(spaced_starts, lengths))]
        ).dictionary_encode()

        is_end = pc.match_substring_regex(words.vocabulary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )[words.codes]
        starts = run_starts(np.cumsum(is_end) - is_end, words.owner)
        is_start = (
            concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(codes)))
            % _MAX_SENTENCE_WORDS
            == 0
        )
        entries = np.sort(
            (np.cumsum(is_start) - 1) << 32 | normalized.indices.to_numpy()[codes]
        )
        entries = entries[run_starts(entries)]
        self.vocabulary: np.ndarray = normalized.dictionary.to_numpy(
            zero_copy_only=False
        )
        self.sentence = entries >> 32
        self.word = entries & 0xFFFFFFFF
        self.text = words.owner[is_start]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per vocabulary word, over each sentence."""
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def kernel_rows(self, sentence_ids: np.ndarray, landmarks: Landmarks) -> np.ndarray:
        """Return the kernel matrix between the given sentences and the landmarks. `sentence_ids` must be ascending."""
        mask = np.isin(self.sentence, sentence_ids)
        row_ids = sentence_ids.searchsorted(self.sentence[mask])
        rows = np.zeros((len(sentence_ids), landmarks.count), np.float32)
        offset = 0
        for values in landmarks.compare(self.vocabulary[self.word[mask]]):
            group_starts = run_starts(
                batch_row_ids := row_ids[offset : offset + len(values)]
            )
            rows[batch_row_ids[group_starts]] += np.add.reduceat(values, group_starts)
            offset += len(values)
        return rows


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM\pN]+", ""
    )


class _Scorer:
    """Per-task text scorer with a bounded cache of each word's contribution to the margin."""

    def __init__(self, model: ToxicityModel) -> None:
        self.landmarks = Landmarks(model.kernel, model.landmarks)
        self.bias = model.bias
        self.coefficients = np.array(model.coefficients)
        self.known: dict[str, float] = {}

    def text_margins(self, texts: pa.Array) -> np.ndarray:
        sentences = _Sentences(texts)
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
        word_scores = np.fromiter(
            map(self.known.get, sentences.vocabulary, repeat(np.nan)), float
        )
        cache_misses = np.isnan(word_scores)
        word_scores[cache_misses] = self.landmarks.weigh(
            sentences.vocabulary[cache_misses], self.coefficients
        )
        self.known.update(
            zip(sentences.vocabulary[cache_misses], word_scores[cache_misses].tolist())
        )
        totals = sentences.total(word_scores)
        positive_sums = np.bincount(
            sentences.text, np.maximum(self.bias + totals, 0), len(texts)
        )
        return np.where(
            positive_sums > 0,
            positive_sums,
            self.bias + _max_per_group(sentences.text, totals, len(texts)),
        )


def _max_per_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the maximum value per group, or 0 for an empty group. Each group's members must be contiguous."""
    maxima = np.zeros(n_groups)
    group_starts = run_starts(groups)
    maxima[groups[group_starts]] = np.maximum.reduceat(values, group_starts)
    return maxima


def _fit(
    sentences: _Sentences, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit the SVM with hard negative mining, adding the highest-scoring clean sentences and words in each round."""
    in_toxic_text = labels[sentences.text]
    vocabulary = sentences.vocabulary
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(
            config.kernel, (), (), -_BIAS if in_toxic_text.any() else _BIAS
        )

    landmark_ids = _select_indicative_words(
        sentences, labels, max(config.landmarks // 2, 1)
    )
    positives = np.flatnonzero(
        in_toxic_text
        & (sentences.total(np.isin(np.arange(len(vocabulary)), landmark_ids)) > 0)
    )
    positives = positives[:: -(-len(positives) // config.sentences_per_class)]
    augmented = [
        f"{word[:i]}{_INSERTED_CHAR}{word[i:]}"
        for word in vocabulary[landmark_ids]
        for i in range(1, len(word))
    ]
    word_scores = Landmarks(config.kernel, vocabulary[landmark_ids]).weigh(
        vocabulary, np.ones(len(landmark_ids))
    )
    negatives, candidates = positives[:0], np.flatnonzero(~in_toxic_text)
    for rounds_left in range(_TRAINING_ROUNDS, 0, -1):
        hard_negatives = _top_k(
            candidates,
            sentences.total(word_scores),
            -(-config.sentences_per_class // _TRAINING_ROUNDS),
        )
        negatives, candidates = np.union1d(negatives, hard_negatives), np.setdiff1d(
            candidates, hard_negatives
        )
        clean_word_ids = np.setdiff1d(
            sentences.word[np.isin(sentences.sentence, negatives)], landmark_ids
        )
        landmark_ids = np.append(
            landmark_ids,
            _top_k(
                clean_word_ids,
                word_scores,
                (config.landmarks - len(landmark_ids)) // rounds_left,
            ),
        )

        landmarks = Landmarks(config.kernel, vocabulary[landmark_ids])
        projection = _inverse_sqrt(
            np.concatenate(list(landmarks.compare(vocabulary[landmark_ids])))
        )
        rows = [
            *(sentences.kernel_rows(ids, landmarks) for ids in (negatives, positives)),
            *landmarks.compare(augmented),
        ]
        features = np.concatenate(rows, dtype=np.float32) @ projection
        weights = _fit_linear_svm(
            features, np.arange(len(features)) >= len(negatives), config.cost
        )
        if rounds_left > 1:
            word_scores = landmarks.weigh(vocabulary, projection @ weights)
    return ToxicityModel(
        config.kernel,
        tuple(vocabulary[landmark_ids]),
        tuple((projection @ weights).tolist()),
        _BIAS,
    )


def _top_k(candidates: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _select_indicative_words(
    sentences: _Sentences, labels: np.ndarray, max_words: int
) -> np.ndarray:
    """Greedily select up to `max_words` words that best explain the toxic labels.

    A word is a candidate if its evidence is at least half the maximum in a text that contains it. A text is
    down-weighted each time one of its words is selected, so duplicates of one text cannot dominate the selection.
    """
    vocab_size = len(sentences.vocabulary)
    pairs = np.sort(sentences.text[sentences.sentence] * vocab_size + sentences.word)
    text_ids, word_ids = np.divmod(pairs[run_starts(pairs)], vocab_size)
    toxic_counts, clean_counts = (
        np.bincount(word_ids[labels[text_ids] == label], minlength=vocab_size)
        for label in (True, False)
    )
    text_ids, word_ids = text_ids[labels[text_ids]], word_ids[labels[text_ids]]
    evidence = _compute_evidence(sentences.vocabulary, toxic_counts, clean_counts)[
        word_ids
    ]
    relative_evidence = (
        evidence / _max_per_group(text_ids, evidence, len(labels))[text_ids]
    )
    is_candidate = (relative_evidence >= 0.5) & (
        evidence >= min(_MIN_EVIDENCE, evidence.max())
    )
    text_ids, word_ids, relative_evidence = (
        text_ids[is_candidate],
        word_ids[is_candidate],
        relative_evidence[is_candidate],
    )

    selected, text_weights = [], np.ones(len(labels))
    while relative_evidence.any() and len(selected) < max_words:
        selected.append(
            np.argmax(np.bincount(word_ids, text_weights[text_ids] * relative_evidence))
        )
        text_weights[text_ids[word_ids == selected[-1]]] *= _MIN_REMAINING_WEIGHT
        relative_evidence[word_ids == selected[-1]] = 0
    return np.array(selected)


def _compute_evidence(
    vocabulary: np.ndarray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by its own or its best stem's frequency in toxic texts, heavily discounted for clean texts."""
    discount = _CLEAN_DISCOUNT * toxic_counts.sum() / clean_counts.sum()
    word_ids, stem_ids, _ = _STEM_KERNEL.features(vocabulary)
    stem_evidence = np.bincount(stem_ids, toxic_counts[word_ids]) / (
        1 + discount * np.bincount(stem_ids, clean_counts[word_ids])
    )
    return np.maximum(
        toxic_counts / (1 + discount * clean_counts),
        _max_per_group(word_ids, stem_evidence[stem_ids], len(vocabulary)),
    )


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return the Nystrom projection from landmark kernel values to features whose dot product approximates the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (
        eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(eigenvalues[eigenvalues > 1e-6])
    ).astype(np.float32)


def _fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Fit weights for squared hinge loss with a fixed `_BIAS` using Newton's method (Keerthi and DeCoste, 2005)."""
    signs = np.where(is_positive, 1.0, -1.0)
    signed_features = features * signs[:, None]
    target_margins = 1 - signs * _BIAS

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost
            * np.square(np.maximum(target_margins - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        active = signed_features @ weights <= target_margins
        support = signed_features[active]
        newton_weights = np.linalg.solve(
            np.eye(len(weights)) / cost + support.T @ support,
            target_margins[active] @ support,
        )
        if np.allclose(newton_weights, weights):
            break
        weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(8)
            ),
            key=loss,
        )
    return weights
