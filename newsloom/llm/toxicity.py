"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of a subsequence kernel over their word pairs. It is
approximated with Nyström landmarks: the words that best distinguish toxic documents. A sentence's
margin is then a sum of per-word values, which each task computes once and caches. Where a space
may have been inserted into an insult, the two halves are joined and scored as one word.

Labels are per document, so training uses multiple-instance learning (Andrews, Tsochantaridis and
Hofmann, NIPS 2002). Every sentence of a clean document is labelled clean. The top-scoring sentences
of a toxic document are labelled toxic, and are reselected after each fit. A logistic calibration
curve converts a document's margins into its score.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    regexp_replace,
    xxhash64,
)

from newsloom.llm.batches import (
    BoundedCache,
    Texts,
    Words,
    annotate,
    run_start_mask,
    lengths_to_offsets,
    owners,
)
from newsloom.llm.expressions import valid_text
from newsloom.llm.rows import KEY, with_row_key, store, with_label
from newsloom.llm.string_kernel import KernelShape, LandmarkKernel
from newsloom.operators.kernels import expand_ranges
from newsloom.scratch import release

# Matches a space between two standalone letters, as in a word that is s p e l t out.
_SPACED_LETTER_PATTERN = r" (?=\p{L}(?!\p{L}))(?<=(?<![\p{L}'’])\p{L} )"
_SENTENCE_ENDS = list(b".!?")
_MAX_SENTENCE_WORDS = 32
_SENTENCE_BLOCK = 2048
# The log-likelihood ratio above which a single word marks its sentence as toxic for the first fit.
_CONFIDENCE_THRESHOLD = 15
_STEM_LENGTHS = (3, 4, 5, 7)
# How many characters before and after a space must match an insult for the words to be joined.
_SEAM_FRONT, _SEAM_BACK = 3, 2
# Uncalibrated coefficients: one clearly toxic sentence makes a document of typical length toxic.
_DEFAULT_CURVE = np.array([2.0, 2.0, 2.0, -1.0, -1.0])

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Training:
    """Hyperparameters for training the SVM.

    Per label, the sample holds at most ``max_docs`` documents and ``max_bytes`` of untruncated
    text, and each fit uses at most ``max_sentences``. ``toxic_share`` is the minimum fraction of a
    toxic document's sentences that are labelled toxic. Of those, ``disguised_share`` are augmented
    with a copy that has a character inserted into each word. ``cost`` is the penalty for margin
    violations, and ``miss_cost`` is the cost of a false negative relative to a false positive.
    """

    max_docs: int = 4000
    max_bytes: int = 4 * 2**20
    max_sentences: int = 12_000
    landmarks: int = 384
    toxic_share: float = 0.1
    disguised_share: float = 1.0
    cost: float = 1.0
    miss_cost: float = 3.0
    fits: int = 2
    kernel: KernelShape = KernelShape()


def _normalized_text() -> Column:
    return regexp_replace(valid_text(), _SPACED_LETTER_PATTERN, "")


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip all non-letter characters."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"\PL+", ""
    )


def _obfuscate_words(words: pa.Array, seed: int) -> pa.Array:
    """Insert an underscore at a random position in each word."""
    lengths = pc.utf8_length(words).to_numpy()
    insertions = zip(
        words.to_pylist(), np.random.default_rng(seed).integers(1, lengths.clip(2))
    )
    return pa.array(
        (f"{word[:pos]}_{word[pos:]}" for word, pos in insertions), pa.string()
    )


class _Sentences:
    """Texts split into sentences at line breaks, terminal punctuation or a maximum length.

    Sentence ``i`` belongs to text ``text[i]`` and has ``words[place[offsets[i]:offsets[i + 1]]]``.
    These words are deduplicated so that repeating a harmless word cannot add up to a toxic score.
    For each token in text order, ``in_order`` holds its index in ``words``, ``sentence`` its
    sentence index, and ``goes_on`` whether only a space separates it from the next token.
    """

    def __init__(self, texts: Texts):
        words = Words(texts.lower())
        self.words, word_ids = words.distinct()
        self.n_words = np.diff(words.offsets)
        is_end = np.isin(texts.data[words.ends - 1], _SENTENCE_ENDS)
        is_start = np.append(
            True, is_end | (texts.data.take(words.ends, mode="clip") != ord(" "))
        )
        is_start[words.offsets] = True
        token_idx = np.arange(len(is_start))
        pos_in_sentence = token_idx - np.maximum.accumulate(token_idx * is_start)
        bounds = np.flatnonzero(pos_in_sentence % _MAX_SENTENCE_WORDS == 0)
        self.text = owners(np.searchsorted(bounds, words.offsets))
        self.in_order = word_ids
        self.sentence = owners(bounds)
        self.goes_on = ~is_start[1:]
        pairs = np.sort(self.sentence << 32 | word_ids)
        pairs = pairs[run_start_mask(pairs)]
        self.place = pairs & 2**32 - 1
        self.offsets = np.searchsorted(pairs, np.arange(len(bounds)) << 32)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.place], self.offsets[:-1])

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return one row of calibration features per text.

        The features are the clipped maximum margin, the log-scaled total margin in excess of -0.5
        and of 0, the log-scaled word count, and an intercept.
        """
        max_margins = np.full(len(self.n_words), -1.0)
        np.maximum.at(max_margins, self.text, np.minimum(margins, 1.0))
        excess = [
            np.bincount(self.text, (margins - m).clip(0), len(max_margins))
            for m in (-0.5, 0)
        ]
        log_features = np.log1p([*excess, self.n_words / 100])
        return np.column_stack([max_margins, *log_features, np.ones(len(max_margins))])


@dataclass(frozen=True)
class _KernelSvm:
    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float

    def word_margins(self, words: pa.Array) -> np.ndarray:
        return np.concatenate(
            [rows @ self.weights for rows in self.kernel.blocks(words)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM and its logistic calibration coefficients for `_Sentences.evidence`."""

    machine: _KernelSvm
    curve: np.ndarray


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


class _WordSplitPoints:
    """An index of the left and right context of each position where a space could split a word."""

    def __init__(self, words: pa.Array):
        padded = [f"^{word}$" for word in words.to_pylist()]
        contexts = {
            (word[max(pos - _SEAM_FRONT, 0) : pos], word[pos : pos + _SEAM_BACK])
            for word in padded
            for pos in range(2, len(word) - 1)
        }
        sides = (
            pa.array([context[side] for context in contexts], pa.string())
            for side in (0, 1)
        )
        left, right = map(pc.dictionary_encode, sides)
        self._fronts = left.dictionary
        self._backs = right.dictionary
        self._known = (
            left.indices.to_numpy().astype(np.int64) << 32 | right.indices.to_numpy()
        )

    def sides(self, words: pa.Array) -> list[pa.Array]:
        """Return each word's context ids as the left and right half of a split, or -1 if no match."""
        padded = pc.binary_join_element_wise("^", words, "$", "")
        left_ids = pc.index_in(
            pc.utf8_slice_codeunits(padded, -_SEAM_FRONT - 1, -1), self._fronts
        )
        right_ids = pc.index_in(
            pc.utf8_slice_codeunits(padded, 1, _SEAM_BACK + 1), self._backs
        )
        return [left_ids.fill_null(-1), right_ids.fill_null(-1)]

    def find(
        self, sentences: _Sentences, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the indices of tokens that form a known split point with the next token."""
        token_idx = np.flatnonzero(
            (left_ids >= 0)[sentences.in_order] & sentences.goes_on
        )
        left = sentences.in_order[token_idx]
        right = sentences.in_order[token_idx + 1]
        return token_idx[
            np.isin(
                left_ids[left].astype(np.int64) << 32 | right_ids[right], self._known
            )
        ]


class _Scorer:
    """Scores batches of texts with a model, caching per-word results."""

    def __init__(self, model: ToxicityModel):
        self._machine = model.machine
        self._curve = model.curve
        # An insult is a word that moves a sentence more than halfway to the decision boundary.
        self._least_insult = -model.machine.bias / 2
        landmarks = model.machine.kernel.landmarks
        insults = landmarks.filter(
            model.machine.word_margins(landmarks) > self._least_insult
        )
        self._seams, self._memo = _WordSplitPoints(insults), BoundedCache(self._study)

    def _study(self, words: pa.Array) -> pa.Array:
        normalized = _normalize_words(words)
        fields = [
            self._machine.word_margins(normalized),
            *self._seams.sides(normalized),
        ]
        return pa.StructArray.from_arrays(fields, ["margin", "front", "back"])

    def _margins(self, sentences: _Sentences) -> np.ndarray:
        """Return each sentence's margin plus its largest gain from rejoining a split insult."""
        margin, left_ids, right_ids = (
            field.to_numpy() for field in self._memo(sentences.words).flatten()
        )
        token_idx = self._seams.find(sentences, left_ids, right_ids)
        halves = sentences.in_order[np.stack([token_idx, token_idx + 1])]
        separator = pa.scalar(b"", sentences.words.type)
        joined = pc.binary_join_element_wise(
            *map(sentences.words.take, halves), separator
        )
        joined = joined.dictionary_encode()
        joined_margin = (
            self._memo(joined.dictionary)
            .field("margin")
            .take(joined.indices)
            .to_numpy()
        )
        gain = (joined_margin - margin[halves].sum(axis=0)) * (
            joined_margin > self._least_insult
        )
        max_gains = np.zeros(len(sentences.text))
        np.maximum.at(max_gains, sentences.sentence[token_idx], gain)
        return sentences.sums(margin) + max_gains + self._machine.bias

    def __call__(self, texts: Texts) -> dict:
        sentences = _Sentences(texts)
        features = sentences.evidence(self._margins(sentences))
        score = _logistic(features @ self._curve) * (sentences.n_words > 0)
        return {"score": score, "predicted": score >= 0.5}


def _fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights and bias that minimise the squared hinge loss, using Newton's method."""
    rows = (
        np.column_stack([features, np.ones(len(labels), np.float32)]) * labels[:, None]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(1 - rows @ weights, 0)).sum()
        )

    weights = np.zeros(rows.shape[1], np.float32)
    while True:
        support = rows[rows @ weights < 1]
        hessian = support.T @ support + np.eye(len(weights)) / cost
        step = (
            np.linalg.solve(hessian, support.sum(axis=0)).astype(np.float32) - weights
        )
        candidate = min(
            (weights + step / 2**halvings for halvings in range(4)), key=loss
        )
        if loss(candidate) >= loss(weights) * (1 - 1e-4):
            return weights
        weights = candidate


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, regularized towards `_DEFAULT_CURVE` to stabilize small samples."""
    coef, l2_penalty = _DEFAULT_CURVE.copy(), 0.5
    for _ in range(100):
        prob = _logistic(features @ coef)
        gradient = features.T @ (weight * (prob - is_toxic)) + l2_penalty * (
            coef - _DEFAULT_CURVE
        )
        hessian = features.T * (weight * np.maximum(prob * (1 - prob), 1e-3)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(coef)), gradient)
        coef -= step / max(1.0, np.abs(step).max())
    return coef


def _toxic_enrichment(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood ratio and purity for each column of toxic and clean counts.

    Both are zero unless the column's toxic rate exceeds the base rate.
    """
    base_rate = (counts[0].sum() + 1) / (counts.sum() + 2)
    total = counts.sum(axis=0) + 1e-9
    llr = (
        counts * np.log((counts + 1e-9) / np.outer([base_rate, 1 - base_rate], total))
    ).sum(axis=0)
    purity = ((counts[0] / total - base_rate) / (1 - base_rate)).clip(0)
    return llr * (purity > 0), purity


class _Trainer:
    """Fits SVMs on subsets of the sampled documents."""

    def __init__(self, texts: Texts, is_toxic: np.ndarray, config: Training):
        self.sentences = _Sentences(texts)
        self.toxic = is_toxic
        self.training = config
        normalized = _normalize_words(self.sentences.words).dictionary_encode()
        self.sentences.words = normalized.dictionary
        self.sentences.place = normalized.indices.to_numpy()[self.sentences.place]

    def _suspicion(self, train_mask: np.ndarray) -> np.ndarray:
        """Score how significantly each word is overrepresented in toxic documents.

        Rare words get a boost from words with the same prefix, such as inflections of one insult.
        """
        words = self.sentences.words
        doc_idx = self.sentences.text[owners(self.sentences.offsets)]
        pairs = np.sort((doc_idx << 32 | self.sentences.place)[train_mask[doc_idx]])
        pairs = pairs[run_start_mask(pairs)]
        word_ids = pairs % 2**32
        is_toxic = self.toxic[pairs >> 32]
        doc_freq = np.stack(
            [
                np.bincount(word_ids[mask], minlength=len(words))
                for mask in (is_toxic, ~is_toxic)
            ]
        )
        (word_scores, _), stem_scores = _toxic_enrichment(doc_freq), np.zeros(
            len(words)
        )
        for length in _STEM_LENGTHS:
            stem = (
                pc.utf8_slice_codeunits(words, 0, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            llr, purity = _toxic_enrichment(
                np.stack([np.bincount(stem, counts) for counts in doc_freq])
            )
            stem_scores = np.maximum(
                stem_scores, (llr.clip(0, _CONFIDENCE_THRESHOLD) * purity**2)[stem]
            )
        return word_scores + stem_scores * (word_scores > 0)

    def _label_sentences(
        self, train_mask: np.ndarray, margins: np.ndarray
    ) -> list[np.ndarray]:
        """Return the indices of the toxic and clean training sentences.

        If clean sentences exceed the limit, half of those selected are the hardest negatives.
        """
        doc_idx = self.sentences.text
        limit = self.training.max_sentences
        order = np.lexsort((-margins, doc_idx))
        rank = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
        is_top_ranked = rank < self.training.toxic_share * np.bincount(doc_idx)[doc_idx]
        toxic = order[
            (is_top_ranked | (margins[order] > 0)) & (train_mask & self.toxic)[doc_idx]
        ]
        clean = np.flatnonzero((train_mask & ~self.toxic)[doc_idx])
        hard, easy = np.split(
            clean[np.argsort(-margins[clean], kind="stable")], [limit // 2]
        )
        shuffle = np.random.default_rng(0).permutation
        return [
            shuffle(toxic)[:limit],
            np.append(hard, shuffle(easy)[: limit - len(hard)]),
        ]

    def _kernel_rows(
        self, kernel: LandmarkKernel, sentence_idx: np.ndarray, obfuscate: bool
    ) -> np.ndarray:
        offsets = self.sentences.offsets
        rows = [np.empty((0, len(kernel.landmarks)), np.float32)]
        for start in range(0, len(sentence_idx), _SENTENCE_BLOCK):
            block = sentence_idx[start : start + _SENTENCE_BLOCK]
            lengths = offsets[block + 1] - offsets[block]
            word_ids = self.sentences.place[expand_ranges(offsets[block], lengths)[0]]
            unique_ids, inverse = np.unique(word_ids, return_inverse=True)
            words = self.sentences.words.take(unique_ids)
            block_offsets = lengths_to_offsets(lengths)
            matrix = kernel.matrix(
                _obfuscate_words(words, start) if obfuscate else words
            )
            rows.append(np.zeros((len(block), matrix.shape[1]), np.float32))
            for n in range(lengths.max()):
                active_idx = np.flatnonzero(lengths > n)
                rows[-1][active_idx] += matrix[inverse[block_offsets[active_idx] + n]]
        return np.vstack(rows)

    def fit(self, train_mask: np.ndarray, margins: np.ndarray | None) -> _KernelSvm:
        """Fit an SVM on the documents in ``train_mask``, using the previous fit's margins if any."""
        word_scores = self._suspicion(train_mask)
        landmarks = np.argsort(-word_scores, kind="stable")[: self.training.landmarks]
        kernel = LandmarkKernel(
            self.sentences.words.take(landmarks), self.training.kernel
        )
        nystrom = kernel.nystrom_map()
        if margins is None:
            margins = (
                self.sentences.sums((word_scores / _CONFIDENCE_THRESHOLD) ** 2) - 1
            )
        toxic, clean = self._label_sentences(train_mask, margins)
        augmented = toxic[: round(self.training.disguised_share * len(toxic))]
        subsets = (np.append(clean, toxic), False), (augmented, True)
        features = np.vstack(
            [self._kernel_rows(kernel, *subset) @ nystrom for subset in subsets]
        )
        labels = np.repeat(
            np.float32([-1, 1]), [len(clean), len(toxic) + len(augmented)]
        )
        solution = _fit_svm(features, labels, self.training.cost)
        return _KernelSvm(kernel, nystrom @ solution[:-1], float(solution[-1]))

    def margins(self, svm: _KernelSvm) -> np.ndarray:
        return self.sentences.sums(svm.word_margins(self.sentences.words)) + svm.bias


def fit_sample(
    texts: Texts,
    is_toxic: np.ndarray,
    weight: np.ndarray,
    config: Training = Training(),
) -> ToxicityModel:
    """Train on two thirds of the documents, calibrate on the held-out third, then refit on all.

    ``weight`` restores the class proportions from before sampling.
    """
    trainer = _Trainer(texts, is_toxic, config)
    margins = None
    holdout = np.arange(len(is_toxic)) % 3 == 2
    for _ in range(config.fits):
        margins = trainer.margins(trainer.fit(~holdout, margins))
    weight = weight * np.where(is_toxic, config.miss_cost, 1.0)
    curve = _fit_calibration_curve(
        trainer.sentences.evidence(margins)[holdout], is_toxic[holdout], weight[holdout]
    )
    return ToxicityModel(trainer.fit(np.ones(len(is_toxic), bool), margins), curve)


def _choose_sample(sizes: DataFrame, config: Training) -> list[tuple]:
    """Sample each label in hash order within the size limits; return keys, labels and weights."""
    selected = []
    for label, total in sorted(sizes.groupBy("label").count().collect()):
        shuffled = sizes.filter(col("label") == label).orderBy(xxhash64(*KEY), *KEY)
        keys, remaining_bytes = [], config.max_bytes
        for *key, size in shuffled.select(*KEY, "size").take(config.max_docs):
            if size <= remaining_bytes:
                keys.append(key)
                remaining_bytes -= size
        selected += [(*key, label, total / len(keys)) for key in keys]
    return selected


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel | None:
    """Fit a model on a bounded sample of the documents that have a ``toxic`` label in ``labels``.

    Sampling is deterministic and independent of row order, and duplicate rows count once. Null
    labels and null or empty texts are ignored. Returns None unless both classes have examples.
    """
    texts = (
        with_row_key(docs)
        .select(*KEY, "doc_id", "text")
        .filter(octet_length("text") > 0)
    )
    sizes = texts.select(*KEY, "doc_id", octet_length("text").alias("size")).distinct()
    sizes = store(with_label(sizes, labels, "toxic"))
    selected = _choose_sample(sizes, config)
    release(sizes)
    if len({label for _, _, label, _ in selected}) < 2:
        _log.warning(
            "The labels lack toxic or clean examples, so no text will be judged toxic"
        )
        return None
    selected = pa.table(
        list(map(list, zip(*selected))), names=[*KEY, "label", "weight"]
    )
    sample = (
        texts.join(broadcast(docs.sparkSession.createDataFrame(selected)), KEY)
        .dropDuplicates(KEY)
        .select(*KEY, "label", "weight", _normalized_text().alias("text"))
        .toArrow()
        .sort_by([(name, "ascending") for name in ["label", *reversed(KEY)]])
    )
    is_toxic = sample["label"].to_numpy() == 1
    weight = sample["weight"].to_numpy()
    texts = Texts.of(sample["text"].combine_chunks())
    return fit_sample(texts, is_toxic, weight / weight.mean(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, from 0 (clean) to 1 (toxic), and ``predicted``: 1 if score >= 0.5, else 0.

    The score depends only on the text and covers every sentence. Null and empty texts score 0, as
    do all texts if ``model`` is None. Duplicate rows get equal scores, and existing output columns
    are overwritten. Words are never truncated, and empty input gives empty output.
    """
    if model is None:
        return docs.withColumns({"score": lit(0.0), "predicted": lit(0)})
    return annotate(
        docs, _Scorer(model), [_normalized_text()], "score DOUBLE, predicted INT"
    )
