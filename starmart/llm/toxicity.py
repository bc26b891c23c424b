"""Score toxicity by matching a weighted lexicon against deobfuscated text with an Aho-Corasick automaton.

A term is a word, a phrase, or a stem ending in ``*``. The weights of all matches are summed and normalised by
text length. The score is the probability of at least one event in a Poisson process with that rate.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows
from starmart.llm.expressions import valid_text, with_fields

# Maps Cyrillic and Greek letters to the Latin letters they resemble.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS")),
    **dict(zip("авекмнорстухіјѕԁһӏԛԝ", "abekmhopctyxijsdhlqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
}
# Leetspeak substitutions. "1" can mean "i" or "l", so it is left unchanged and matches either.
SUBSTITUTES = dict(zip("03457@$!", "oeastasi"))
# Benign phrases containing a word that is toxic in other contexts.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash can",
)

# Smoothing added to the word count, so a single match does not dominate the score of a very short text.
PADDING_WORDS = 100
STEM_LENGTHS = range(4, 9)

_SUBSTITUTION_TABLE = str.maketrans(SUBSTITUTES)
# Homoglyphs, and invisible characters that can be inserted into a word.
_OBFUSCATION_CHARS = re.compile(
    rf"[{''.join(HOMOGLYPHS)}\u00ad\u200b-\u200d\u2060\ufeff]"
)
_LEET_CHARS = re.compile(r"[0-9@$!]+")
_WORD = re.compile(r"[^\W_]+")
_MAX_BUFFERED_TERMS = 500_000
# Early stopping keeps weight spread across co-occurring terms, any of which may appear alone in unseen text.
_EM_ITERATIONS = 10
# Extra non-toxic exposure added to every term, which shrinks the weights of rare terms towards 0.
_PRIOR_EXPOSURE = 0.5


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and decoding leetspeak."""
    normalized = _OBFUSCATION_CHARS.sub(
        lambda match: HOMOGLYPHS.get(match[0], ""), unicodedata.normalize("NFKC", text)
    )
    return _WORD.findall(_LEET_CHARS.sub(_decode_leetspeak, normalized.lower()))


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak within a word. At word boundaries, ``@``, ``!`` and long runs are left unchanged."""
    prev_char = run.string[run.start() - 1 : run.start()]
    next_char = run.string[run.end() : run.end() + 1]
    if prev_char.isalpha() and next_char.isalpha():
        return run[0].translate(_SUBSTITUTION_TABLE)
    stripped = run[0].strip("@!")
    if (
        (prev_char.isalpha() or next_char.isalpha())
        and 0 < len(stripped) <= 3
        and stripped != "$$$"
    ):
        return run[0].replace(stripped, stripped.translate(_SUBSTITUTION_TABLE))
    return run[0]


class Lexicon:
    """Weighted terms, exception phrases that suppress matches, and a base rate for texts with no matches."""

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Sequence[str] = EXCEPTIONS,
        base_rate: float = 0.0,
    ) -> None:
        self.weights = dict(weights)
        self.base_rate = base_rate
        entries_by_key = defaultdict(list)
        for entry, term in [
            *zip(weights, weights),
            *((phrase, None) for phrase in exceptions),
        ]:
            if words := normalize_words(entry):
                pattern = " " + " ".join(words) + ("" if entry.endswith("*") else " ")
                entries_by_key[_fold_ambiguous_letters(pattern)].append((pattern, term))
        self._automaton = ahocorasick.Automaton()
        for key, entries in entries_by_key.items():
            self._automaton.add_word(key, (len(key), entries))
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[int, Counter[str]]:
        """Return the word count and the match count per term, ignoring matches inside exception phrases."""
        words = normalize_words(text)
        matches = (
            list(self._matches(f" {' '.join(words)} ")) if len(self._automaton) else []
        )
        excluded_positions = {
            pos
            for start, end, term in matches
            if term is None
            for pos in range(start, end)
        }
        return len(words), Counter(
            term
            for start, _, term in matches
            if term and start not in excluded_positions
        )

    def judge(self, text: str) -> tuple[float, int, list[str]]:
        """Return the toxicity score, the total match count and the sorted matched terms."""
        n_words, hits = self.find(text)
        rate = self.base_rate + sum(
            self.weights[term] * n for term, n in hits.items()
        ) * _length_factor(n_words)
        return -math.expm1(-max(rate, 0.0)), hits.total(), sorted(hits)

    def _matches(self, padded_text: str) -> Iterator[tuple[int, int, str | None]]:
        """Yield (start, inclusive end, term) for each match in normalised text. "i" and "l" never match each other."""
        for end, (length, entries) in self._automaton.iter(
            _fold_ambiguous_letters(padded_text)
        ):
            matched = padded_text[end - length + 1 : end + 1]
            for pattern, term in entries:
                if matched == pattern or all(
                    actual in (expected, "1")
                    for actual, expected in zip(matched, pattern)
                ):
                    yield end - length + 1, end, term


def _fold_ambiguous_letters(text: str) -> str:
    return text.replace("i", "1").replace("l", "1")


def _length_factor(n_words: int | np.ndarray) -> float | np.ndarray:
    return PADDING_WORDS / (n_words + PADDING_WORDS)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``n_hits`` and the sorted matched ``terms``, based only on each row's full text.

    Texts with no matches, including null and empty ones, are scored at the lexicon's base rate. Identical texts
    get the same score. No shuffle is required.
    """
    schema = "score double, n_hits bigint, terms array<string>"
    return with_fields(docs, map_rows(lexicon.judge, schema, valid_text(text)))


def learn_lexicon(
    examples: DataFrame, exceptions: Sequence[str] = EXCEPTIONS
) -> Lexicon:
    """Learn terms and weights from a bounded sample of ``text`` and ``label`` rows, as returned by ``labelled_texts``.

    Spark computes the document frequency of every word and stem per label and selects those strongly associated
    with toxic texts. Their weights are then fitted jointly, so a benign word that only co-occurs with toxic terms
    gets no weight. With no toxic examples, the lexicon is empty and scores every text 0.
    """
    candidates = Lexicon(dict.fromkeys(_select_toxic_terms(examples), 0.0), exceptions)
    term_ids = {term: i for i, term in enumerate(candidates.weights)}

    def extract_features(text: str) -> tuple[int, list[int], list[int]]:
        n_words, hits = candidates.find(text)
        return (
            n_words if hits else 0,
            [term_ids[term] for term in hits],
            list(hits.values()),
        )

    features = map_rows(
        extract_features,
        "n_words int, terms array<int>, uses array<int>",
        valid_text("text"),
    )
    grouped_examples = (
        with_fields(examples, features)
        .groupBy("label", "n_words", "terms", "uses")
        .count()
    )
    *weights, base_rate = _fit_rates(sorted(grouped_examples.collect()), len(term_ids))
    return Lexicon(
        {term: weight for term, weight in zip(term_ids, weights) if weight >= 1e-3},
        exceptions,
        base_rate,
    )


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Return the terms that are strongly over-represented in toxic texts, with a z-score of at least 4."""
    texts = examples.select(valid_text("text").alias("text"), "label")
    counts = (
        texts.mapInArrow(_count_terms, "term string, label int, n bigint")
        .groupBy("term")
        .agg(
            F.sum("n").alias("n_texts"),
            F.sum(F.col("n") * F.col("label")).alias("n_toxic"),
        )
    )
    toxic_ratio = examples.select(F.avg("label")).first()[0] or 0.0
    n_texts = F.col("n_texts")
    n_toxic = F.col("n_toxic")
    z_score = F.try_divide(
        n_toxic - n_texts * toxic_ratio,
        F.sqrt(n_texts * toxic_ratio * (1 - toxic_ratio)),
    )
    toxic_terms = counts.where(
        (n_toxic >= 2) & (n_toxic >= n_texts * (1 + toxic_ratio) / 2) & (z_score >= 4)
    )
    return sorted(row.term for row in toxic_terms.select("term").collect())


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies of words and stems per label, flushing whenever a buffer is full."""
    counts: list[Counter[str]] = [Counter(), Counter()]

    def flush(label: int) -> pa.RecordBatch:
        buffered, counts[label] = counts[label], Counter()
        labels = pa.repeat(pa.scalar(label, pa.int32()), len(buffered))
        columns = [
            pa.array(list(buffered), pa.string()),
            labels,
            pa.array(list(buffered.values()), pa.int64()),
        ]
        return pa.record_batch(columns, ["term", "label", "n"])

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            words = set(normalize_words(text.as_py()))
            counts[label].update(words)
            counts[label].update(
                {
                    f"{word[:n]}*"
                    for n in STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                }
            )
            if len(counts[label]) > _MAX_BUFFERED_TERMS:
                yield flush(label)
    yield from map(flush, (0, 1))


def _fit_rates(grouped_examples: Sequence[tuple], n_terms: int) -> list[float]:
    """Return the term weights followed by the base rate, fitted by expectation-maximisation.

    The E-step splits each toxic text's expected event count among its terms in proportion to their rates. The
    M-step divides each term's expected count by its exposure across all texts, including non-toxic ones.
    """
    entries = [
        (row_id, term_id, exposure)
        for row_id, (_, n_words, term_ids, term_counts, _) in enumerate(
            grouped_examples
        )
        for term_id, exposure in [
            *zip(term_ids, np.multiply(term_counts, _length_factor(n_words))),
            (n_terms, 1.0),
        ]
    ]
    if not entries:
        return [0.0]
    row_ids, term_ids, exposures = map(np.array, zip(*entries))
    labels, group_sizes = np.array(
        [(group[0], group[-1]) for group in grouped_examples]
    ).T
    total_exposure = np.bincount(
        term_ids, exposures * group_sizes[row_ids], n_terms + 1
    )
    rates = np.ones(n_terms + 1)
    for _ in range(_EM_ITERATIONS):
        contributions = rates[term_ids] * exposures
        toxic_probs = -np.expm1(-np.bincount(row_ids, contributions))
        expected_counts = (
            contributions
            * (labels * group_sizes / np.maximum(toxic_probs, 1e-12))[row_ids]
        )
        rates = np.bincount(term_ids, expected_counts, n_terms + 1) / (
            total_exposure + _PRIOR_EXPOSURE
        )
    return rates.tolist()
