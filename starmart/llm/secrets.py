"""Finding credentials in texts, with built-in expressions only.

Three patterns find what is known by its form. Everything else is found by its randomness: a window slides
over each long run of hex, base64 or one-case alphanumeric characters, and where its Shannon entropy is high the
run is reported, unless the allow-list knows it as harmless.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import (
    indexes,
    let,
    merge_spans,
    running_sums,
    text_or_empty,
)


class Pattern(NamedTuple):
    """A kind of secret that is known by its form. A match counts if its ``group`` has ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An alphabet, and the bits per character from which ``window`` of its characters look random.

    Runs that match one of ``left_to_others`` are skipped, since another class finds all that this one would.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    left_to_others: tuple[str, ...] = ()


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

_ONLY_HEX = "^[0-9a-fA-F]+$"

# Over 24 characters, random hex has about 3.5 bits each, random base64 4.2, and long words below 3.9.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    # Random letters of one case and digits have about 4.0 bits. Base32 lies within them, and the bar allows for it.
    CharacterClass(
        "entropy_lower", string.ascii_lowercase + string.digits, 24, 3.5, (_ONLY_HEX,)
    ),
    CharacterClass(
        "entropy_upper", string.ascii_uppercase + string.digits, 24, 3.5, (_ONLY_HEX,)
    ),
)

# Strings that look random but are no secret.
ALLOW_LIST = (
    "^[0-9]+$",  # numbers
    "^[A-Z]?[a-z/_-]+$|^[A-Z/_-]+$",  # words, paths and names of constants
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    "^sha(256|384|512)-",  # integrity hashes of web resources
    "(?i)example|placeholder|abcdefgh|01234567",  # samples and spelled-out alphabets
)

_SPAN = "struct<start: int, precedence: int, end: int, kind: string>"
_SPANS = f"array<{_SPAN}>"
# Sums of c * log2(c) are kept as integers in this unit, so that no error builds up while a window slides.
_ENTROPY_SCALE = 2**20


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end``, by start and then by kind as listed.

    A pattern's findings are its whole matches, leftmost and not overlapping, and the allow-list never hides
    them. Findings of different kinds may overlap. A null or empty text has none, texts of any length are
    scanned whole, and repeated rows each get theirs. Nothing is shuffled.
    """
    content = text_or_empty(text)
    finders = [
        _pattern_spans(content, pattern, n) for n, pattern in enumerate(patterns)
    ]
    finders += [
        _high_entropy_spans(content, chars, allow_list, n)
        for n, chars in enumerate(classes, len(patterns))
    ]
    ordered = F.sort_array(F.concat(F.array().cast(_SPANS), *finders))
    fields = ("kind", "start", "end")
    return docs.withColumn(
        "secrets",
        F.transform(
            ordered, lambda span: F.struct(*(span[f].alias(f) for f in fields))
        ),
    )


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with ``mask`` in place of each stretch that ``secrets`` cover. Null stays null."""

    def masked(spans: Column) -> Column:
        after = F.array_prepend(spans["end"], 0)
        before = F.array_append(spans["start"], F.length(text))
        kept = F.zip_with(
            after, before, lambda start, end: F.substring(text, start + 1, end - start)
        )
        return F.array_join(kept, mask)

    return F.when(
        text.isNotNull(), let(merge_spans(secrets["start"], secrets["end"]), masked)
    )


def window_entropies(candidate: Column, chars: CharacterClass) -> Column:
    """The Shannon entropy, in bits per character, of each window of a string over the class's alphabet.

    With c the count of each character in a window of length w, it is log2(w) - sum(c * log2(c)) / w. A step of
    the window changes two counts, so the sum is updated by two table lookups and never computed again.
    """
    weighted = [
        0,
        *(
            round(_ENTROPY_SCALE * count * math.log2(count))
            for count in range(1, chars.window + 2)
        ),
    ]
    gain = F.lit([more - less for less, more in zip(weighted, weighted[1:])])

    def slide(codes: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            entering = codes[at]
            leaving = F.get(codes, at - chars.window)

            def moved(counts: Column) -> Column:
                lost = F.zeroifnull(F.get(gain, F.get(counts, leaving)))
                total = state["total"] + gain[state["counts"][entering]] - lost
                return _window_state(
                    counts, total, F.array_append(state["totals"], total)
                )

            return let(
                _update_count(_update_count(state["counts"], entering, 1), leaving, -1),
                moved,
            )

        empty = _window_state(
            F.lit([0] * len(chars.alphabet)), F.lit(0), F.array().cast("array<int>")
        )
        totals = F.aggregate(indexes(F.size(codes)), empty, step)["totals"]
        return F.slice(totals, chars.window, F.size(codes))

    def in_stretches(codes: Column) -> Column:
        # Appending copies the array, so the window starts afresh after so many steps.
        steps = 8 * chars.window
        stretches = indexes(
            F.ceil((F.size(codes) - chars.window + 1) / steps).cast("int")
        )
        return F.transform(
            stretches,
            lambda n: let(
                F.slice(codes, n * steps + 1, steps + chars.window - 1), slide
            ),
        )

    codes = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(chars.alphabet), char) - 1
    )
    totals = F.flatten(let(codes, in_stretches))
    return F.transform(
        totals,
        lambda total: math.log2(chars.window) - total / (_ENTROPY_SCALE * chars.window),
    )


def _window_state(counts: Column, total: Column, totals: Column) -> Column:
    return F.struct(
        counts.alias("counts"), total.alias("total"), totals.alias("totals")
    )


def _update_count(counts: Column, code: Column, change: int) -> Column:
    """The counts with that of ``code`` changed; as they are if it is null."""
    return let(
        code,
        lambda at: F.transform(
            counts, lambda count, n: F.when(n == at, count + change).otherwise(count)
        ),
    )


def _pattern_spans(text: Column, pattern: Pattern, precedence: int) -> Column:
    def spans_of(match: Column, start: Column) -> Column:
        is_long = (
            F.length(F.regexp_extract(match, pattern.regex, pattern.group))
            >= pattern.min_length
        )
        return F.filter(
            F.array(_span(start, start + F.length(match), pattern.kind, precedence)),
            lambda _: is_long,
        )

    return _spans_in_matches(text, pattern.regex, spans_of)


def _high_entropy_spans(
    text: Column, chars: CharacterClass, allow_list: Sequence[str], precedence: int
) -> Column:
    skipped = [*allow_list, *chars.left_to_others]

    def spans_of(candidate: Column, start: Column) -> Column:
        entropies = window_entropies(candidate, chars)
        random = F.array_compact(
            F.transform(
                entropies, lambda bits, n: F.when(bits >= chars.min_bits, start + n)
            )
        )
        merged = let(
            random,
            lambda starts: merge_spans(
                starts, F.transform(starts, lambda at: at + chars.window)
            ),
        )
        spans = F.transform(
            merged,
            lambda span: _span(span["start"], span["end"], chars.kind, precedence),
        )
        is_skipped = (
            candidate.rlike("|".join(f"(?:{regex})" for regex in skipped))
            if skipped
            else F.lit(False)
        )
        return F.when(is_skipped, F.array().cast(_SPANS)).otherwise(spans)

    return _spans_in_matches(
        text, f"[{re.escape(chars.alphabet)}]{{{chars.window},}}", spans_of
    )


def _spans_in_matches(
    text: Column, regex: str, spans_of: Callable[[Column, Column], Column]
) -> Column:
    """All that ``spans_of(match, start)`` gives for the matches of ``regex``.

    No built-in tells where each match stands, so that is summed from the lengths of the matches and the gaps.
    """

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        ends = running_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: let(
                end - F.length(match), lambda at: spans_of(match, at)
            ),
        )
        return F.when(F.size(matches) > 0, F.flatten(spans)).otherwise(
            F.array().cast(_SPANS)
        )

    return let(F.regexp_extract_all(text, F.lit(regex), 0), located)


def _span(start: Column, end: Column, kind: str, precedence: int) -> Column:
    return F.struct(start, F.lit(precedence), end, F.lit(kind)).cast(_SPAN)
