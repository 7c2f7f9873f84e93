"""Detect credentials using known patterns and the entropy of token-like strings.

Pattern matches are always reported. In addition, every long run of characters from one
character class is a candidate. A sliding window moves over the run, updating its character
counts incrementally. The run is reported if any window's Shannon entropy reaches the class
threshold and no allow-list entry matches it.

Uses only built-in Spark functions and requires no shuffle. Runs of any length cost a few
additions per character, and only about 2,000 characters are expanded into an array at a time.
"""

import re
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import starmap
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    call_function,
    ceil,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reviewdesk.llm.columns import indices, let, sanitized_text


@dataclass(frozen=True)
class SecretPattern:
    """A Java ``regex``, matched leftmost, whose ``group`` needs at least ``min_length`` chars."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` in which ``window`` characters reach ``min_entropy`` bits."""

    name: str
    alphabet: str
    window: int
    min_entropy: float


# Credential assignments, cloud access keys and long hexadecimal tokens.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# At least 90% of random window-length strings reach their class's threshold.
CLASSES = (
    CharacterClass("hex", string.hexdigits, 24, 3.0),
    CharacterClass("base36", string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)

# Common high-entropy false positives: numbers, UUIDs, multi-word identifiers and paths,
# placeholders, alphabet sequences and integrity digests.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[a-z](?![a-zA-Z0-9])|[0-9]*+(?:[/_-]|$))++$",
    r"^[A-Z_-]+$",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"(?i)abcdefghij|0123456789",
    r"^sha(1|256|384|512)-",
)

ENTROPY_KIND = "entropy"

# Fixed-point units per bit. Entropy terms are summed as integers to avoid floating-point drift.
_FIXED_POINT_SCALE = 1 << 32

# Number of windows per chunk. Runs are split into characters one chunk at a time.
_STRIDE = 2048


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and a possibly empty ``secrets`` array of :func:`secret_spans` per row."""
    spans = secret_spans(sanitized_text(), patterns, classes, allow_list)
    return docs.select("doc_id", spans.alias("secrets"))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", **rules: Sequence
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans. Null text stays null."""
    text = col("text")

    def redact(spans: Column) -> Column:
        running_max_ends = _prefix_scan(
            transform(spans, lambda span: span["end"]), greatest
        )
        gap_starts = array_prepend(running_max_ends, lit(0))
        gap_stops = array_append(
            transform(spans, lambda span: span["start"]), length(text)
        )
        gaps = F.filter(
            arrays_zip(gap_starts.alias("start"), gap_stops.alias("stop")),
            lambda gap: gap["start"] <= gap["stop"],
        )

        def join_gaps(characters: Column) -> Column:
            def extract_gap(gap: Column) -> Column:
                offsets = indices(gap["stop"] - gap["start"])
                return concat_ws(
                    "", transform(offsets, lambda i: characters[gap["start"] + i])
                )

            return array_join(transform(gaps, extract_gap), mask)

        return when(size(spans) > 0, let(split(text, ""), join_gaps)).otherwise(text)

    return docs.withColumn("text", let(secret_spans(sanitized_text(), **rules), redact))


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secret spans in ``text``, sorted by ``start``, then by pattern and class order.

    ``start`` and ``end`` are zero-based code point offsets, with ``end`` exclusive. ``kind`` is
    the pattern's kind, or ``entropy`` for entropy findings, which also include the ``alphabet``
    and the maximum window ``entropy``. Spans from different patterns or classes may overlap.
    The allow list contains Java regexes that are searched for within a run, and it suppresses
    entropy findings only.
    """
    span_arrays = [
        _find_pattern_spans(text, pattern, rule_index)
        for rule_index, pattern in enumerate(patterns)
    ]
    if classes:
        span_arrays.append(
            _find_entropy_spans(text, classes, allow_list, first_rule=len(patterns))
        )
    return transform(
        sort_array(concat(*span_arrays)), lambda span: span.dropFields("rule")
    )


def max_window_entropy(run: Column, character_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all full windows of ``run``.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts. The run is
    scanned in overlapping chunks, stopping early once a window reaches the maximum possible
    entropy for the character class.
    """
    alphabet_size = len(character_class.alphabet)
    window = character_class.window
    base_count, remainder = divmod(window, alphabet_size)
    lower_bound = remainder * _entropy_term(base_count + 1) + (
        alphabet_size - remainder
    ) * _entropy_term(base_count)

    def scan_chunk(min_sum: Column, chunk: Column) -> Column:
        new_min_sum = least(min_sum, _min_window_sum(chunk, character_class))
        return when(min_sum > lower_bound, new_min_sum).otherwise(min_sum)

    chunk_regex = f"(?s)(?=(.{{{window},{_STRIDE + window - 1}}})).{{1,{_STRIDE}}}"
    chunks = regexp_extract_all(run, lit(chunk_regex), 1)
    min_sum = aggregate(chunks, expr(f"{_entropy_term(window)}L"), scan_chunk)
    return F.round(log2(window) - min_sum / float(_FIXED_POINT_SCALE * window), 6)


def _entropy_term(count: int) -> int:
    return count and round(count * log2(count) * _FIXED_POINT_SCALE)


def _min_window_sum(chunk: Column, character_class: CharacterClass) -> Column:
    """Return the minimum sum of entropy terms over all full windows of ``chunk``.

    Sliding the window changes only two terms. Character counts are packed as bit fields into a
    few integers (*lanes*), so each step increments one field and decrements another without
    copying a table of counts.
    """
    alphabet = character_class.alphabet
    window = character_class.window
    field_width = window.bit_length()
    max_sum = expr(f"{_entropy_term(window)}L")
    term_deltas = _array_literal(
        f"{_entropy_term(count + 1) - _entropy_term(count)}L" for count in range(window)
    )
    # Field 0 counts a padding symbol that fills the initial window and never occurs in a run.
    field_positions = [
        divmod(field_index, 63 // field_width)
        for field_index in range(len(alphabet) + 1)
    ]
    lanes = range(field_positions[-1][0] + 1)

    def build_field_sql(lane: int, position: int) -> str:
        units = ", ".join(
            f"{(n == lane) << position * field_width}L AS unit{n}" for n in lanes
        )
        return f"struct({lane} AS lane, {position * field_width} AS shift, {units})"

    def slide_window(state: Column, transition: Column) -> Column:
        counts = state["lanes"]
        outgoing = transition["leaving"]
        incoming = transition["entering"]

        def get_count(field: Column) -> Column:
            bits = call_function("shiftright", counts[field["lane"]], field["shift"])
            return bits.bitwiseAND((1 << field_width) - 1)

        new_counts = F.array(
            *(counts[n] + incoming[f"unit{n}"] - outgoing[f"unit{n}"] for n in lanes)
        )
        total = (
            state["total"]
            + term_deltas[get_count(incoming)]
            - term_deltas[get_count(outgoing) - 1]
        )
        is_same_symbol = (outgoing["shift"] == incoming["shift"]) & (
            outgoing["lane"] == incoming["lane"]
        )
        return when(is_same_symbol, state).otherwise(
            _window_state(new_counts, total, running_min(state))
        )

    def running_min(state: Column) -> Column:
        is_full = state["lanes"][0].bitwiseAND((1 << field_width) - 1) == 0
        return least(state["least"], when(is_full, state["total"]))

    def scan_symbols(symbols: Column) -> Column:
        leaving = F.slice(
            concat(array_repeat(fields[0], window), symbols), 1, size(symbols)
        )
        transitions = arrays_zip(leaving.alias("leaving"), symbols.alias("entering"))
        initial_state = _window_state(
            _array_literal(f"{window * (n == 0)}L" for n in lanes), max_sum, max_sum
        )
        return aggregate(transitions, initial_state, slide_window, running_min)

    fields = _array_literal(starmap(build_field_sql, field_positions))
    symbols = transform(
        split(chunk, ""), lambda char: fields[instr(lit(alphabet), char)]
    )
    return let(symbols, scan_symbols)


def _window_state(lanes: Column, total: Column, min_sum: Column) -> Column:
    """Build the window state: packed counts, their term sum and the minimum of earlier sums."""
    return struct(lanes.alias("lanes"), total.alias("total"), min_sum.alias("least"))


def _array_literal(constants: Iterable[str]) -> Column:
    return expr(f"array({', '.join(constants)})")


def _span(
    start: Column,
    value: Column,
    rule_index: int,
    kind: str,
    alphabet: str | None,
    entropy: Column,
) -> Column:
    return struct(
        start.alias("start"),
        lit(rule_index).alias("rule"),
        (start + length(value)).alias("end"),
        lit(kind).alias("kind"),
        lit(alphabet).cast("string").alias("alphabet"),
        entropy.cast("double").alias("entropy"),
    )


def _find_pattern_spans(
    text: Column, pattern: SecretPattern, rule_index: int
) -> Column:
    def meets_min_length(match: Column) -> Column:
        group = regexp_extract(match["value"], pattern.regex, pattern.group)
        return length(group if pattern.group else match["value"]) >= pattern.min_length

    return transform(
        F.filter(_find_matches(text, pattern.regex), meets_min_length),
        lambda match: _span(
            match["start"], match["value"], rule_index, pattern.kind, None, lit(None)
        ),
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rule: int,
) -> Column:
    """Scan the text once for runs of the combined alphabet, then search those for each class."""
    allow_regex = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"

    def find_class_spans(
        candidate: Column, rule_index: int, char_class: CharacterClass
    ) -> Column:
        def score_run(run: Column) -> Column:
            start = candidate["start"] + run["start"]
            entropy = max_window_entropy(run["value"], char_class)
            return _span(
                start, run["value"], rule_index, ENTROPY_KIND, char_class.name, entropy
            )

        runs = _find_matches(
            candidate["value"], _build_run_regex(char_class.alphabet, char_class.window)
        )
        spans = transform(
            F.filter(runs, lambda run: ~run["value"].rlike(allow_regex)), score_run
        )
        return F.filter(spans, lambda span: span["entropy"] >= char_class.min_entropy)

    def scan_candidate(candidate: Column) -> Column:
        return concat(
            *(
                find_class_spans(candidate, *indexed_class)
                for indexed_class in enumerate(classes, first_rule)
            )
        )

    alphabet = "".join(char_class.alphabet for char_class in classes)
    candidates = _find_matches(
        text,
        _build_run_regex(alphabet, min(char_class.window for char_class in classes)),
    )
    return flatten(transform(candidates, scan_candidate))


def _build_run_regex(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_matches(text: Column, regex: str) -> Column:
    """Return each match's ``start`` and ``value``, using prefix sums of gap and match lengths."""

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(
            _prefix_scan(lengths, lambda left, right: left + right),
            values,
            lambda end, value: struct(
                (end - length(value)).alias("start"), value.alias("value")
            ),
        )
        return when(size(values) > 0, matches).otherwise(F.array())

    return let(regexp_extract_all(text, lit(regex), 0), with_offsets)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan by recursive doubling, since each append would copy the array."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            indices(ceil(F.log2(size(array))).cast("int")), array, scan_step
        )

    return let(values, scan)
