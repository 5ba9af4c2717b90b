"""Secret detection and redaction using only built-in Spark column functions.

Three regular expressions match secrets with a known format. Other secrets are distinguished from
words and identifiers by a set of randomness tests. All operations are row-local, with no shuffle.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Span kinds, in the order used to sort spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
REDACTION_MARKER = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# Supported encodings, smallest alphabet first. Each is a tuple of character classes.
_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_ENCODINGS = (
    (_DIGITS, "abcdef"),
    (_DIGITS, "ABCDEF"),
    ("234567", _UPPER),
    (_DIGITS, _LOWER),
    (_DIGITS, _UPPER),
    (_DIGITS, _UPPER, _LOWER),
    (_DIGITS, _UPPER, _LOWER, "+/"),
    (_DIGITS, _UPPER, _LOWER, "-_"),
    (_DIGITS, _UPPER, _LOWER, "+/-_"),
)

# The 13 most frequent letters, measured on 10,000 long identifiers from open-source code.
_COMMON_LETTERS_PATTERN = "(?i)[acdeilmnoprst]"

# Minimum per-character deviation of ordinary text from randomness, as a sum of squared z-scores.
# The test suite validates the resulting p-values against thousands of held-out identifiers.
_TEXT_DEVIATION = 1.1

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add or overwrite a ``secrets`` column containing the ``secret_spans`` of ``text``.

    Every row, including duplicates, is scanned in full regardless of length. Empty input returns
    no rows.
    """
    spans = secret_spans(F.col("text"), false_discovery_rate, whole_assignments)
    return documents.withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``[SECRET]``, merging overlapping spans.

    If ``length_column`` is given, it is set to the new text length in redacted rows. All rows and
    all other values are preserved, and null text stays null.
    """
    text = F.col("text")
    redacted = _let(
        secret_spans(text, false_discovery_rate),
        lambda spans: _redact_spans(text, spans),
    )
    redacted_df = documents.select(
        F.struct("*").alias("row"), redacted.alias("redacted")
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if length_column is not None:
        length = F.coalesce(F.length("redacted"), F.col("row")[length_column])
        row = row.withField(length_column, length)
    return redacted_df.select(row.alias("row")).select("row.*")


def secret_spans(
    text: Column, false_discovery_rate: float = 0.05, whole_assignments: bool = False
) -> Column:
    """Return the secrets in ``text`` as (``start``, ``end``, ``kind``), sorted by start and kind.

    Offsets are 0-based code point positions, and ``end`` is exclusive. Null text has no secrets.

    - ``assign``: a value of 12 or more characters assigned to a password, secret, token or key.
      With ``whole_assignments``, the span covers the full match, from the name through the value.
    - ``access``: an access key id, ``AKIA`` followed by 14 or more uppercase letters or digits.
    - ``hex``: 16 or more lowercase hexadecimal digits.
    - ``random``: any other random-looking token of 20 or more characters in a supported encoding.
      Each token gets a p-value under the null hypothesis of ordinary text, and the
      Benjamini-Hochberg procedure controls ``false_discovery_rate`` within each document.
    """
    text = F.coalesce(text, F.lit(""))

    def to_sortable_span(span: Column) -> Column:
        start = span.match_start if whole_assignments else span.start
        return F.struct(start.alias("start"), span.rank, span.end)

    def add_random_spans(pattern_spans: Column) -> Column:
        spans = F.concat(
            pattern_spans,
            _tag_spans(
                _find_random_tokens(text, pattern_spans, false_discovery_rate), "random"
            ),
        )
        sorted_spans = F.sort_array(F.transform(spans, to_sortable_span))
        kinds = F.lit(list(SECRET_KINDS))
        return F.transform(
            sorted_spans,
            lambda span: F.struct(
                span.start, span.end, F.get(kinds, span.rank).alias("kind")
            ),
        )

    pattern_spans = F.concat(
        _tag_spans(_find_assigned_values(text), "assign", "match_start"),
        _tag_spans(_find_matches(text, _ACCESS_KEY_PATTERN), "access"),
        _tag_spans(_find_matches(text, _HEX_PATTERN), "hex"),
    )
    return _let(pattern_spans, add_random_spans)


def text_p_value(token: Column) -> Column:
    """Return the probability that ordinary text of the same length looks as random as ``token``.

    Using the smallest encoding that matches the token, five tests each produce a z-score:
    chi-squared uniformity of symbols and of character classes, excess of common letters, a runs
    test on character classes, and serial correlation of symbol values. The L2 norm of the z-scores
    stays near 2 for random tokens and grows with the square root of the length for text, so a short
    token cannot get a small p-value. A token with a single character class, such as a word or a
    number, has a p-value of 1.
    """

    def compute_p_value(classes: Column) -> Column:
        values = _let(
            F.array_join(classes, ""),
            lambda alphabet: F.transform(
                F.split(token, ""), lambda c: F.instr(alphabet, c) - 1
            ),
        )
        class_sizes = F.transform(classes, lambda symbols: F.length(symbols))
        deviation = _let(
            values, lambda v: _let(class_sizes, lambda s: _deviation_statistic(v, s))
        )
        deviation += F.pow(_common_letters_z_score(token, F.array_join(classes, "")), 2)
        return _let(
            F.sqrt(deviation) - F.sqrt(_TEXT_DEVIATION * F.length(token)), _normal_cdf
        )

    encodings = F.lit([list(classes) for classes in _ENCODINGS])
    matching_encodings = F.filter(
        encodings, lambda c: F.btrim(token, F.array_join(c, "")) == ""
    )
    is_single_class = token.rlike("^(?:[a-z]*|[A-Z]*|[0-9]*)$")
    return F.when(is_single_class, 1.0).otherwise(
        F.coalesce(_let(F.get(matching_encodings, 0), compute_p_value), F.lit(1.0))
    )


def _deviation_statistic(values: Column, class_sizes: Column) -> Column:
    """Sum the squared test z-scores for symbol values from an alphabet with these class sizes."""
    n = F.size(values).cast("double")
    k = _array_sum(class_sizes)

    def sum_squared_z_scores(class_ids: Column) -> Column:
        class_probs = F.transform(class_sizes, lambda size: size / k)
        z_scores = F.array(
            _uniformity_z_score(values, F.array_repeat(1 / k, k.cast("int"))),
            _uniformity_z_score(class_ids, class_probs),
            _runs_test_z_score(class_ids, class_probs),
            # Serial correlation. The uniform mean and variance are known, so need no estimation.
            _array_sum(
                _combine_adjacent(
                    values, lambda a, b: (a - (k - 1) / 2) * (b - (k - 1) / 2)
                )
            )
            / ((k * k - 1) / 12 * F.sqrt(n - 1)),
        )
        return _array_sum(F.transform(z_scores, lambda z: z * z))

    class_ends = _prefix_scan(class_sizes, lambda a, b: a + b)
    class_ids = _let(
        class_ends,
        lambda e: F.transform(values, lambda v: F.size(F.filter(e, lambda x: x <= v))),
    )
    return _let(class_ids, sum_squared_z_scores)


def _uniformity_z_score(values: Column, probs: Column) -> Column:
    """Return Pearson's chi-squared of values 0, 1, ... against ``probs`` as a one-sided z-score."""
    n, dof = F.size(values), F.size(probs) - 1

    def chi_squared_term(prob: Column, value: Column) -> Column:
        return F.pow(n - F.size(F.array_remove(values, value)) - n * prob, 2) / (
            n * prob
        )

    # The cube root of chi-squared is approximately normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * dof)
    z = (
        F.cbrt(_array_sum(F.transform(probs, chi_squared_term)) / dof) - 1 + variance
    ) / F.sqrt(variance)
    return F.greatest(z, F.lit(0.0))


def _common_letters_z_score(token: Column, alphabet: Column) -> Column:
    """Return a one-sided z-score for a token's excess of common letters, given its alphabet."""
    letter_pattern = F.lit("[A-Za-z]")
    common_pattern = F.lit(_COMMON_LETTERS_PATTERN)
    n = F.greatest(F.regexp_count(token, letter_pattern), F.lit(1))
    common_prob = F.regexp_count(alphabet, common_pattern) / F.regexp_count(
        alphabet, letter_pattern
    )
    z = _let(
        common_prob,
        lambda p: (F.regexp_count(token, common_pattern) - n * p)
        / F.sqrt(n * p * (1 - p)),
    )
    return F.greatest(z, F.lit(0.0))


def _runs_test_z_score(class_ids: Column, class_probs: Column) -> Column:
    """Return the z-score of the number of same-class runs, assuming independent draws."""
    n_pairs = F.size(class_ids) - 1
    p_pair, p_triple = (
        _array_sum(F.transform(class_probs, lambda p: F.pow(p, power)))
        for power in (2, 3)
    )
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - p_pair * p_pair
    )
    n_transitions = _array_sum(
        _combine_adjacent(class_ids, lambda a, b: (a != b).cast("int"))
    )
    return (n_transitions - n_pairs * (1 - p_pair)) / F.sqrt(variance)


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF to within 0.00015 (logistic form, Bowling et al., 2009)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))


def _find_random_tokens(text: Column, known_spans: Column, fdr: float) -> Column:
    """Return candidate spans that pass the Benjamini-Hochberg procedure, except ``known_spans``."""

    def apply_benjamini_hochberg(candidates: Column) -> Column:
        below_threshold = F.filter(
            candidates, lambda span, i: span.p <= fdr * (i + 1) / F.size(candidates)
        )
        return _let(
            F.get(below_threshold, F.size(below_threshold) - 1).p,
            lambda p: F.filter(candidates, lambda c: c.p <= p),
        )

    def score_candidate(match: Column) -> Column:
        return F.struct(text_p_value(match.value).alias("p"), match.start, match.end)

    def pack_span(span: Column) -> Column:
        return F.shiftleft(span.start.cast("bigint"), 32) + span.end

    random_spans = _let(
        F.sort_array(
            F.transform(_find_matches(text, _CANDIDATE_PATTERN), score_candidate)
        ),
        apply_benjamini_hochberg,
    )
    new_keys = F.array_except(
        F.transform(random_spans, pack_span), F.transform(known_spans, pack_span)
    )
    return F.transform(
        new_keys, lambda key: F.struct(F.shiftright(key, 32), key % (1 << 32))
    ).cast(_SPANS_TYPE)


def _find_assigned_values(text: Column) -> Column:
    """Find assigned values. Length is checked last, as short values must still consume input."""

    def to_value_span(match: Column) -> Column:
        length = F.length(F.regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
        start = (match.end - length).alias("start")
        return F.struct(start, match.end, match.start.alias("match_start"))

    value_spans = F.transform(_find_matches(text, _ASSIGNMENT_PATTERN), to_value_span)
    return F.filter(
        value_spans, lambda span: span.end - span.start >= _MIN_ASSIGNED_LENGTH
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (``value``, ``start``, ``end``)."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values,
            _prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _tag_spans(spans: Column, kind: str, match_start_field: str = "start") -> Column:
    """Tag spans with the rank of ``kind``. ``match_start_field`` holds the full match's start."""
    rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
    return F.transform(
        spans,
        lambda span: F.struct(
            span.start, span.end, rank, span[match_start_field].alias("match_start")
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with the redaction marker, or return null if there are none."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(REDACTION_MARKER)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = _prefix_scan(spans.end, F.greatest)
    redacted = _let(
        F.split(text, ""),
        lambda chars: _let(max_ends, lambda ends: replace_spans(chars, ends)),
    )
    return F.when(F.size(spans) > 0, redacted)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        def combine_with_previous(value: Column, i: Column) -> Column:
            previous = F.get(acc, i - F.pow(2, power).cast("int"))
            return combine(value, F.coalesce(previous, F.lit(0)))

        return F.transform(acc, combine_with_previous)

    def scan(initial: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1)))
        return F.aggregate(powers, initial, scan_step)

    return _let(values.cast("array<int>"), scan)


def _combine_adjacent(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = F.size(values) - 1
    return F.zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
