"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text,
using a suffix automaton of the reference that takes one step per byte. Encoding a phrase costs
the logarithm of the reference size, so the phrase count times that cost estimates the text's
cross-entropy under the language. The language that needs the fewest bits is predicted.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm.arrays import (
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from routelake.llm.tasks import with_text_columns, slice_text_batches
from routelake.reporting import log

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SLICE_BYTES = 4 << 20

# Texts are split into fixed-size lanes for vectorized parsing. Parses from different states
# converge quickly, so each lane's start state is guessed from the preceding warm-up bytes and
# then verified.
_LANE_BYTES = 512
_WARMUP_BYTES = 96

# Limit on the combined size of all language automata, which are broadcast to every task.
MAX_AUTOMATA_BYTES = 512 << 20

# Baseline cost per byte without a language model. Text scores low if no reference beats this.
_LITERAL_BITS = 6.5

_SPACE, _PADDING = ord(" "), 0


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one reference text per language."""

    references: Mapping[str, str]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        excerpts: int = 128,
        excerpt_chars: int = 400,
        max_languages: int = 500,
    ) -> "LanguageModel":
        """Fit on a sample of the rows with a non-null ``lang`` and a letter in ``text``.

        Each language's texts are hashed into ``excerpts`` buckets, and its reference concatenates
        an excerpt of ``excerpt_chars`` characters from one text per bucket. Buckets, texts and
        offsets are all chosen by text hash, so the model is deterministic and unaffected by
        duplicate rows. Raises ``ValueError`` if there are more than ``max_languages`` labels.
        Each automaton takes about 7 MB with the defaults, and a model whose automata could exceed
        ``MAX_AUTOMATA_BYTES`` cannot be applied.
        """
        text = F.col("text")
        text_hash = F.xxhash64("text")
        start = (
            F.pmod(text_hash, F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1)))
            + 1
        )
        excerpt = F.substring(text, start.cast("int"), excerpt_chars)
        sample = (
            labelled.filter(F.col("lang").isNotNull() & text.rlike(_LETTER_PATTERN))
            .select(
                "lang",
                F.struct(text_hash.alias("draw"), excerpt.alias("excerpt")).alias(
                    "drawn"
                ),
            )
            .groupBy("lang", F.pmod("drawn.draw", F.lit(excerpts)))
            .agg(F.min("drawn").excerpt.alias("excerpt"))
            .groupBy("lang")
            .agg(F.array_join(F.sort_array(F.collect_list("excerpt")), " "))
        )
        references = dict(sample.limit(max_languages + 1).collect())
        if len(references) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        return cls(references)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns, using only ``text``.

    Case, ASCII digits and ASCII punctuation are ignored. ``score`` is the probability of the
    predicted language, from 0 to 1, normalised over all languages and a no-language baseline. Ties
    are broken by language name. A text that is null or has no letters gets ``und`` with score 0,
    as does every text if the model has no languages. Each text is parsed in full by a single task,
    regardless of length. Returns one row per input row, including duplicates, so empty input
    returns no rows.
    """
    predict = _make_predictor(documents.sparkSession, model)
    return with_text_columns(
        documents, predict, "lang_pred string, score double", _SLICE_BYTES
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Return, unchanged, the rows whose ``identify_languages`` score is at least ``min_score``.

    If the model has no languages, log a warning and keep every text that contains a letter.
    """
    if not model.references:
        log.warning("no language was learned, so no text is dropped for its language")
        return documents.filter(F.col("text").rlike(_LETTER_PATTERN))
    predict = _make_predictor(documents.sparkSession, model)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield batch.filter(predict(batch["text"])[1] >= min_score)

    return documents.mapInArrow(filter_batches, documents.schema)


def _make_predictor(
    spark: SparkSession, model: LanguageModel
) -> Callable[[pa.Array], tuple]:
    """Return an executor-side function that predicts each text's language and score."""
    languages = sorted(model.references)
    references = [model.references[language] for language in languages]
    automata = spark.sparkContext.broadcast(_build_automata(spark, references))

    def predict(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        offsets, data = _normalise_texts(texts)
        lanes, lane_offsets = _split_into_lanes(offsets, data)
        bits = [
            _count_phrases(lanes, lane_offsets, symbols, table) * phrase_bits
            for symbols, table, phrase_bits in automata.value
        ]
        bits = np.stack([*bits, np.diff(offsets) * _LITERAL_BITS])
        odds = np.exp2(bits.min(axis=0) - bits)
        best = bits[:-1].argmin(axis=0) if languages else np.zeros(len(texts), int)
        score = odds[best, np.arange(len(texts))] / odds.sum(axis=0)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
        labels = pa.array([*languages, UNDETERMINED])
        return labels.take(np.where(is_classifiable, best, len(languages))), np.where(
            is_classifiable, score, 0.0
        )

    return predict


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case and space-pad each text, collapsing each run of ASCII non-letters to one space."""
    lower = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    offsets, data = flatten_binary(pc.binary_join_element_wise("", lower, "", " "))
    in_word = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    return (
        lengths_to_offsets(lengths),
        np.where(in_word, data, np.uint8(_SPACE))[keep_mask],
    )


def _split_into_lanes(
    offsets: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per lane, and each text's lane offset."""
    lengths = np.diff(offsets)
    lane_counts = -(-lengths // _LANE_BYTES)
    remaining_bytes = (
        np.repeat(lengths, lane_counts) - concat_ranges(0, lane_counts) * _LANE_BYTES
    )
    matrix = np.full((len(remaining_bytes), _LANE_BYTES), _PADDING, np.uint8)
    matrix[np.arange(_LANE_BYTES) < remaining_bytes[:, None]] = data
    return np.ascontiguousarray(matrix.T), lengths_to_offsets(lane_counts)


def _count_phrases(
    lanes: np.ndarray, lane_offsets: np.ndarray, symbols: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Count the phrases in each text, with exactly the same result as a sequential parse."""
    start_states = np.zeros(lanes.shape[1], np.int32)
    start_states = np.roll(
        _parse_lanes(lanes[-_WARMUP_BYTES:], start_states, symbols, table)[0], 1
    )
    start_states[lane_offsets[:-1]] = 0
    end_states, phrase_counts = _parse_lanes(lanes, start_states, symbols, table)

    is_continuation = np.ones(len(end_states) + 1, bool)
    is_continuation[lane_offsets] = False
    entries = memoryview(table)
    for lane in np.flatnonzero(
        is_continuation[:-1] & (start_states != np.roll(end_states, 1))
    ).tolist():
        while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
            start_states[lane], state, count = (
                end_states[lane - 1],
                int(end_states[lane - 1]),
                0,
            )
            for symbol in symbols[lanes[:, lane]].tolist():
                state, is_new_phrase = divmod(entries[state + symbol], 2)
                count += is_new_phrase
            end_states[lane], phrase_counts[lane] = state, count
            lane += 1
    return segment_sums(phrase_counts, lane_offsets)


def _parse_lanes(
    lanes: np.ndarray, states: np.ndarray, symbols: np.ndarray, table: np.ndarray
) -> tuple:
    """Return each lane's end state and the number of phrases that start in it."""
    phrase_counts = np.zeros_like(states)
    for step_bytes in lanes:
        entries = table.take(states + symbols.take(step_bytes))
        states = entries >> 1
        phrase_counts += entries & 1
    return states, phrase_counts


def _build_automata(spark: SparkSession, references: list[str]) -> list[tuple]:
    """Check the size limit, then build each reference's automaton in a separate task."""
    texts = (_normalise_texts(pa.array([reference]))[1] for reference in references)
    # A suffix automaton has at most two states per symbol, and an entry takes four bytes.
    if (
        sum(8 * (len(text) + 1) * (len(np.unique(text)) + 2) for text in texts)
        > MAX_AUTOMATA_BYTES
    ):
        raise ValueError(
            "the languages' automata are too large; fit on fewer or shorter excerpts"
        )

    def compile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pickled = [
                pickle.dumps(_compile_automaton(references[i]))
                for i in batch["id"].to_pylist()
            ]
            yield pa.record_batch({"automaton": pa.array(pickled, pa.binary())})

    reference_ids = spark.range(len(references), numPartitions=max(len(references), 1))
    automaton_rows = reference_ids.mapInArrow(
        compile_batches, "automaton binary"
    ).collect()
    return [pickle.loads(row.automaton) for row in automaton_rows]


def _compile_automaton(reference: str) -> tuple[np.ndarray, np.ndarray, float]:
    """Compile a reference into (byte-to-symbol map, flat transition table, bits per phrase).

    Each entry is twice the offset of the next state's row, plus one if a new phrase starts.
    Row 0 is the reset state, with no phrase to extend: before a text and after an unknown byte.
    """
    text = _normalise_texts(pa.array([reference]))[1]
    alphabet = np.append(_PADDING, np.unique(text))
    width = len(alphabet) + 1
    symbols = np.full(256, len(alphabet), np.int32)
    symbols[alphabet] = np.arange(len(alphabet))

    transitions = _build_suffix_automaton(symbols[text].tolist())
    targets = np.zeros((len(transitions) + 1, width), np.int32)
    for state, arcs in enumerate(transitions, 1):
        for symbol, target in arcs.items():
            targets[state, symbol] = (target + 1) * width
    table = np.where(targets > 0, 2 * targets, 2 * targets[1] + 1)
    table[:, symbols[_PADDING]] = 0
    return symbols, table.ravel(), float(np.log2(len(text) + 256))


def _build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton of ``text`` (Blumer et al.); paths from state 0 are substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
