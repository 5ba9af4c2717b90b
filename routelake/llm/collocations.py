"""Collocation mining with SETM: find phrases whose words co-occur far more often than by chance.

SETM (Houtsma and Swami, 1995) maintains a relation of all occurrences of phrases of a given length,
sorted by segment and position. A segment (``piece``) is the text between two punctuation marks or
line breaks. For each phrase length, the stored relation for the previous length is

1. merge-joined with itself on the same segment and adjacent position to generate candidates,
2. grouped by phrase and counted across the corpus, and
3. semi-joined with the frequent groups, then stored.

The relation is bucketed by block, and blocks hold whole documents, so it is never shuffled or
sorted. Each block pre-aggregates its counts and sends each group once. Every frequent phrase gets
an id, and a longer phrase is keyed by the ids of its head and tail (its prefix and suffix, each one
word shorter). Keys are compared in full rather than by hash, so all counts are exact.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import to_binary_array, flatten_binary, lengths_to_offsets
from routelake.llm.exchange import PACKET_SCHEMA, ShardResponses, Routes, Tally
from routelake.llm.packets import pack_columns, unpack
from routelake.llm.ranking import with_rank
from routelake.llm.tasks import arrow_schema, to_record_batch, slice_text_batches
from routelake.llm.words import byte_class_mask, lowercase_bytes, find_runs
from routelake.llm.workspace import TempWorkspace, store

BLOCK_BYTES = 8 << 20
UNDETERMINED = "und"

_IS_DELIMITER_BYTE = byte_class_mask(r"[.,;:!?\x0A-\x0D]")
_IS_WORD_BYTE = byte_class_mask(r"[^\x20\x09]") & ~_IS_DELIMITER_BYTE

_WORDS_SCHEMA = "occurrences binary, tally binary"
_FREQUENT_WORDS_SCHEMA = "id bigint, a bigint, key binary"
_FREQUENT_PHRASES_SCHEMA = "id bigint, a bigint, head bigint, tail bigint"


class Occurrences(NamedTuple):
    """One block of an occurrence relation, sorted by segment (``piece``) and position."""

    piece: np.ndarray
    position: np.ndarray
    phrase: np.ndarray

    def semi_join(self, ids: np.ndarray) -> "Occurrences":
        """Map groups to phrase ids and drop occurrences of infrequent groups, whose id is 0."""
        phrase_ids = ids[self.phrase]
        frequent_idx = np.flatnonzero(phrase_ids)
        return Occurrences(
            self.piece[frequent_idx],
            self.position[frequent_idx],
            phrase_ids[frequent_idx],
        )

    def merge_join(self) -> tuple["Occurrences", Tally]:
        """Self-join occurrences at adjacent positions and group them by their pair of phrase ids.

        Both sides of the join are the same sorted relation, so a row can only match the next row.
        """
        head_idx = np.flatnonzero(
            (np.diff(self.piece) == 0) & (np.diff(self.position) == 1)
        )
        id_pairs = np.column_stack(
            [self.phrase[head_idx], self.phrase[head_idx + 1]]
        ).astype("<i8")
        keys = to_binary_array(
            np.arange(len(head_idx) + 1) * 16, id_pairs.ravel().view(np.uint8)
        )
        tally, group_idx = Tally.of(keys)
        return (
            Occurrences(self.piece[head_idx], self.position[head_idx], group_idx),
            tally,
        )


def mine_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` highest-scoring collocations for each ``lang``.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A phrase is
    excluded if a longer frequent phrase containing it has at least ``absorbed_percent`` percent of
    its count.

    The output has ``lang``, ``rank``, ``phrase``, the phrase count ``a`` and the language's total
    word count ``n``. It also has the left and right counts ``l`` and ``r`` and the ``score``,
    exactly floor(1000 a n / (l r)), of the phrase's lowest-scoring two-way split (the first, if
    tied). Ranking ties are broken by count, then by phrase. See ``find_frequent_phrases`` for the
    tokenization rules.
    """
    phrases = find_frequent_phrases(documents, min_count, max_words)
    # A phrase is at least as frequent as any that contains it, so only check one-word extensions.
    extension_counts = phrases.filter("words > 2").select(
        F.explode(F.array("head", "tail")).alias("id"), "a"
    )
    max_extension_counts = extension_counts.groupBy("id").agg(F.max("a").alias("held"))
    is_absorbed = 100 * F.coalesce("held", F.lit(-1)) >= absorbed_percent * F.col("a")
    candidates = (
        phrases.filter("words > 1")
        .join(max_extension_counts, "id", "left")
        .filter(~is_absorbed)
    )

    min_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.col("words") - 1), _split_score)
    )
    scored = candidates.withColumn("cut", min_split).select(
        "lang", "phrase", "a", "n", "cut.*"
    )
    with TempWorkspace(documents.sparkSession) as workspace:
        # Rank globally rather than per language so a large language doesn't land in a single task.
        sort_cols = "lang", F.desc("score"), F.desc("a"), "phrase"
        ranked = with_rank(workspace.store(scored), workspace, *sort_cols)
        rank_offsets = ranked.groupBy("lang").agg((F.min("rank") - 1).alias("before"))
        ranked = ranked.join(rank_offsets, "lang").withColumn(
            "rank", F.expr("rank - before")
        )
        top_phrases = ranked.filter(F.col("rank") <= top)
        return store(
            top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def find_frequent_phrases(
    documents: DataFrame, min_count: int, max_words: int
) -> DataFrame:
    """Find phrases of 1 to ``max_words`` words with at least ``min_count`` occurrences in a ``lang``.

    ASCII letters are lowercased. Text is split into segments on ``.,;:!?`` and line breaks, and into
    words on spaces and tabs. Occurrences may overlap. A null ``lang`` is treated as ``und`` and null
    text as empty. Duplicate rows are each counted, other columns are ignored, and empty input
    returns no rows. Each text is processed in full by a single task, regardless of its length.

    The output has ``lang``, the language's total word count ``n``, the ``phrase``, its length in
    ``words``, its count ``a``, its ``id``, and the ids of its ``head`` and ``tail``. The arrays
    ``firsts`` and ``lasts`` hold the counts of its prefixes and suffixes, shortest first.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    with TempWorkspace(documents.sparkSession) as workspace:
        relation, levels = (
            workspace.store(_extract_word_occurrences(documents), "block"),
            [],
        )
        routes = Routes.among(documents.sparkSession, relation.count())
        for num_words in range(1, max_words + 1):
            assign_ids = partial(_assign_frequent_ids, min_count, num_words, max_words)
            ids = routes.deliver(
                _build_group_requests(relation, routes), assign_ids, workspace.store
            )
            phrases = (
                _extend_phrases(ids, levels[-1]) if levels else _build_unigrams(ids)
            )
            levels.append(workspace.store(phrases))
            if num_words < max_words:
                prev_relation, relation = relation, workspace.store(
                    _filter_frequent(relation, ids), "block"
                )
                workspace.discard(prev_relation)
        return store(reduce(DataFrame.unionByName, levels))


def _extract_word_occurrences(documents: DataFrame) -> DataFrame:
    """Tokenize documents into blocks of unigram candidates, keyed by ``"<word> <lang>"``."""
    schema = arrow_schema(_WORDS_SCHEMA)
    max_bytes = BLOCK_BYTES
    separator = pa.scalar(b" ", pa.large_binary())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, max_bytes):
            offsets, data = flatten_binary(batch["text"])
            word_mask = _IS_WORD_BYTE[data]
            starts, ends = find_runs(word_mask, offsets)
            words = to_binary_array(
                lengths_to_offsets(ends - starts), lowercase_bytes(data[word_mask])
            )
            words_per_doc = np.diff(np.searchsorted(starts, offsets))
            doc_idx = np.repeat(np.arange(len(batch)), words_per_doc)
            segment_ids = doc_idx + np.searchsorted(
                np.flatnonzero(_IS_DELIMITER_BYTE[data]), starts
            )

            # The empty word never occurs, so use it as a sentinel for each language's total word count.
            langs = batch["lang"].cast(pa.large_binary())
            keys = pc.binary_join_element_wise(words, langs.take(doc_idx), separator)
            keys = pa.concat_arrays([keys, pc.binary_replace_slice(langs, 0, 0, " ")])
            tally, group_idx = Tally.of(
                keys, np.append(np.ones_like(doc_idx), words_per_doc)
            )
            occurrences = pack_columns(
                segment_ids, np.arange(len(words)), group_idx[: len(words)]
            )
            yield to_record_batch([[occurrences], [tally.packed()]], schema)

    texts = documents.select(
        F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text"
    )
    return texts.mapInArrow(tokenize, _WORDS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _generate_candidates(block: dict) -> tuple[Occurrences, Tally]:
    """Return a block's candidates and their counts: unigrams first, then self-joined occurrences.

    Candidates far outnumber frequent occurrences, so joining twice is cheaper than storing them.
    """
    occurrences = Occurrences(*unpack(block["occurrences"]))
    return (
        (occurrences, Tally(*unpack(block["tally"])))
        if "tally" in block
        else occurrences.merge_join()
    )


def _build_group_requests(relation: DataFrame, routes: Routes) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            yield routes.questions(block["block"], 0, _generate_candidates(block)[1])

    return relation.mapInArrow(build_requests, PACKET_SCHEMA)


def _assign_frequent_ids(
    min_count: int, words: int, lengths: int, tally: Tally, shard: int, shards: int
) -> tuple[np.ndarray, list]:
    """Assign ids, unique across shards, to a shard's frequent groups in descending count order.

    Also returns the frequent groups as side output, where each id encodes the phrase length too.
    """
    frequent_idx = np.flatnonzero(tally.counts >= min_count)
    frequent_idx = frequent_idx[np.argsort(-tally.counts[frequent_idx], kind="stable")]
    ids = np.zeros_like(tally.counts)
    ids[frequent_idx] = 1 + shard + shards * np.arange(len(frequent_idx))
    key_columns = [tally.keys.take(frequent_idx)]
    if words > 1:
        key_columns = (
            flatten_binary(key_columns[0])[1].view("<i8").reshape(-1, 2).T * lengths
            + words
            - 1
        )
    return ids, [
        ids[frequent_idx] * lengths + words,
        tally.counts[frequent_idx],
        *key_columns,
    ]


def _filter_frequent(relation: DataFrame, ids: ShardResponses) -> DataFrame:
    def semi_join(block: dict, ids: np.ndarray | None) -> list[list]:
        if ids is None or not ids.any():
            return [[], []]
        return [
            [block["block"]],
            [pack_columns(*_generate_candidates(block)[0].semi_join(ids))],
        ]

    return ids.map(relation, semi_join, "block bigint, occurrences binary")


def _build_unigrams(ids: ShardResponses) -> DataFrame:
    groups = ids.notes(_FREQUENT_WORDS_SCHEMA)
    key_parts = F.split(F.col("key").cast("string"), " ", 2)
    words = groups.select(
        "id", "a", key_parts[0].alias("phrase"), key_parts[1].alias("lang")
    )
    lang_totals = words.filter("phrase = ''").select("lang", F.col("a").alias("n"))
    return (
        words.filter("phrase != ''")
        .join(lang_totals, "lang")
        .selectExpr(
            "*",
            "1 AS words",
            "bigint(NULL) AS head",
            "bigint(NULL) AS tail",
            "array(a) AS firsts",
            "array(a) AS lasts",
        )
    )


def _extend_phrases(ids: ShardResponses, prev_phrases: DataFrame) -> DataFrame:
    heads = prev_phrases.selectExpr(
        "id AS head", "lang", "n", "phrase", "words", "firsts"
    )
    tails = prev_phrases.selectExpr(
        "id AS tail", "substring_index(phrase, ' ', -1) AS last", "lasts"
    )
    extended_cols = {
        "phrase": F.concat_ws(" ", "phrase", "last"),
        "words": F.col("words") + 1,
        "firsts": F.array_append("firsts", F.col("a")),
        "lasts": F.array_append("lasts", F.col("a")),
    }
    pairs = ids.notes(_FREQUENT_PHRASES_SCHEMA).join(heads, "head").join(tails, "tail")
    return pairs.withColumns(extended_cols).drop("last")


def _split_score(after: Column) -> Column:
    """Score a phrase split after its first ``after`` words. Decimals allow 38-digit products."""
    left_count = F.element_at("firsts", after)
    right_count = F.element_at("lasts", F.col("words") - after)
    numerator = 1000 * F.col("a").cast("decimal(38, 0)") * F.col("n")
    score = F.call_function(
        "div", numerator, left_count.cast("decimal(38, 0)") * right_count
    )
    return F.struct(
        score.alias("score"),
        after.alias("after"),
        left_count.alias("l"),
        right_count.alias("r"),
    )
