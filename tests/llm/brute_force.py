"""Brute-force reference implementations of the corpus operators, for small inputs only."""

import base64
import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import sentencepiece
import tiktoken

from routelake.llm.bpe import SPLIT_PATTERN
from routelake.llm.language_model import Smoothing

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_END_TOKEN = None


def words(text: str | None, fold_case: bool = False) -> list[str]:
    text = (text or "").translate(_ASCII_LOWERCASE_TABLE) if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def fit_ngram_model(rows, order=3, smoothing=Smoothing()) -> tuple:
    """Fit an n-gram model on (id, text, held_out) rows, excluding those held out.

    Return a function giving the probability of an n-gram's last token, and the n-gram counts.
    """
    sequences = [
        [_END_TOKEN, *words(text, fold_case=True), _END_TOKEN] for _, text, _ in rows
    ]
    counts = Counter(
        tuple(sequence[start : end + 1])
        for sequence, (_, _, held_out) in zip(sequences, rows)
        if not held_out
        for end in range(1, len(sequence))
        for start in range(max(0, end - order + 1), end + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + smoothing.added * (len(unigram_counts) + 1)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + smoothing.added) / smoothed_total
        context_count = counts[ngram[:-1]]
        prior = smoothing.strength * max(context_count, 1) ** smoothing.growth
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            context_count + prior
        )

    return probability, counts


def compute_lm_scores(rows, order=3) -> list[tuple]:
    """Score (id, text, held_out) rows by summing per-token log probabilities."""
    sequences = [
        [_END_TOKEN, *words(text, fold_case=True), _END_TOKEN] for _, text, _ in rows
    ]
    probability, counts = fit_ngram_model(rows, order)
    train_tokens = sum(count for ngram, count in counts.items() if len(ngram) == 1)

    def log10_likelihood(sequence: list, n: int) -> float:
        ngrams = (
            tuple(sequence[max(0, end - n + 1) : end + 1])
            for end in range(1, len(sequence))
        )
        return sum(math.log10(probability(ngram)) for ngram in ngrams)

    return [
        (
            doc_id,
            held_out,
            len(sequence) - 1,
            sum(counts[(token,)] > 0 for token in sequence[1:]),
            train_tokens,
            log10_likelihood(sequence, 1),
            log10_likelihood(sequence, order),
        )
        for sequence, (doc_id, _, held_out) in zip(sequences, rows)
    ]


def find_secrets_by_pattern(
    text: str | None, whole_matches: bool = False
) -> list[tuple[int, int, str]]:
    """Return a (start, end, kind) span for each match of the three secret patterns."""
    assignment_pattern = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        "([A-Za-z0-9+/_.=-]+)"
    )
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (*match.span(0 if whole_matches else group), kind)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def load_tiktoken_encoding(file_name: str) -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def cluster_by_jaccard(rows, shingle_size: int, threshold: str) -> list[tuple]:
    """Cluster (id, text) rows by all-pairs Jaccard similarity.

    Return (id, shingle count, component, degree) tuples.
    """
    shingle_sets = []
    for _, text in rows:
        tokens = words(text, fold_case=True)
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    min_similarity = Fraction(threshold)
    edges = [
        (i, j)
        for i, a in enumerate(shingle_sets)
        for j, b in enumerate(shingle_sets[:i])
        if a and b and Fraction(*sorted((len(a), len(b)))) >= min_similarity
        if Fraction(overlap := len(a & b), len(a) + len(b) - overlap) >= min_similarity
    ]
    ids = [doc_id for doc_id, _ in rows]
    component = find_connected_components(ids, [(ids[i], ids[j]) for i, j in edges])
    degree = Counter(node for edge in edges for node in edge)
    return [
        (ids[i], len(shingle_sets[i]), component[ids[i]], degree[i])
        for i in range(len(rows))
    ]


def remove_duplicate_spans(rows, window: int) -> list[tuple]:
    """Remove all words covered by a repeated n-gram of `window` words from (id, text) rows.

    Return (id, word count, removed word count, remaining text) tuples.
    """
    token_lists = [words(text) for _, text in rows]
    windows = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)]
        for t in token_lists
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    results = []
    for (doc_id, _), tokens, ngrams in zip(rows, token_lists, windows):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        remaining_words = [word for i, word in enumerate(tokens) if i not in removed]
        results.append((doc_id, len(tokens), len(removed), " ".join(remaining_words)))
    return results


def filter_valid_vectors(rows) -> tuple[np.ndarray, np.ndarray]:
    """Return id and vector arrays, sorted by id, for rows with a finite, non-zero vector."""
    valid_rows = sorted(
        (vec_id, vector)
        for vec_id, vector in rows
        if vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    )
    return np.array([vec_id for vec_id, _ in valid_rows]), np.array(
        [vector for _, vector in valid_rows], float
    )


def find_nearest_neighbours(rows, query_ids, k: int) -> list[tuple]:
    """Return (query, rank, id, inner product) for each query's top k rows, excluding itself."""
    ids, vectors = filter_valid_vectors(rows)
    results = []
    for query in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (vectors * vectors[query]).sum(axis=1)
        top_k = [
            row for row in np.argsort(-scores, kind="stable")[: k + 1] if row != query
        ][:k]
        results += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, 1)
        ]
    return results


def cluster_by_cosine(rows, threshold: float) -> list[tuple]:
    """Cluster (id, vector) rows by all-pairs cosine similarity.

    Return (id, degree, component, is representative) tuples.
    """
    ids, vectors = filter_valid_vectors(rows)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = ids[np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))]
    component = find_connected_components(
        [vec_id for vec_id, _ in rows], edges.tolist()
    )
    degree = Counter(edges.ravel().tolist())
    return [(i, degree[i], component[i], component[i] == i) for i, _ in rows]


def compute_personalised_pagerank(
    edges, seeds: dict, damping: float, iterations: int
) -> dict:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    scores, mass = Counter(), Counter(seeds)
    for _ in range(iterations + 1):
        next_mass = Counter()
        for host, amount in mass.items():
            scores[host] += (1 - damping) * amount
            for target in adjacency[host]:
                next_mass[target] += damping * amount / len(adjacency[host])
        mass = next_mass
    return scores


def load_sentencepiece_processor(
    file_name: str,
) -> sentencepiece.SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_phrases(rows, max_words: int) -> dict[str, Counter]:
    """Count all phrases of up to `max_words` words in (lang, text) rows, by language."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(_ASCII_LOWERCASE_TABLE)
        ):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            counts["und" if lang is None else lang].update(
                _extract_ngrams(tokens, max_words)
            )
    return counts


def find_collocations(
    rows, min_count=100, max_words=5, absorbed_percent=100, top=2000
) -> list[tuple]:
    """Rank frequent phrases by their minimum score over all two-way splits.

    Return (lang, rank, phrase, phrase count, left count, right count, total words, score) tuples.
    """
    results = []
    for lang, counts in count_phrases(rows, max_words).items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= min_count
        }
        subsumed = {
            subphrase
            for phrase in candidates
            for subphrase in _extract_ngrams(phrase, len(phrase) - 1)
            if 100 * counts[phrase] >= absorbed_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            freq, splits = counts[phrase], [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [1000 * freq * n_words // (left * right) for left, right in splits]
            scored.append(
                (
                    " ".join(phrase),
                    freq,
                    *splits[scores.index(min(scores))],
                    n_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return results


def importance_resample(
    rows, targets, percent=5, min_words=20, max_words=3, buckets=10_000
) -> list[tuple]:
    """Resample (id, text) rows using hashed n-gram importance weights and Gumbel top-k.

    Return (id, feature count, weight, score, rank) tuples. Unselected rows have no rank.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    def extract_features(text: str | None) -> list[int]:
        ngrams = _extract_ngrams(tokenize(text), max_words)
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    doc_features = [extract_features(text) for _, text in rows]
    source_counts = Counter(bucket for features in doc_features for bucket in features)
    target_counts = Counter(
        bucket for text in targets for bucket in extract_features(text)
    )
    source_total = source_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    results, eligible = [], []
    for (doc_id, text), features in zip(rows, doc_features):
        weight = sum(map(log_ratios.get, features))
        id_hash = int(sha256(f"42:{doc_id}")[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append(
            [doc_id, len(features), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(tokenize(text)) >= min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return [tuple(row) for row in results]


def _extract_ngrams(tokens, max_length: int) -> list[tuple]:
    lengths = range(1, max_length + 1)
    return [
        tuple(tokens[i : i + n]) for n in lengths for i in range(len(tokens) - n + 1)
    ]


def count_greedy_phrases(text: str, reference: str) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def detect_language(text: str, references: dict[str, str]) -> tuple[str, float]:
    """Return (language, probability), cross-parsing against each reference by substring search."""

    def normalise(raw: str) -> bytes:
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {raw.lower()} ".encode())

    data, bits = normalise(text), {}
    for language, reference in sorted(references.items()):
        ref_bytes = normalise(reference)
        bits[language] = count_greedy_phrases(data, ref_bytes) * math.log2(
            len(ref_bytes) + 256
        )
    best = min(bits, key=bits.get)
    costs = [*bits.values(), 6.5 * len(data)]
    return best, 2 ** (min(costs) - bits[best]) / sum(
        2 ** (min(costs) - cost) for cost in costs
    )


def compute_text_p_value(token: str, classes: list[str]) -> float:
    """Combine five randomness tests into a token's p-value, given its character classes."""
    alphabet = "".join(classes)
    n = len(token)
    k = len(alphabet)
    class_probs = [len(c) / len(alphabet) for c in classes]
    values = [alphabet.index(symbol) for symbol in token]
    class_ids = [
        next(i for i, c in enumerate(classes) if symbol in c) for symbol in token
    ]

    def chi_square_z_score(observed, expected):
        chi2 = sum(
            (observed.count(i) - n * p) ** 2 / (n * p) for i, p in enumerate(expected)
        )
        dof = len(expected) - 1
        return max(
            0, ((chi2 / dof) ** (1 / 3) - 1 + 2 / 9 / dof) / (2 / 9 / dof) ** 0.5
        )

    def count_letters(symbols):
        return sum(c in "acdeilmnoprst" for c in symbols.lower()), sum(
            map(str.isalpha, symbols)
        )

    p_pair, p_triple = (sum(p**power for p in class_probs) for power in (2, 3))
    excess_runs = sum(a != b for a, b in zip(class_ids, class_ids[1:])) - (n - 1) * (
        1 - p_pair
    )
    runs_z = (
        excess_runs
        / ((n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (p_triple - p_pair**2))
        ** 0.5
    )
    centred = np.array(values) - (k - 1) / 2
    serial_z = centred[1:] @ centred[:-1] / ((k * k - 1) / 12 * (n - 1) ** 0.5)
    (n_common, n_letters), p = count_letters(token), np.divide(*count_letters(alphabet))
    letter_z = max(0, (n_common - n_letters * p) / (n_letters * p * (1 - p)) ** 0.5)
    scores = (
        chi_square_z_score(values, [1 / k] * k),
        chi_square_z_score(class_ids, class_probs),
        runs_z,
        serial_z,
        letter_z,
    )
    return NormalDist().cdf(math.hypot(*scores) - (1.1 * n) ** 0.5)


def classify_urls(pages, rules, damping=0.85) -> list[tuple]:
    """Classify (id, url, html) pages by rule, falling back to closed-form host PageRank scores.

    Return (id, host, path, rule, verdict) tuples.
    """
    page_rows, edges = [], set()
    for page_id, url, html in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = (
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        )
        verdict, *rule = max(
            matching_rules, key=lambda r: len(r[1] + r[2]), default=[None]
        )
        page_rows.append((page_id, host, path, "".join(rule) or None, verdict))
        edges |= {
            (host, dst)
            for dst in re.findall("""href=["'](?:https?:)?//([^/]+)""", html)
        }
        if host.count(".") > 1:
            edges |= {(host, host.partition(".")[2]), (host.partition(".")[2], host)}
    hosts = sorted({row[1] for row in page_rows}.union(*edges))
    adjacency = np.array([[a != b and (a, b) in edges for b in hosts] for a in hosts])
    outgoing = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)

    def solve_pagerank(transition, verdict):
        matches_by_host = (
            [row[4] == verdict for row in page_rows if row[1] == host] for host in hosts
        )
        seeds = [np.mean(matches or [0]) for matches in matches_by_host]
        return (1 - damping) * np.linalg.solve(
            np.eye(len(hosts)) - damping * transition, seeds
        )

    trust = solve_pagerank(outgoing.T, "allow")
    exposure = solve_pagerank(outgoing, "block")
    distrust = solve_pagerank(adjacency / np.maximum(adjacency.sum(axis=0), 1), "block")
    blocked = (np.maximum(distrust, exposure) >= 0.01) & (distrust > 2 * trust)
    verdict_by_host = dict(zip(hosts, np.where(blocked, "block", "allow")))
    return [(*row, verdict or verdict_by_host[row[1]]) for *row, verdict in page_rows]


def allocate_leaf_quotas(
    capacities: dict[tuple, int], get_weight, budget: float, depth: int = 0
) -> dict:
    """Allocate a budget to leaves by weight, redistributing any over capacity to sibling nodes."""
    if depth == len(next(iter(capacities))):
        return dict.fromkeys(capacities, budget)
    subtrees, quotas = defaultdict(dict), {}
    for path, capacity in capacities.items():
        subtrees[path[depth]][path] = capacity
    while subtrees:
        budget_per_weight = budget / sum(get_weight(depth, node) for node in subtrees)
        shares = {
            node: budget_per_weight * get_weight(depth, node) for node in subtrees
        }
        saturated = [
            node for node in subtrees if sum(subtrees[node].values()) <= shares[node]
        ]
        for node in saturated or list(subtrees):
            leaves = subtrees.pop(node)
            allocated = min(shares[node], sum(leaves.values()))
            quotas |= allocate_leaf_quotas(leaves, get_weight, allocated, depth + 1)
            budget -= allocated
    return quotas
