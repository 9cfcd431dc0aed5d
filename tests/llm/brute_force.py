"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def compute_base_metrics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows(words, 3))
    repeated = {
        start + k
        for start, ngram in enumerate(windows(words, 3))
        if counts[ngram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = windows(words, 4) or ([words] if words else [])
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return the key pairs whose fingerprints have a Hamming distance of at most ``max_distance``."""
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def words_without_repeats(docs, ngram_size=13):
    """For each (id, text), return the words not covered by an n-gram that occurs in a document with a smaller id."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in (
            windows(split_words(text), ngram_size) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    deduplicated = []
    for doc_id, text in docs:
        words = split_words(text)
        doc_ngrams = windows(words, ngram_size) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start, ngram in enumerate(doc_ngrams)
            if min_doc_ids[ngram] < doc_id
        ]
        duplicate_positions = {
            start + k for start in duplicate_starts for k in range(ngram_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def bigram_losses(docs, context_prior, word_prior):
    """Given (id, text, in_target) tuples, map each id to its mean loss under the target and background models."""
    bigrams_by_doc = {
        doc_id: windows(["", *split_words(ascii_lower(text)), ""], 2)
        for doc_id, text, _ in docs
        if split_words(text)
    }
    training_ids = [
        {doc_id for doc_id, _, in_target in docs if in_target} & bigrams_by_doc.keys(),
        bigrams_by_doc.keys(),
    ]
    bigram_counts = [
        Counter(bigram for doc_id in ids for bigram in bigrams_by_doc[doc_id])
        for ids in training_ids
    ]
    vocabulary = {word for _, word in bigram_counts[1]}
    losses = {doc_id: [] for doc_id in bigrams_by_doc}
    for ids, counts in zip(training_ids, bigram_counts):
        total = counts.total()
        scale = bigram_counts[0].total() / total
        context_counts, word_counts = (
            Counter(bigram[pos] for bigram in counts.elements()) for pos in (0, 1)
        )
        for doc_id, doc_bigrams in bigrams_by_doc.items():
            in_training, loss_bits = doc_id in ids, 0
            for previous, word in doc_bigrams:
                unigram_prob = scale * (word_counts[word] - in_training) + word_prior
                unigram_prob /= scale * (total - in_training) + word_prior * len(
                    vocabulary
                )
                smoothed_count = (
                    scale * (counts[previous, word] - in_training)
                    + context_prior * unigram_prob
                )
                loss_bits -= math.log2(
                    smoothed_count
                    / (scale * (context_counts[previous] - in_training) + context_prior)
                )
            losses[doc_id].append(loss_bits / len(doc_bigrams))
    return losses


def mixing_targets(sizes, weights, budget, max_epochs):
    """Allocate a budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    targets, remaining = {}, {source for source in sizes if weights[source]}
    while remaining:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(max_epochs * sizes[source], scale * weights[source])
            for source in capped or remaining
        }
        remaining -= capped or remaining
    return {source: targets.get(source, 0) for source in sizes}


def bpe_encode(text, merges):
    """Encode text with naive BPE: apply the earliest merge rule at its leftmost match until no rule applies."""
    tokens = list(text)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(windows(tokens, 2))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = ["".join(tokens[pos : pos + 2])]
    return tokens
