"""Brute-force reference implementations of the text operators."""

import itertools
import math
import re
import string
from collections import Counter
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str) -> list[str]:
    return words(text.translate(_LOWER))


def shingles(text: str, width: int = 5) -> set[tuple[str, ...]]:
    tokens = lowercase_words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_join(
    texts: dict[int, str], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = Counter()
    for a, b in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    ]


def remove_repeated_spans(texts: dict[int, str], length: int = 50) -> list:
    """Return each document's ID, byte count, removed byte and span counts, and remaining bytes."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        content = texts[doc_id].encode()
        windows = [content[i : i + length] for i in range(len(content) - length + 1)]
        removed = bytearray(len(content))
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + length] = b"\1" * length
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_removed in zip(content, removed) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(content),
                sum(removed),
                len(re.findall(b"\1+", removed)),
                remaining,
            )
        )
    return rows


def find_exact_duplicates(texts: dict[int, str]) -> list:
    """Return each document's ID, canonical ID, duplicate group size and whether it is canonical."""
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault("".join(words(text)), []).append(doc_id)
    rows = []
    for group in groups.values():
        canonical_id = min(group, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        rows += [
            (doc_id, canonical_id, len(group), doc_id == canonical_id)
            for doc_id in group
        ]
    return rows


def compute_quality_counts(text: str | None) -> tuple:
    """Return the five counts used by the quality rules and whether a fixed-threshold check fails."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def unigram_scores(training_texts: dict[int, str], texts: dict[int, str]) -> list:
    """Return each document's ID, token count, in-vocabulary token count and log10 probability."""
    counts = Counter(
        token
        for text in training_texts.values()
        for token in [*lowercase_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = []
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        rows.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return rows
