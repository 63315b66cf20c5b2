"""Brute-force reference implementations for the corpus tests."""

import hashlib
import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations

from tests.llm.made_up import split_words


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingle_weights(text: str | None) -> Counter:
    words = split_words((text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(first: Counter, second: Counter) -> float:
    overlap = sum(
        min(first[shingle], second[shingle]) for shingle in first.keys() & second.keys()
    )
    return overlap and overlap / (first.total() + second.total() - overlap)


def duplicate_classes(texts: dict[int, str | None]) -> dict[int, int]:
    shingles = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    pairs = combinations(shingles, 2)
    return connected_components(
        shingles,
        (p for p in pairs if similarity(shingles[p[0]], shingles[p[1]]) >= 0.8 - 1e-12),
    )


def remove_repeated_windows(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            passage = " ".join(words[start : start + window_size])
            if passage in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(passage)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def lowercase_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def one_edit_apart(first: str, second: str) -> bool:
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second, strict=True)) == 1
    shorter, longer = sorted((first, second), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def spelling_groups(counts: dict[str, int]) -> list[dict]:
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    best_matches = {
        w: min(matches, key=lambda o: (-counts[o], o))
        for w, matches in neighbours.items()
        if matches
    }
    forms = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        {"word": word, "form": forms.get(word), "root": find_root(word), "n": n}
        | {"n_near": len(neighbours[word]), "form_n": counts.get(forms.get(word))}
        for word, n in counts.items()
    ]


def ngram_buckets(text: str | None, max_n: int, num_buckets: int) -> list[int]:
    words = lowercase_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + size]).encode()) % num_buckets
        for size in range(1, max_n + 1)
        for start in range(len(words) - size + 1)
    ]


def importance_sample(
    texts: dict[int, str | None],
    target_texts: list[str | None],
    max_n: int,
    num_buckets: int,
    seed: int,
) -> list[dict]:
    """Score all texts for importance resampling and rank the top 10% of those with 20+ words."""
    features = {
        doc_id: ngram_buckets(text, max_n, num_buckets)
        for doc_id, text in texts.items()
    }
    corpus_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(
        b for text in target_texts for b in ngram_buckets(text, max_n, num_buckets)
    )
    corpus_total = corpus_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log((target_counts[b] + 1) * corpus_total / ((n + 1) * target_total))
        )
        for b, n in corpus_counts.items()
    }
    rows = []
    for doc_id, buckets in features.items():
        draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(log_ratios[bucket] for bucket in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append(
            {
                "doc_id": doc_id,
                "n_features": len(buckets),
                "weight": weight,
                "score": score,
            }
        )
    eligible = [row for row in rows if len(lowercase_words(texts[row["doc_id"]])) >= 20]
    eligible.sort(key=lambda row: (-row["score"], row["doc_id"]))
    ranks = {
        row["doc_id"]: n for n, row in enumerate(eligible[: len(eligible) // 10], 1)
    }
    return [row | {"rank": ranks.get(row["doc_id"])} for row in rows]


def build_window_index(
    items: Iterable[tuple], window_size: int = 10, coverage: float = 1
) -> dict[tuple, set]:
    """Build an inverted index from each word window to the ids of the items containing it."""
    window_index = {}
    for item_id, text in items:
        words = lowercase_words(text)
        width = min(window_size, math.ceil(Fraction(str(coverage)) * len(words)))
        for start in range(len(words) - width + 1) if words else ():
            item_ids = window_index.setdefault(
                tuple(words[start : start + width]), set()
            )
            item_ids.add("" if item_id is None else str(item_id))
    return window_index


def find_leaks(
    text: str | None, window_index: dict[tuple, set]
) -> tuple[set[int], list[str]]:
    """Return the word positions covered by indexed windows, and the ids of the matching items."""
    words = lowercase_words(text)
    matched_positions = set()
    item_ids = set()
    for width in set(map(len, window_index)):
        for start in range(len(words) - width + 1):
            if matched_ids := window_index.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                item_ids |= matched_ids
    return matched_positions, sorted(item_ids)


def text_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    char_counts = Counter("".join(words))
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }

    def chars_in_category(*categories: str) -> set[str]:
        return {
            c for c in char_counts if unicodedata.category(c).startswith(categories)
        }

    def count_chars(chars: Iterable[str]) -> int:
        return sum(char_counts[c] for c in chars)

    letters = chars_in_category("L", "M")
    return {
        "n_words": len(words),
        "word_chars": char_counts.total(),
        "n_letters": count_chars(letters),
        "n_capitals": count_chars(chars_in_category("Lu")),
        "n_digits": count_chars(chars_in_category("Nd")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_sentence_ends": count_chars(".!?。！？।"),
        "n_broken_chars": count_chars(
            chars_in_category("Cc", "Co") | {"\N{REPLACEMENT CHARACTER}"}
        ),
        "n_letter_words": sum(not letters.isdisjoint(word) for word in words),
        "n_short_words": sum(len(word.encode()) <= 3 for word in words),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(split_words(line)[0][0] in "-*•‣◦▪–" for line in lines),
    }


def is_prose(counts: dict[str, int]) -> bool:
    def ratio(numerator: str, denominator: str) -> Fraction:
        return Fraction(counts[numerator], max(counts[denominator], 1))

    return (
        counts["n_words"] >= 50
        and ratio("n_repeat_words", "n_words") <= Fraction("0.5")
        and ratio("n_dup_lines", "n_lines") <= Fraction("0.5")
        and ratio("n_symbols", "n_words") <= Fraction("0.1")
        and 3 <= ratio("word_chars", "n_words") <= 12
        and ratio("n_letter_words", "n_words") >= Fraction("0.8")
        and ratio("n_capitals", "n_letters") <= Fraction("0.5")
        and ratio("n_digits", "word_chars") <= Fraction("0.25")
        and ratio("n_bullet_lines", "n_lines") <= Fraction("0.9")
        and ratio("n_broken_chars", "word_chars") <= Fraction("0.02")
    )


# The increment and mixing steps of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@cache
def _character_hash(character: str) -> int:
    state = ord(character) + _INCREMENT
    for shift, multiplier in _HASH_MIX_STEPS:
        state = (state ^ state >> shift) * multiplier % 2**64
    return state


def character_ngrams(text: str | None, lengths: Iterable[int]) -> set[int]:
    padded = " " + re.sub(r"[\x09-\x0D]", " ", text or "").lower() + " "
    hashes = set()
    for ngram in {
        padded[i : i + n] for n in lengths for i in range(len(padded) - n + 1)
    }:
        state = 0
        for character in ngram:
            state = (state * _INCREMENT + _character_hash(character)) % 2**64
        hashes.add(state - (state >> 63 << 64))
    return hashes


def allocate_source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of all words by repeating weights 3, 1, 2, capped at twice each source's size."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped, targets = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        uncapped, targets = {
            n: w for n, w in uncapped.items() if n not in capped
        }, targets | capped


def smoothed_positive_rate(labels: list[bool | None]) -> float:
    return (labels.count(True) + 0.8) / (len(labels) - labels.count(None) + 4)


def path_templates(
    pages: list[tuple[int, list[str], bool | None]], template=""
) -> dict[int, str]:
    """Build a host's path tree from (id, segments, label) tuples; return each page's template."""
    templates = {}
    branches = defaultdict(list)
    segments_by_band = defaultdict(list)
    for page_id, segments, label in pages:
        if segments:
            branches[segments[0]].append((page_id, segments[1:], label))
        else:
            templates[page_id] = template
    labels = {
        s: [page[2] for page in branch if page[2] is not None]
        for s, branch in branches.items()
    }
    for segment, branch_labels in labels.items():
        sibling_labels = [
            label for sibling in labels.keys() - {segment} for label in labels[sibling]
        ]
        band = None
        if branch_labels and len(branches[segment]) >= 5:
            pooled = smoothed_positive_rate(branch_labels + sibling_labels)
            std_error = math.sqrt(
                pooled
                * (1 - pooled)
                * (1 / len(branch_labels) + 1 / (len(sibling_labels) + 4))
            )
            if (
                abs(
                    sum(branch_labels) / len(branch_labels)
                    - smoothed_positive_rate(sibling_labels)
                )
                >= 3 * std_error
            ):
                band = math.floor(5 * smoothed_positive_rate(branch_labels))
        segments_by_band[band].append(segment)
    for band, segments in segments_by_band.items():
        name = "*" if band is None else min(segments) + "|…" * (len(segments) > 1)
        templates |= path_templates(
            [p for s in segments for p in branches[s]], f"{template}/{name}"
        )
    return templates
