"""Naive pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import struct
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable
from fractions import Fraction
from itertools import combinations

import xxhash

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo ze du pa ge"
) -> list[str]:
    """Generate random words of a synthetic language from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_measures(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def license_places(text: str | None) -> tuple:
    words = license_words(text)
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    tokenized = {label: phrase.split() for label, phrase in phrases.items()}
    matches = [
        (i, label)
        for label, phrase in tokenized.items()
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number: str) -> bool:
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(number))
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").translate(_ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def links(
    shingle_sets: dict[int, frozenset], threshold_percent: int = 80
) -> list[tuple[int, int, int, int]]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in candidate_pairs
    )
    overlaps = (
        (a, b, n_common, len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
        for a, b, n_common in overlaps
    )
    return [
        overlap
        for overlap in overlaps
        if 100 * overlap[2] >= threshold_percent * overlap[3]
    ]


def find_duplicate_groups(
    texts: dict[int, str | None], width: int = 5, threshold_percent: int = 80
) -> list[tuple[int, int, int]]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for a, b, *_ in links(shingle_sets, threshold_percent):
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [
        (doc_id, len(shingle_sets[doc_id]), find_root(doc_id))
        for doc_id in shingle_sets
    ]


def local_alignment_score(left: list, right: list) -> int:
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            scores[i][j] = max(
                0,
                scores[i - 1][j - 1] + (2 if a == b else -1),
                scores[i - 1][j] - 1,
                scores[i][j - 1] - 1,
            )
    return max(map(max, scores))


def leaf(values: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each input node's inclusion proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, 16) for position in positions), strict=True
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [sha256("".join(group)) for group in groups], [
            position // 16 for position in positions
        ]
    return nodes[0], proofs


def compute_audit(rows: list[tuple], tamper: Callable[[tuple], tuple]) -> list[tuple]:
    """Verify each row's Merkle proof after applying ``tamper``. Rows must start with a unique ID and a source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    rows_by_source = [
        sorted(row for row in rows if row[1] == source) for source in sources
    ]
    trees = [
        build_merkle_tree([leaf(row) for row in source_rows])
        for source_rows in rows_by_source
    ]
    root, source_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    result = []
    for source_rows, (subroot, row_proofs), source_proof in zip(
        rows_by_source, trees, source_proofs, strict=True
    ):
        for row, row_proof in zip(source_rows, row_proofs, strict=True):
            digest = leaf(tamper(row))
            for left, right in row_proof + source_proof:
                digest = sha256(left + digest + right)
            proof_digest = sha256(
                "".join(left + right for left, right in row_proof + source_proof)
            )
            result.append(
                (row[0], leaf(row), subroot, root, proof_digest, digest, digest == root)
            )
    return result


def compute_mix_targets(
    sizes: dict, weights: dict, budget_fraction: Fraction, max_epochs: Fraction
) -> dict:
    targets = {}
    budget = budget_fraction * sum(sizes.values())
    while remaining_weight := sum(
        weight for source, weight in weights.items() if source not in targets
    ):
        remaining_budget = budget - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / remaining_weight
            for source, weight in weights.items()
            if source not in targets
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        }
        targets.update(capped or allocations)
    return {source: float(targets.get(source, 0)) for source in sizes}


def _as_bytes(value: int | str | bytes) -> bytes:
    return (
        struct.pack("<i", value)
        if isinstance(value, int)
        else value.encode() if isinstance(value, str) else value
    )


def xxhash64(*values: int | str | bytes | None) -> int:
    """Compute Spark's ``xxhash64``, unsigned. Integers are hashed as INT; pass a BIGINT as its eight bytes."""
    state = 42
    for value in values:
        state = (
            state if value is None else xxhash.xxh64_intdigest(_as_bytes(value), state)
        )
    return state


def murmur3(*values: int | str | None) -> int:
    """Compute Spark's ``hash``, unsigned. Unlike standard MurmurHash3, it mixes each trailing byte as its own block."""

    def rotate_left(number: int, bits: int) -> int:
        return (number << bits | number % 2**32 >> 32 - bits) % 2**32

    state = 42
    for data in (_as_bytes(value) for value in values if value is not None):
        for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
            state = (
                rotate_left(
                    state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13
                )
                * 5
                + 0xE6546B64
            )
        state = state % 2**32 ^ len(data)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor % 2**32
    return state


def assign_shard_slots(
    sources: dict[int, str | None], n_shards: int, seed: int = 0
) -> list[tuple[int, int, int]]:
    def hash_to_uniform(*values: object) -> float:
        return (xxhash64(*values) >> 11) / 2**53

    fractional_ranks = {}
    for source in set(sources.values()):
        shuffled_ids = sorted(
            (i for i in sources if sources[i] == source),
            key=lambda i: hash_to_uniform(seed, struct.pack("<q", i)),
        )
        fractional_ranks.update(
            {
                doc_id: (rank + hash_to_uniform(seed + 1, source)) / len(shuffled_ids)
                for rank, doc_id in enumerate(shuffled_ids)
            }
        )
    shards = defaultdict(list)
    for rank, doc_id in enumerate(sorted(fractional_ranks, key=fractional_ranks.get)):
        shards[rank * n_shards // len(sources)].append(doc_id)
    return [
        (doc_id, shard, slot)
        for shard, ids in shards.items()
        for slot, doc_id in enumerate(ids)
    ]


def compute_quality_scores(
    texts: dict[int, str | None], trusted_ids: set[int], n_buckets: int = 1 << 14
) -> dict[int, float]:
    def hash_features(text: str | None) -> list[int]:
        words, hashes = split_words(text), []
        for prev_word, word in zip([None, *words], words, strict=False):
            non_letters = "".join(
                char for char in word if unicodedata.category(char)[0] not in "LM"
            )
            hashes += [
                murmur3(word),
                murmur3(1, prev_word, word),
                murmur3(2, non_letters),
            ]
        return [value % n_buckets for value in hashes]

    doc_buckets = {doc_id: hash_features(text) for doc_id, text in texts.items()}
    corpus_counts, trusted_counts = (
        Counter(bucket for doc_id in ids for bucket in doc_buckets[doc_id])
        for ids in (texts, trusted_ids)
    )
    scale = trusted_counts.total() / corpus_counts.total()
    log_ratios = {
        bucket: round(1000 * math.log((trusted_counts[bucket] + 5) / (scale * n + 5)))
        for bucket, n in corpus_counts.items()
    }
    return {
        doc_id: sum(map(log_ratios.get, buckets)) / (1000 * max(len(buckets), 1))
        for doc_id, buckets in doc_buckets.items()
    }


def license_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def compute_notice_scores(
    text: str | None, notice_text: str, key_phrase: str, verbatim: bool
) -> list[float]:
    """Score each span of the text that matches the license notice, using all-pairs trigram comparison."""
    doc_words, notice_words, key_words = map(
        license_words, (text, notice_text, key_phrase)
    )
    key_start = next(
        q
        for q in range(len(notice_words))
        if notice_words[q : q + len(key_words)] == key_words
    )
    votes, bands, scores = defaultdict(list), [], []
    for p in range(len(doc_words) - 2):
        for q in range(len(notice_words) - 2):
            if doc_words[p : p + 3] == notice_words[q : q + 3]:
                votes[p - q].append(q)
    for diagonal in sorted(votes):
        if verbatim or not bands or diagonal - bands[-1][-1] > 4:
            bands.append([])
        bands[-1].append(diagonal)
    for band in bands:
        matched_positions = [
            {q + i for q in votes[diagonal] for i in range(3)} for diagonal in band
        ]
        starts = [diagonal + q for diagonal in band for q in votes[diagonal]]
        score = len(set().union(*matched_positions)) / max(
            len(notice_words), max(starts) + 3 - min(starts)
        )
        has_key_phrase = any(
            positions.issuperset(range(key_start, key_start + len(key_words)))
            for positions in matched_positions
        )
        if (
            len(starts) == len(notice_words) - 2
            if verbatim
            else has_key_phrase and score >= 0.7
        ):
            scores.append(score)
    return scores
