"""Brute-force reference implementations used to verify the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_text_statistics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def pattern_findings(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": (
            m
            for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 6
        ),
        "access": (
            m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20
        ),
        "hex": (m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24),
    }
    findings = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(findings, key=lambda finding: finding[1])


def jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def shingles(text: str | None) -> frozenset:
    words = WORD_PATTERN.findall((text or "").translate(_LOWER))
    starts = range(max(len(words) - 4, 1)) if words else ()
    return frozenset(" ".join(words[start : start + 5]) for start in starts)


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in components(shingle_sets, edges).items()
    }


def deduplicate_lines(texts: dict[int, str]) -> dict[int, str]:
    seen, deduplicated = set(), defaultdict(str)
    for doc_id, text in sorted(texts.items()):
        for line in re.findall(r"[^\n]*\n*", text):
            words = tuple(re.findall(r"[^\W_]+", line.lower()))
            deduplicated[doc_id] += "" if words and words in seen else line
            seen.add(words)
    return deduplicated


def local_alignment_score(item: list, passage: list) -> int:
    scores = defaultdict(int)
    for i, left in enumerate(item):
        for j, right in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (2 if left == right else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values(), default=0)


def apply_bpe_merges(word: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    """Repeatedly merge the leftmost lowest-ranked pair until no merge applies."""
    ranks, word = {merge[:2]: rank for rank, merge in enumerate(merges)}, list(word)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(zip(word, word[1:])) if pair in ranks
    ]:
        rank, i = min(candidates)
        word[i : i + 2] = [merges[rank][2]]
    return word
