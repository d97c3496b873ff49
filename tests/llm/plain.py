"""Naive reference implementations of the operators, processing one document or pair at a time."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from pathlib import Path

import xxhash
from tokenizers import Tokenizer


@cache
def library_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def reference_token_ids(file: str, text: str | None) -> list[int]:
    return library_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(text)
    shingles = [
        tokens[n : n + shingle_size] for n in range(len(tokens) - shingle_size + 1)
    ] or [tokens] * bool(tokens)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    component_ids = [-1] * num_nodes
    for start in range(num_nodes):
        queue = [start] if component_ids[start] < 0 else []
        for node in queue:
            component_ids[node] = start
            neighbors = [
                n
                for n in range(num_nodes)
                if component_ids[n] < 0 and has_edge(node, n)
            ]
            for neighbor in neighbors:
                component_ids[neighbor] = start
            queue += neighbors
    return component_ids


def reference_bin_loads(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted bin loads of best-fit decreasing, scanning all bins for every item."""
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_fit_load)] += length
    return sorted(loads)


def reference_unigram_scores(
    training_texts: Iterable[str | None], texts: Sequence[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary token count and add-one smoothed log10 probability."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    denominator = counts.total() + len(counts) + 1
    freqs_per_text = (
        [counts[token] for token in [*words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((c + 1) / denominator) for c in freqs),
        )
        for freqs in freqs_per_text
    ]
