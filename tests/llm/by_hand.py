"""Reference implementations of the corpus operators, written for clarity rather than speed."""

import re
from collections import Counter

import xxhash

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text):
    return _WORD.findall(text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def remove_repeated_spans(texts, width):
    """Return (removed spans, remaining bytes) for each text, processing the texts in order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_components(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels, changed = list(range(num_nodes)), True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def split_into_chunks(ids, chunk_size):
    """Split ``ids`` into (start offset, chunk) pairs, with any partial chunk first."""
    ends = range(len(ids), 0, -chunk_size)
    return [
        (max(0, end - chunk_size), ids[max(0, end - chunk_size) : end])
        for end in reversed(ends)
    ]
