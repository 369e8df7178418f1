"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Return the rule-based PII matches as (kind, start, end), in rule order and then by start offset."""

    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return the rule-based secret matches as (kind, start, end), by start offset and then in rule order."""
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def measure_contamination(
    texts: list, items: list[tuple], window_words: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, number of words covered by benchmark n-grams, and matching item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
            ngram_index[words[start : start + window_words]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(str(item_id) for item_id in matched_ids if item_id is not None),
            )
        )
    return results


def remove_repeated_spans(
    texts: list, min_length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Deduplicate substrings in corpus order and return each text's remaining bytes and removed spans."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (deduplicated, [match.span() for match in re.finditer(b"x+", removal_mask)])
        )
    return results


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)))
    return frozenset(
        words[start : start + size]
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def links(
    sets: dict[int, frozenset], threshold_percent: int
) -> dict[tuple[int, int], float]:
    return {
        (left, right): overlap / (len(sets[left]) + len(sets[right]) - overlap)
        for left, right in combinations(sorted(sets), 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap
        >= threshold_percent * (len(sets[left]) + len(sets[right]) - overlap)
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def remove_boilerplate(
    pages: list[tuple], ratio: float, min_pages: int
) -> list[str | None]:
    """Return the text of each (site, text) page with its boilerplate lines removed."""
    page_counts = Counter(site for site, _ in pages)
    doc_frequencies = Counter(
        (site, line)
        for site, text in pages
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")}
        if line
    )

    def should_keep(site: str | None, line: str) -> bool:
        count = doc_frequencies[site, line.strip(" \t\r")]
        return count < min_pages or count / page_counts[site] <= ratio

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(site, line))
        for site, text in pages
    ]
