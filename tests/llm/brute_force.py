"""Brute-force reference implementations of the exact operators in plain Python."""

import re
from collections import Counter
from itertools import combinations

import xxhash

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_rule_counts(text):
    words = _WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(_WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def apart(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = _WORD_PATTERN.findall(lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def find_connected_components(fingerprints):
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if apart(left, right) <= 3:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def _tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def contamination(text, items):
    tokens = _tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, _tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(13, len(item_tokens))
        ngrams = {
            item_tokens[i : i + ngram_size]
            for i in range(len(item_tokens) - ngram_size + 1)
        } - {()}
        for i in range(len(tokens)):
            if tokens[i : i + ngram_size] in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(tokens),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def compute_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        shares = {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }
