"""Brute-force Python reference implementation of template matching. Requires items of at least four words."""

import re
from itertools import product

from studyfacts.llm.decontamination import (
    NUMBER_WORDS,
    SENTENCE_OPENERS,
    UNITS,
    MatchRules,
)

RULES = MatchRules()


def tokenize(text):
    """Yield each lowercased token with its normalized form: its slot type if it has one, otherwise the word itself."""
    for token in re.findall(r"[^\W\d_]+|[0-9](?:[0-9.,]*[0-9])?", text):
        word = token.lower()
        if word[0].isdigit() or word in NUMBER_WORDS.split():
            yield word, "<number>"
        elif word in UNITS.split():
            yield word, "<unit>"
        else:
            is_name = (
                token not in (word, token.upper())
                and word not in SENTENCE_OPENERS.split()
            )
            yield word, "<name>" if is_name else word


def get_window_signatures(window):
    return {
        tuple(normalized for _, normalized in window),
        tuple(
            word if normalized == "<name>" else normalized
            for word, normalized in window
        ),
    }


def measure_leak(text, item):
    window_size = min(len(item), RULES.window)
    seen_signatures = set()
    anchors = {}
    offsets = range(len(item) - window_size + 1)
    is_slot = [normalized.startswith("<") for _, normalized in item]
    for offset in offsets:
        item_signatures = {
            signature
            for signature in get_window_signatures(item[offset : offset + window_size])
            if any(token[0] != "<" for token in signature)
        }
        if item_signatures - seen_signatures:
            anchors[offset] = item_signatures - seen_signatures
        seen_signatures |= item_signatures

    pairs_by_shift, verbatim_positions = {}, set()
    for start in range(len(text) - window_size + 1):
        text_signatures = get_window_signatures(text[start : start + window_size])
        for offset in offsets:
            is_exact_match = all(
                item[offset + pos][0] == text[start + pos][0]
                for pos in range(window_size)
            )
            if text_signatures & anchors.get(offset, set()):
                end = (
                    min(
                        (anchor for anchor in anchors if anchor > offset),
                        default=len(offsets),
                    )
                    - 1
                    + window_size
                )
                for pos, (word, normalized) in zip(range(offset, end), text[start:]):
                    if word != item[pos][0] and normalized != item[pos][1]:
                        break
                    pairs_by_shift.setdefault(start - offset, set()).add((pos, word))
            elif offset in anchors:
                continue
            if is_exact_match:
                verbatim_positions.update(range(offset, offset + window_size))

    matched_pairs = {(pos, item[pos][0]) for pos in verbatim_positions}
    for pairs in pairs_by_shift.values():
        substitutions = {(item[pos][0], word) for pos, word in pairs if is_slot[pos]}
        num_distinct = min(
            len({original for original, _ in substitutions}),
            len({replacement for _, replacement in substitutions}),
        )
        if not all(
            is_slot[pos] for pos, _ in pairs
        ) and num_distinct >= RULES.min_consistency * len(substitutions):
            matched_pairs |= pairs
    covered, changed = {pos for pos, _ in matched_pairs}, {
        pos for pos, word in matched_pairs if word != item[pos][0]
    }
    required_tokens = len(item) - min(anchors, default=0)
    if sum(not is_slot[pos] for pos in covered) < RULES.min_words:
        covered, changed, required_tokens = verbatim_positions, (), len(item)
    return (
        (len(covered), len(changed))
        if len(covered) >= min(required_tokens, RULES.min_tokens)
        else None
    )


def find_reference_leaks(texts, items):
    texts, items = (
        [list(tokenize(text)) for text in collection] for collection in (texts, items)
    )
    pairs = product(enumerate(texts), enumerate(items))
    return [
        (doc_id, item_id, *leak)
        for (doc_id, text), (item_id, item) in pairs
        if (leak := measure_leak(text, item))
    ]
