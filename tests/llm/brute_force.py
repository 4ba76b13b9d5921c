"""Brute-force reference implementations for verifying the operators."""

import re
import string
from collections import Counter, defaultdict

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_connected_components(keys, adjacency: np.ndarray) -> list:
    """Return the minimum key in each row's connected component, given an adjacency matrix."""
    labels = np.array(keys)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels >= labels).all():
            return labels.tolist()
        labels = np.minimum(labels, new_labels)


def remove_recurring_lines(texts, min_documents, keep_first) -> list[str]:
    """Return the texts in their original order with recurring lines removed."""
    doc_lines = [(text or "").split("\n") for text in texts]
    keys = [
        [line.strip(" \t\n\v\f\r").translate(_ASCII_LOWERCASE_TABLE) for line in lines]
        for lines in doc_lines
    ]
    doc_freq = Counter(key for doc_keys in keys for key in set(doc_keys))
    seen = set()
    results = []
    for lines, doc_keys in zip(doc_lines, keys):
        retained_lines = []
        for line, key in zip(lines, doc_keys):
            if (
                not key
                or doc_freq[key] < min_documents
                or keep_first
                and key not in seen
            ):
                retained_lines.append(line)
            seen.add(key)
        results.append("\n".join(retained_lines))
    return results


def group_spelling_variants(words, min_length=5, min_count=3) -> list[tuple]:
    """Group spelling variants by enumerating every single-character edit.

    Returns (word, preferred form, root, count, neighbour count, preferred form count) tuples.
    """
    counts = Counter(word for word in words if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    alphabet = ["", *set("".join(counts))]
    neighbours = {}
    forms = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        candidates = {
            prefix + letter + suffix for prefix, suffix in splits for letter in alphabet
        }
        neighbours[word] = [
            other for other in candidates if other in counts and other != word
        ]
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (w, f, find_root(w), counts[w], len(neighbours[w]), counts.get(f))
        for w, f in forms.items()
    ]


def source_divergence(rows, min_documents, top_terms=10) -> list[tuple]:
    """Compute the divergence audit of (text, lang, source) rows using full term distributions."""
    docs_by_lang, results = defaultdict(list), []
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )
        docs_by_lang[lang or ""].append((source or "", terms))
    for lang, docs in docs_by_lang.items():
        doc_freq = Counter(term for _, terms in docs for term in set(terms))
        vocab = [term for term, n in doc_freq.items() if n >= min_documents]
        counts = {source: Counter() for source, _ in docs}
        for source, terms in docs:
            counts[source].update(terms)
        probs = {
            source: _compute_smoothed_ppb(term_counts, vocab)
            for source, term_counts in counts.items()
        }
        lang_probs = _compute_smoothed_ppb(sum(counts.values(), Counter()), vocab)
        for source, p in probs.items():
            pair_scores = {
                other: sum(_gaps(p, q).values())
                for other, q in probs.items()
                if other != source
            }
            term_scores = _gaps(p, lang_probs)
            overrepresented = {
                t: term_scores[t]
                for t in vocab
                if counts[source][t] and p[t] > lang_probs[t]
            }
            for section, scores, limit in (
                ("pair", pair_scores, None),
                ("term", overrepresented, top_terms),
            ):
                ranking = sorted(
                    scores.items(), key=lambda kv: (-kv[1], kv[0].encode())
                )[:limit]
                results += [
                    (lang, source, section, *kv, i + 1) for i, kv in enumerate(ranking)
                ]
    return results


def _compute_smoothed_ppb(counts, terms) -> dict:
    total = sum(counts[term] + 2 for term in terms)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in terms}


def _gaps(p, q) -> dict:
    return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}
