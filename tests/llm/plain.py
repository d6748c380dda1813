"""Naive pure-Python reference implementations for verifying the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import chain, combinations

NON_WHITESPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def get_shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(get_ngrams(words, min(size, len(words)))) if words else set()


def quality_counts(text: str | None) -> dict:
    text = text or ""
    words = NON_WHITESPACE.findall(text)
    lines = [line for line in text.split("\n") if NON_WHITESPACE.search(line)]
    ngram_counts = Counter(get_ngrams(words, 5))
    starts = [
        i for i, ngram in enumerate(get_ngrams(words, 5)) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {start + k for start in starts for k in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def find_connected_components(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle count and its component's minimum ID, comparing all pairs."""
    shingles = {
        doc_id: get_shingles(NON_WHITESPACE.findall(lowercase_ascii(text)), 5)
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 4 * min_size >= 3 * max_size
            and components[a] is not components[b]
        ):
            if 7 * len(shingles[a] & shingles[b]) >= 3 * (min_size + max_size):
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }


def build_item_ngram_index(items: list[tuple]) -> dict[tuple[str, ...], set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in get_shingles(ALPHANUMERIC.findall(lowercase_ascii(text)), 10):
            ngram_index[ngram].add(item_id)
    return ngram_index


def contamination(
    text: str | None, ngram_index: dict
) -> tuple[int, set[int], list[str]]:
    """Return the word count, the matched word positions and the sorted matching item IDs."""
    words = ALPHANUMERIC.findall(lowercase_ascii(text))
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start, ngram in enumerate(get_ngrams(words, size)):
            if ngram in ngram_index:
                hit_positions.update(range(start, start + size))
                item_ids.update(ngram_index[ngram])
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=capacity
        )
        if best_fit < capacity:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - length)
    return len(free_capacities)


def find_template_lines(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return ``(doc_id, line_number)`` for lines to drop, counting field support over all lines."""
    lines = {}
    for doc_id, text in texts.items():
        for line_number, tokens in enumerate(
            map(NON_WHITESPACE.findall, text.split("\n"))
        ):
            masked = [
                "<*>" if re.search("[0-9@/]", token) else token for token in tokens
            ]
            tokens = masked if set(masked) & set(tokens) else tokens
            if tokens:
                leaf_key = len(tokens), *tokens[:2]
                lines[doc_id, line_number] = tuple(
                    (leaf_key, *field) for field in enumerate(tokens)
                )
    distinct_lines = {(doc_id, fields) for (doc_id, _), fields in lines.items()}
    support = Counter(field for _, line in distinct_lines for field in line)
    template_locations = defaultdict(set)
    for location, fields in lines.items():
        min_constants = min(math.ceil(len(fields) * 0.7), max(len(fields) - 1, 2))
        reference_support = sorted(map(support.get, fields), reverse=True)[
            min_constants - 1
        ]
        for constants in (
            fields,
            tuple(field for field in fields if 2 * support[field] > reference_support),
        ):
            template_locations[len(fields), constants].add(location)
    dropped = set()
    for (n_tokens, constants), locations in template_locations.items():
        doc_ids = {doc_id for doc_id, _ in locations}
        if len(doc_ids) >= (20 if len(constants) < 3 else 2 if n_tokens > 50 else 5):
            dropped |= {
                loc for loc in locations if len(doc_ids) >= 5 or loc[0] != min(doc_ids)
            }
    return dropped


def rankings(docs: list[tuple], items: list[tuple], top_k: int = 20) -> list[tuple]:
    """Return the ``top_k`` documents per item by computing the BM25 score of every pair."""
    term_freqs = [
        (doc_id, Counter(ALPHANUMERIC.findall(lowercase_ascii(text))))
        for doc_id, text in docs
    ]
    term_freqs = [(doc_id, tf) for doc_id, tf in term_freqs if tf]
    n_docs = len(term_freqs)
    n_tokens = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    ranked = []

    def score_term(term: str, tf: Counter) -> int:
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 75 + 25 * tf.total() * n_docs // n_tokens
        return idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))

    for item_id, text in set(items):
        query_terms = ALPHANUMERIC.findall(lowercase_ascii(text))
        scores = [
            (doc_id, sum(score_term(term, tf) for term in query_terms))
            for doc_id, tf in term_freqs
        ]
        scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        ranked += [
            (item_id, rank, *pair)
            for rank, pair in enumerate(scores[:top_k], 1)
            if pair[1]
        ]
    return ranked


def find_collocations(
    docs: list[tuple], min_count: int, absorbed_percent: int = 100
) -> list[tuple]:
    """Find frequent phrases in ``(text, lang)`` rows by counting all n-grams up to five words."""
    counts, collocations = defaultdict(Counter), []
    for text, lang in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercase_ascii(text)):
            for size in range(1, 6):
                ngrams = get_ngrams(re.findall(r"[^\x20\x09]+", segment), size)
                counts["und" if lang is None else lang].update(ngrams)
    for lang, freqs in counts.items():
        n_tokens = sum(count for ngram, count in freqs.items() if len(ngram) == 1)
        frequent = {
            ngram: freq
            for ngram, freq in freqs.items()
            if len(ngram) > 1 and freq >= min_count
        }
        for ngram, freq in frequent.items():
            containing_freqs = [
                freqs[other]
                for other in frequent
                if other != ngram and ngram in get_ngrams(other, len(ngram))
            ]
            split_scores = [
                (1000 * freq * n_tokens // (freqs[ngram[:k]] * freqs[ngram[k:]]), k)
                for k in range(1, len(ngram))
            ]
            score, k = min(split_scores)
            if all(
                100 * other_freq < absorbed_percent * freq
                for other_freq in containing_freqs
            ):
                collocations.append(
                    (
                        lang,
                        " ".join(ngram),
                        freq,
                        freqs[ngram[:k]],
                        freqs[ngram[k:]],
                        n_tokens,
                        score,
                    )
                )
    return collocations


def find_base_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value: str) -> int:
        products = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(sum(divmod(product, 10)) for product in products) % 10

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and not luhn_checksum(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def toxicity(text: str, model) -> float:
    """Return the maximum toxicity score over the full text and its sliding windows."""
    weights = dict(zip(model.terms, model.weights))

    def compute_margin(words: set[str]) -> float:
        prefixes = [
            f"{word[:n]}*" for word in words for n in range(3, 9) if len(word) >= n
        ]
        return (
            sum(weights.get(term, 0) for term in [*words, *prefixes])
            * (200 / (20 + len(words))) ** 0.5
        )

    words = ALPHANUMERIC.findall(lowercase_ascii(text))
    windows = [words, words[-200:], *get_ngrams(words, 200)[::100]]
    return 1 / (
        1
        + math.exp(-model.bias - max(compute_margin(set(window)) for window in windows))
    )


def predict_language(
    text: str, training_data: list[tuple[str, str]]
) -> tuple[str, float]:
    """Return the most likely language and its posterior probability.

    Uses character n-gram naive Bayes trained on ``(text, lang)`` examples.
    """

    def hash_ngrams(text: str) -> list[int]:
        buckets = []
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            ngrams = (get_ngrams(f"\0{word}\0", size) for size in (2, 3, 4))
            for ngram in chain(word, *ngrams):
                hash_value = 0x10FFFF
                for character in ngram:
                    hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
                    hash_value ^= hash_value >> 15
                buckets.append(hash_value >> 16)
        return buckets

    log_joint = {}
    for lang in sorted({lang for _, lang in training_data}):
        lang_examples = [example for example, label in training_data if label == lang]
        counts = Counter(hash_ngrams(" ".join(lang_examples)))
        likelihoods = (
            (counts[bucket] + 0.1) / (counts.total() + 0.1 * 2**16)
            for bucket in hash_ngrams(text)
        )
        log_joint[lang] = math.log(len(lang_examples)) + sum(map(math.log, likelihoods))
    best_lang = max(log_joint, key=log_joint.get)
    return best_lang, 1 / sum(
        math.exp(score - log_joint[best_lang]) for score in log_joint.values()
    )


def passes_quality_rules(text: str | None, stop_words: list[str]) -> bool:
    """Return whether the text meets the default thresholds, checking each rule explicitly."""
    counts = quality_counts(text)
    words = NON_WHITESPACE.findall(text or "")
    if counts["base_failed"]:
        return False
    lines = [
        line.strip(" \t\r\x0b\x0c")
        for line in text.split("\n")
        if NON_WHITESPACE.search(line)
    ]
    n_stop_words = sum(word[0].lower() + word[1:] in stop_words for word in words)
    is_prose = (
        n_stop_words / len(words) >= 0.03
        and sum(bool(re.match(r"[-*•]\s", line)) for line in lines) / len(lines) <= 0.9
        and sum(line.endswith(("...", "…")) for line in lines) / len(lines) <= 0.3
    )
    return (
        len(words) <= 100_000
        and 2.5 <= counts["word_chars"] / len(words) <= 12
        and counts["n_symbols"] / len(words) <= 0.1
        and counts["n_dup_lines"] / len(lines) <= 0.5
        and (is_prose or len(words) < 50)
    )


def quality_score(text: str | None, forest, stop_words: list[str]) -> float:
    """Extract the text's features and score them by traversing each tree in the forest."""
    text = text or ""
    words = NON_WHITESPACE.findall(lowercase_ascii(text))
    lines = re.findall("[^\n]+", lowercase_ascii(text))
    bigrams = list(zip(words, [*words[1:], None]))
    word_stats = [
        sum(map(len, words)),
        sum(word in stop_words for word in words),
        len(set(words)),
        max(Counter(words).values(), default=0),
        len(set(bigrams)),
        sum(word == next_word for word, next_word in bigrams),
    ]
    char_classes = ["[A-Z]", "[0-9]", "[#*$%&|<>]", "[.]", "[,;:]", "[!?]"]
    feature_vector = [
        len(words),
        *(count / max(len(words), 1) for count in word_stats),
        *(count / max(len(lines), 1) for count in (len(words), len(set(lines)))),
        *(
            len(re.findall(pattern, text)) / max(len(text.encode()), 1)
            for pattern in char_classes
        ),
    ]
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + 1 + (feature_vector[features[node]] > thresholds[node])
        margin += leaves[node - len(features)]
    return 1 / (1 + math.exp(-margin))
