"""Suffix-tree scores match a dict-based reference implementation, and context improves scores on unseen text."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words
from tidymart.llm.suffix_tree import (
    SuffixTreeConfig,
    _find_batch_candidates,
    fit_suffix_tree,
    score_documents,
)
from tidymart.llm.words import extend

SETTINGS = SuffixTreeConfig(
    max_depth=3, min_share=0.001, strength=5.0, bucket_bytes=10_000, fan_in=3
)
PHRASES = [
    "red apple pie",
    "green apple tree",
    "the old red door",
    "a new red apple car",
]


def places(text):
    """Yield each token with its contexts, shortest first. ``None`` marks both the start and the end of the text."""
    tokens = [None, *(text or "").encode().lower().split(), None]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - depth : pos])
            for depth in range(min(pos, SETTINGS.max_depth) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for token, contexts in (
            occurrence for text in texts for occurrence in places(text)
        ):
            for context in contexts:
                self.counts[context][token] += 1
        self.totals = defaultdict(
            int, {context: counts.total() for context, counts in self.counts.items()}
        )
        candidates = [
            context
            for context, total in self.totals.items()
            if context and total >= SETTINGS.min_count
        ]
        informative = [
            context
            for context in candidates
            if self.divergence(context) >= SETTINGS.min_divergence
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in informative
                for start in range(len(context))
            ),
        }

    def probability(self, token, context, n_held_out=0):
        count = self.counts[context][token] - n_held_out
        total = self.totals[context] - n_held_out
        n_distinct = len(self.counts[context])
        if not context:
            return (count + 0.5) / (total + 0.5 * (n_distinct + 1))
        backoff_mass = SETTINGS.strength + SETTINGS.discount * (
            n_distinct - (n_held_out and not count)
        )
        backoff_prob = self.probability(token, context[1:], n_held_out)
        return (max(count - SETTINGS.discount, 0) + backoff_mass * backoff_prob) / (
            total + SETTINGS.strength
        )

    def divergence(self, context):
        def log_ratio(token):
            return math.log(
                self.probability(token, context, 1)
                / self.probability(token, context[1:], 1)
            )

        return (
            sum(
                count * log_ratio(token)
                for token, count in self.counts[context].items()
            )
            / self.totals[context]
        )

    def score(self, *texts):
        states = [
            (t, max(self.retained.intersection(c), key=len))
            for text in texts
            for t, c in places(text)
        ]
        return (
            len(states),
            sum(token in self.counts[()] for token, _ in states),
            self.totals[()],
            sum(math.log10(self.probability(token, ())) for token, _ in states),
            sum(math.log10(self.probability(token, state)) for token, state in states),
        )


def random_phrase_text(rng, n_phrases):
    return " ".join(
        f"{rng.choice(PHRASES)} {word}" for word in random_words(rng, n_phrases)
    )


def test_scores_match_reference_tree(spark_at_scale):
    rng = random.Random(0)
    training = [
        *EDGE_CASE_TEXTS,
        *[random_phrase_text(rng, rng.randint(1, 25)) for _ in range(300)],
        *["Red APPLE pie"] * 150,
    ]
    reference = ReferenceSuffixTree(training)
    assert {(b"red", b"apple"), (b"new", b"red", b"apple")} <= reference.retained
    assert (b"apple", b"tree") not in reference.retained
    for state in reference.retained:
        assert math.isclose(
            sum(
                reference.probability(token, state)
                for token in [*reference.counts[()], b"unknown"]
            ),
            1,
        )

    tree = fit_suffix_tree(
        documents(spark_at_scale, [(None, text) for text in training]), SETTINGS
    )
    assert tree.n_retained == len(reference.retained)
    long_text = random_phrase_text(rng, 8000)
    texts = [
        long_text,
        " ".join(rng.sample(long_text.split(), len(long_text.split()))),
        "never seen words",
        *training[:40],
    ]
    docs = documents(
        spark_at_scale, [*enumerate(texts), (None, "no id"), (-1, "red"), (-1, "red")]
    )
    expected = [
        (-1, *reference.score("red", "red")),
        *[(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)],
    ]
    assert_same_rows(score_documents(docs, tree, tile_tokens=2000), expected)
    (*_, unigram_score, ordered_score), (*_, shuffled_score) = expected[1:3]
    assert shuffled_score < unigram_score < ordered_score


def test_contexts_below_min_share_are_still_evaluated(spark):
    rng = random.Random(1)
    rare = "quince jam jar"
    too_rare = "medlar jelly pot"
    training = [random_phrase_text(rng, 20) for _ in range(100)]
    training += [rare] * SETTINGS.min_count + [too_rare] * (SETTINGS.min_count - 1)
    reference = ReferenceSuffixTree(training)
    assert (b"quince",) in reference.retained and (b"medlar",) not in reference.retained

    tree = fit_suffix_tree(
        documents(spark, list(enumerate(training))), replace(SETTINGS, min_share=0.1)
    )
    rows = list(enumerate([rare, too_rare, *training[:5]]))
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert_same_rows(score_documents(documents(spark, rows), tree), expected)
    assert len(tree.trunk.contexts) < 30 < tree.n_retained == len(reference.retained)


def test_trunk_candidate_search_extends_only_frequent_contexts(monkeypatch):
    extend_sizes = []

    def counting_extend(sequences, preceding):
        extend_sizes.append(len(sequences))
        return extend(sequences, preceding)

    monkeypatch.setattr("tidymart.llm.contexts.extend", counting_extend)
    texts = [
        "red apple pie " + " ".join(f"w{row}x{pos}" for pos in range(20))
        for row in range(100)
    ]
    candidate_tables = _find_batch_candidates(pa.array(texts), SETTINGS, n_shards=10)
    candidates = [
        (row["depth"], row["count"])
        for table in candidate_tables
        for row in table.to_pylist()
    ]
    totals = ReferenceSuffixTree(texts).totals
    expected = [
        (len(context), total)
        for context, total in totals.items()
        if len(context) == 1 or total > 1
    ]
    assert sorted(candidates) == sorted(expected)
    assert sum(extend_sizes) < totals[()] / 4


def test_scores_are_independent_of_batch_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, random_phrase_text(rng, 10) + " " * 100_000) for doc_id in range(20)
    ]
    reference = ReferenceSuffixTree([text for _, text in rows])
    docs = documents(spark, rows).coalesce(1)
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert_same_rows(
        score_documents(
            docs, fit_suffix_tree(docs, replace(SETTINGS, bucket_bytes=1 << 20))
        ),
        expected,
    )


def test_tree_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scores = score_documents(
        documents(spark, [(1, "two words")]), fit_suffix_tree(documents(spark, []))
    )
    assert_same_rows(scores, [(1, 3, 0, 0, 0.0, 0.0)])
