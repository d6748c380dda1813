import math
import random

import numpy as np
import pytest
import xxhash

from stopwise.llm.pseudo_likelihood import (
    MaskedModel,
    TrainingConfig,
    fit_masked_model,
    score_own_corpus,
    score_pseudo_likelihood,
)
from stopwise.llm.queries import read_table
from stopwise.llm.window_network import WindowNetwork
from tests.llm import plain
from tests.llm.made_up import collect_by_doc_id, documents, generate_words, read_texts


def compute_reference_score(
    text: str | None, model: MaskedModel, rank_by_hash: dict[int, int]
) -> float:
    """Mask each word in turn and sum the hierarchical softmax log-probabilities."""
    network = model.network
    log_likelihood = 0.0
    ranks = []
    layers = network.layers(model.parameters.astype(float))
    for word in plain.NON_WHITESPACE.findall(plain.lowercase_ascii(text)):
        word_hash = int.from_bytes(xxhash.xxh3_64_digest(word.encode()), signed=True)
        ranks.append(
            rank_by_hash.get(
                word_hash, len(rank_by_hash) + word_hash % max(len(rank_by_hash), 1024)
            )
        )
    inputs = [-1, -1, *map(network.row_of, ranks), -1, -1]
    for index, rank in enumerate(ranks):
        context = layers.embeddings[
            inputs[index : index + 2] + inputs[index + 3 : index + 5]
        ].ravel()
        hidden = np.append(1, np.tanh(context @ layers.mixing)[1:])
        exp_logits = np.exp(layers.classes @ hidden)
        class_index = sum(network.starts <= rank) - 1
        log_likelihood += math.log(exp_logits[class_index] / exp_logits.sum())
        start, end = map(int, network.starts[class_index : class_index + 2])
        while end - start > 1:
            split = start + 2 ** ((end - start - 1).bit_length() - 1)
            right_weight = (end - split) * math.exp(
                layers.branches[network.row_of(split)] @ hidden
            )
            log_likelihood += math.log(
                (right_weight if rank >= split else split - start)
                / (split - start + right_weight)
            )
            start, end = (split, end) if rank >= split else (start, split)
    return log_likelihood


def test_network_uses_bidirectional_context_and_probabilities_sum_to_one():
    # Each text's middle word is one of 16 in a class of 21, determined by its two neighbours.
    network = WindowNetwork(np.array([0, 1, 4, 25]), own_rows=25, hidden=16)
    left, right = np.random.default_rng(0).integers(0, 4, (2, 100_000))
    ranks = np.column_stack([left, 4 + 4 * left + right, right]).ravel()
    offsets = np.arange(0, len(ranks) + 1, 3)
    parameters = network.initial(np.full(3, 1 / 3))
    squared_gradients = np.ones(len(parameters), np.float32)
    for _ in range(3):
        network.train(parameters, squared_gradients, ranks, offsets, 0.2)
    assert network.log_probabilities(parameters, ranks, offsets)[
        1::3
    ].mean() > math.log(0.9)
    candidate_ranks = np.array([(1, word, 2) for word in range(25)]).ravel()
    log_probs = network.log_probabilities(parameters, candidate_ranks, offsets[:26])[
        1::3
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_natural_word_order_scores_best_and_every_token_is_scored(spark):
    rng = random.Random(0)
    phrases = [
        phrase.split()
        for phrase in ("the bus is late", "a tram was full", "we go home")
    ]

    def sample_phrases(count: int) -> list[str]:
        return [word for _ in range(count) for word in rng.choice(phrases)]

    model = fit_masked_model(
        documents(spark, [sample_phrases(500) for _ in range(120)])
    )
    text = sample_phrases(20_000)
    texts = [text, rng.sample(text, len(text)), [*text[:-1], "unheard"], None]
    ordered, shuffled, corrupted, empty = (
        score_pseudo_likelihood(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered["n_tokens"] == len(text)
    assert ordered["pseudo_perplexity"] < 1.5 and shuffled["pseudo_perplexity"] > 11
    assert corrupted["log_likelihood"] < ordered["log_likelihood"] - 5
    assert (empty["n_tokens"], empty["log_likelihood"], empty["pseudo_perplexity"]) == (
        0,
        0,
        None,
    )


def test_trained_model_beats_unigram_baseline_on_held_out_documents(
    spark, larger_sample_dir
):
    docs = read_table(spark, larger_sample_dir)
    train_docs = docs.where("doc_id % 5 != 0")
    held_out_docs = docs.where("doc_id % 5 = 0")
    untrained, trained = (
        fit_masked_model(train_docs, TrainingConfig(epochs=epochs)) for epochs in (0, 1)
    )
    before, after = (
        collect_by_doc_id(score_pseudo_likelihood(held_out_docs, model))
        for model in (untrained, trained)
    )
    improved = [
        after[doc_id]["log_likelihood"] > before[doc_id]["log_likelihood"]
        for doc_id in after
    ]
    assert sum(improved) > 0.8 * len(improved)
    for doc_id, row in collect_by_doc_id(
        score_pseudo_likelihood(held_out_docs.repartition(7), trained)
    ).items():
        assert row["log_likelihood"] == pytest.approx(
            after[doc_id]["log_likelihood"], rel=1e-5
        )


def test_rare_word_in_large_vocabulary_is_scored_by_its_frequency(spark):
    common_words = [f"w{index}" for index in range(100_001)]
    docs = documents(spark, [common_words] * 4 + ["thrice"] * 3 + ["once"])
    model = fit_masked_model(docs, TrainingConfig(epochs=0, head_size=1000))
    # The context is out of vocabulary, so only word frequency distinguishes the scores.
    test_docs = documents(spark, ["x thrice x", "x once x"])
    scores = collect_by_doc_id(score_pseudo_likelihood(test_docs, model))
    log_ratio = scores[0]["log_likelihood"] - scores[1]["log_likelihood"]
    assert log_ratio == pytest.approx(math.log(3))


def test_swapping_rare_words_with_same_suffix_lowers_likelihood(spark):
    common_words = [f"w{index}" for index in range(4000)]
    phrases = ["boiling water", "ticking meter"]
    docs = documents(spark, [common_words] * 9 + phrases * 5)
    model = fit_masked_model(docs, TrainingConfig(epochs=4, merges=1))
    texts = [
        "w1 boiling water w1 ticking meter w1",
        "w1 ticking water w1 boiling meter w1",
    ]
    scores = collect_by_doc_id(score_pseudo_likelihood(documents(spark, texts), model))
    assert scores[0]["log_likelihood"] > scores[1]["log_likelihood"]


def test_duplicated_gibberish_still_has_high_perplexity(spark, sample_dir):
    gibberish = generate_words(random.Random(0), 200, "jqvwxyz")
    texts = [gibberish, gibberish, *read_texts(sample_dir).values()]
    scores = collect_by_doc_id(score_own_corpus(documents(spark, texts)))
    original, duplicate, *others = (
        scores[doc_id]["pseudo_perplexity"] for doc_id in sorted(scores)
    )
    assert original == pytest.approx(duplicate, rel=1e-4) and original > np.quantile(
        others, 0.9
    )


def test_log_likelihood_matches_reference_when_most_ranks_require_a_join(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir)
    model = fit_masked_model(docs, TrainingConfig(own_rows=101, head_size=50, merges=1))
    rank_by_hash = dict(model.vocabulary.table.select("key", "rank").collect())
    texts = [
        *list(read_texts(sample_dir).values())[:8],
        "THE",
        "the unheard-of the",
        "",
        None,
    ]
    for row in score_pseudo_likelihood(documents(spark, texts), model).collect():
        assert row.log_likelihood == pytest.approx(
            compute_reference_score(row.text, model, rank_by_hash), rel=1e-5
        )
    assert sorted(rank_by_hash.values()) == list(range(len(rank_by_hash)))
