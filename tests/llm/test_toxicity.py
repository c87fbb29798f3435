import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairomics.llm import queries
from pairomics.llm.toxicity import (
    CUTOFFS,
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from pairomics.llm.training_sample import sample_labelled_docs
from pairomics.sources.tables import table_path
from tests.helpers import frame, collect_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    read_column_by_doc_id,
    make_corpus,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The insults are nonsense words made up for the test.
INSULT = "Grumpkin snarfle grumpkish"


def reference_maximal_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    segments = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        segments, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (a, b - 1, sum(scores[a:b]))
    return [
        *reference_maximal_segments(scores, start, a),
        best,
        *reference_maximal_segments(scores, b, end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
@settings(max_examples=500, deadline=None)
def test_linear_scan_finds_all_maximal_segments(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(positions, [scores[i] for i in positions], -2)
    assert actual == reference_maximal_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(n, 60) for n in range(400)]
    texts[:60] = [f"{text} grumpk{rng.choice('aeiou')}n snarfle" for text in texts[:60]]
    texts += [f"{texts[0]} {n}" for n in range(30)]
    labels = [(doc_id, int("snarfle" in text)) for doc_id, text in enumerate(texts)]
    edge_case_labels = [(None, 1), (0, 0), (70, None), (71, 5), (9999, 1)]
    return fit_toxicity(
        make_corpus(spark, texts),
        frame(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_finds_toxic_passages_at_both_ends_of_long_document(spark, model):
    text = f"😀 {INSULT} {generate_text(1000, 20_000)}, {INSULT}."
    actual = score_toxicity(make_corpus(spark, [text]), model).first()
    assert [text[passage.start : passage.end] for passage in actual.passages] == [
        INSULT,
        INSULT,
    ]
    assert actual.score > 0.9


def test_keeps_clean_texts_even_if_copied_from_toxic_document(spark, model):
    docs = make_corpus(
        spark,
        [
            None,
            "",
            generate_text(0, 60),
            generate_text(1001, 500),
            "a snarfle, grumpky",
        ],
    )
    assert sorted(collect_rows(drop_toxic(docs, model), "doc_id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def terms_of(word):
    return {word, *((word[:length],) for length in range(3, min(len(word), 7) + 1))}


def fit_reference_lexicon(sample, cutoff):
    counts = [Counter(), Counter()]
    for words, label, _ in sample:
        counts[label].update(set().union(*map(terms_of, words)))
    totals = [class_counts.total() + 1 for class_counts in counts]
    shares = [total / sum(totals) for total in totals]
    term_weights = {}
    for term in counts[1]:
        observed = [class_counts[term] for class_counts in counts]
        log_odds = math.log(
            (observed[1] / shares[1] + 1) / (observed[0] / shares[0] + 1)
        )
        g_statistic = 2 * sum(
            n * math.log(n / sum(observed) / share)
            for n, share in zip(observed, shares)
            if n
        )
        if log_odds >= cutoff.log_odds and g_statistic >= cutoff.significance:
            term_weights[term] = log_odds
    background_probs = [
        1 - sum(map(class_counts.__getitem__, term_weights)) / total
        for class_counts, total in zip(counts, totals)
    ]
    return term_weights, min(math.log(background_probs[1] / background_probs[0]), -0.01)


def compute_segment_scores(words, lexicon):
    scores = [max(lexicon[0].get(term, 0) for term in terms_of(word)) for word in words]
    positions = [i for i, score in enumerate(scores) if score]
    return [
        segment[2]
        for segment in find_maximal_segments(
            positions, [*filter(None, scores)], lexicon[1]
        )
    ]


def fit_reference_model(sample, cutoff):
    """Fit a reference model and return its cross-validated loss, cutoff and scoring function."""
    fold_lexicons = [
        fit_reference_lexicon([row for row in sample if row[2] != fold], cutoff)
        for fold in range(5)
    ]
    held_out_scores = [
        compute_segment_scores(words, fold_lexicons[fold]) for words, _, fold in sample
    ]
    labels = np.array([row[1] for row in sample])
    excess = [
        s - cutoff.log_odds
        for scores, label in zip(held_out_scores, labels)
        if not label
        for s in scores
    ]
    decay = (len(excess) + 1) / (sum(excess) + 1)
    rate = (len(excess) + 1) / (
        sum(len(words) for words, label, _ in sample if not label) + 1
    )

    def compute_feature(scores, words):
        surprisals = (
            decay * (s - cutoff.log_odds) - math.log(rate * len(words)) for s in scores
        )
        return math.log1p(sum(max(surprisal, 0) for surprisal in surprisals))

    x = np.array(
        [
            (1, round(compute_feature(scores, row[0]), 2))
            for scores, row in zip(held_out_scores, sample)
        ]
    )
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        inverse_hessian = np.linalg.inv(x.T * p * (1 - p) @ x + 0.02 * np.eye(2))
        weights += inverse_hessian @ (x.T @ (labels - p) - 0.02 * weights)
    lexicon = fit_reference_lexicon(sample, cutoff)

    def predict_proba(words):
        return 1 / (
            1
            + math.exp(
                -weights
                @ (1, compute_feature(compute_segment_scores(words, lexicon), words))
            )
        )

    return -np.log(np.where(labels, p, 1 - p)).sum(), cutoff, predict_proba


def test_scores_and_selected_cutoff_match_reference_model(spark):
    rng, texts = random.Random(1), []
    for n in range(300):
        toxic_words = [f"grumpk{rng.choice('aeiou')}n", "snarfle", "blorty", "zibbet"]
        probs = (0.6, 0.5, 0.3, 0.1) if n < 70 else (0.02, 0.06, 0.01, 0)
        words = generate_text(n, rng.randint(3, 30)).split()
        words += [word for word, prob in zip(toxic_words, probs) if rng.random() < prob]
        texts.append(" ".join(rng.sample(words, len(words))))
    docs = make_corpus(spark, texts).selectExpr(
        "doc_id", "text", "int(doc_id < 70) AS toxic"
    )
    model = fit_toxicity(docs, docs)

    sample = collect_rows(
        docs.selectExpr("split(text, ' ')", "toxic", "pmod(xxhash64(text, toxic), 5)")
    )
    _, cutoff, predict_proba = min(
        fit_reference_model(sample, cutoff) for cutoff in CUTOFFS
    )
    assert model.cutoff == cutoff
    expected = {
        doc_id: predict_proba(text.split()) for doc_id, text in enumerate(texts)
    }
    assert dict(
        collect_rows(score_toxicity(docs, model), "doc_id", "score")
    ) == pytest.approx(expected)


def test_sampling_drops_near_duplicates_but_keeps_docs_sharing_a_footer(spark):
    texts = [f"{generate_text(n, 12)} {generate_text(1000, 60)}" for n in range(400)]
    texts += (
        [f"{generate_text(1001, 80)} {n}" for n in range(30)] + texts[:5] + [None, ""]
    )
    docs = make_corpus(spark, texts).selectExpr("doc_id", "text", "0 AS toxic")
    assert sample_labelled_docs(docs, docs, "toxic", 1000).count() == 402


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flip_expr = f"IF({queries.TOXICITY_HOLDOUT}, 1 - toxic, toxic) AS toxic"
    labels = queries.read(spark, sample_dir, "labels").selectExpr("doc_id", flip_expr)
    labels.write.parquet(table_path(tmp_path, "labels"))
    queries.read(spark, sample_dir).repartition(3).write.parquet(
        table_path(tmp_path, "documents")
    )
    before, after = (
        collect_by_doc_id(queries.toxicity_scores(spark, path))
        for path in (sample_dir, tmp_path)
    )
    assert before == after


def test_model_fit_without_labels_drops_no_documents(spark):
    docs = make_corpus(spark, [INSULT, None])
    assert (
        drop_toxic(docs, fit_toxicity(docs, frame(spark, LABELS_SCHEMA, []))).count()
        == 2
    )


def test_held_out_precision_and_recall(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions = collect_by_doc_id(queries.toxicity_scores(spark, large_sample_dir))
    labels = read_column_by_doc_id(large_sample_dir, "toxic", "labels")
    outcomes = [
        (predictions[doc_id].predicted, label)
        for doc_id, label in labels.items()
        if predictions[doc_id].held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.95
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
    assert all(0 <= row.score <= 1 for row in predictions.values())
