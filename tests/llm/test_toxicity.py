"""Test Viterbi against exhaustive search, and scoring of obfuscated insults. All texts are synthetic."""

import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
import regex

from swipesift.llm.character_model import (
    BOUNDARY_SYMBOL,
    CharacterModel,
    extended,
    to_symbols,
)
from swipesift.llm.deobfuscation import viterbi_decode, with_restored_text
from swipesift.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicates,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "!d!ot": "idiot",
    "i d i o t": "idiot",
    "I.D.I.O.T.": "idiot.",
    "$tup1d!!!": "stupid!!!",
    "stuuuuupid": "stupid",
    "stuupid": "stupid",
    "s-t-u-u-u-p-1-d": "stupid",
    "5 t u p 1 d,": "stupid,",
    "10s3r": "loser",
    "lo\u200bs\u0435rrrr": "loser",
    "w0rthle$$": "worthless",
    "worthlessssss": "worthless",
    "Ｉｄ1ｏｔ": "idiot",
    "𝐋 𝐨 𝐬 𝐞 𝐫": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(seed, 150) for seed in range(400)]
    texts[::4] = [
        f"{text} {INSULTS[n % 4]}, {generate_text(-n, 9)}"
        for n, text in enumerate(texts[::4])
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(
        with_conflicting_columns(documents(spark, texts)),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_character_model_counts_ngrams_across_all_texts(spark):
    texts = [generate_text(seed, 80).title() + " it's 4you" for seed in range(30)]
    words = [
        f" {word} " for text in texts for word in regex.findall(r"\p{L}+", text.lower())
    ]
    ngram_ends = ((word, end) for word in words for end in range(2, len(word) + 1))
    counts = Counter(
        word[start:end]
        for word, end in ngram_ends
        for start in range(max(0, end - 5), end)
    )
    fitted_model = CharacterModel.fit(documents(spark, texts))
    assert sorted(fitted_model.counts[:-1] + 1) == sorted(
        n for n in counts.values() if n > 1
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(0)
    offsets = np.array([0, 1, 7, 10, 17])
    outputs = np.array([rng.sample([-1, *map(ord, "idotan .")], 3) for _ in range(17)])
    costs = np.array(
        [[rng.random(), 4 * rng.random(), rng.choice([2, np.inf])] for _ in outputs]
    )

    def compute_path_cost(start, arcs):
        context = np.array([BOUNDARY_SYMBOL])
        cost = sum(costs[idx] for idx in enumerate(arcs, start))
        emitted = [outputs[idx] for idx in enumerate(arcs, start) if outputs[idx] >= 0]
        for symbol in to_symbols(np.array([*emitted, ord(" ")])):
            ngram, context = extended(context, symbol)
            cost += model.characters.surprise(ngram)[0]
        return cost

    decoded = viterbi_decode(outputs, costs, offsets, model.characters)
    arcs = (outputs == decoded[:, None]).argmax(axis=1)
    for start, end in zip(offsets, offsets[1:]):
        min_cost = min(
            compute_path_cost(start, path)
            for path in product(range(3), repeat=end - start)
        )
        assert compute_path_cost(start, arcs[start:end]) == pytest.approx(min_cost)


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    plain_text = generate_text(1_000, 300).replace("\n", " ") + " 2024 ... (7)"
    docs = documents(
        spark, [*(f"Kalo {word} tavo" for word in OBFUSCATION_CASES), plain_text, None]
    )
    actual = with_restored_text(docs, model.characters).orderBy("doc_id").collect()
    expected = [
        *(f"kalo {word} tavo" for word in OBFUSCATION_CASES.values()),
        plain_text,
        "",
    ]
    assert [row.restored_text for row in actual] == expected


def test_detects_single_obfuscated_insult_even_at_end_of_long_text(spark, model):
    toxic = [
        f"{generate_text(n, 200)} {insult}"
        for n, insult in enumerate(OBFUSCATION_CASES)
    ]
    toxic.append(f"{generate_text(5, 100_000)} 1d10t")
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(5, 100_000),
        "a1" * 50_000,
        *(generate_text(n, 200) for n in range(500, 560)),
    ]
    rows = [*((1, text) for text in toxic), *((None, text) for text in clean * 2)]
    actual = model.score(with_conflicting_columns(table(spark, rows))).collect()
    assert len(actual) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id or 0) for row in actual
    )


def fit_toxicity_model(spark, toxic, clean):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    docs = documents(spark, toxic + clean)
    return ToxicityModel.fit(docs, table(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize("is_exact", [True, False])
def test_duplicated_toxic_text_causes_no_false_negatives_or_positives(spark, is_exact):
    # The toxic texts and their duplicates are synthetic test data.
    long_text = f"{generate_text(-1, 6_000)} idiot"
    toxic = [f"{generate_text(n, 60)} {INSULTS[n % 4]}" for n in range(60)]
    toxic += [long_text] * 300 if is_exact else make_near_duplicates(long_text, 300)
    fitted_model = fit_toxicity_model(
        spark, toxic, [generate_text(n, 60) for n in range(100, 500)]
    )
    unseen = [f"{generate_text(600, 60)} {insult}" for insult in INSULTS]
    unseen += [generate_text(n, 60) for n in range(601, 631)]
    actual = fitted_model.score(documents(spark, unseen)).orderBy("doc_id").collect()
    assert [row.predicted for row in actual] == [1] * 4 + [0] * 30


def test_learns_every_insult_in_large_vocabulary(spark):
    # Synthetic three-consonant strings serve as placeholder insults.
    insults = ["".join(letters) for letters in permutations("bcdfghjklmnpqrs", 3)]
    toxic = [
        f"{word} {insult}" for insult in insults for word in ("kalo", "tavo", "mika")
    ]
    clean = [f"kalo tavo mika {n}" for n in range(3 * len(toxic))]
    fitted_model = fit_toxicity_model(spark, toxic, clean)
    assert sum(insult not in fitted_model.strengths for insult in insults) == 0
    scored_df = fitted_model.score(documents(spark, insults))
    assert scored_df.where("predicted = 1").count() == len(insults) == 2_730


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    docs = documents(spark, [*OBFUSCATION_CASES, None])
    loaded_model = ToxicityModel.load(spark, str(tmp_path))
    assert sorted(loaded_model.score(docs).collect()) == sorted(
        model.score(docs).collect()
    )


def test_empty_labels_and_empty_input(spark):
    empty_df = documents(spark, [])
    untrained_model = ToxicityModel.fit(empty_df, table(spark, [], LABELS_SCHEMA))
    assert untrained_model.score(empty_df).collect() == []
    assert [
        row.score
        for row in untrained_model.score(
            documents(spark, ["1d10t", "", None])
        ).collect()
    ] == [0] * 3
