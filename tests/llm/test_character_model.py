"""Test the character model on a large alphabet, using synthetic words of random ideographs."""

import random

from swipesift.llm.character_model import CharacterModel
from tests.llm.corpus import documents


def test_retains_all_recurring_ngrams_beyond_one_million(spark):
    rng = random.Random(0)
    alphabet = [chr(0x5000 + n) for n in range(2_000)]
    words = [f" {''.join(rng.choices(alphabet, k=20))} " for _ in range(15_000)]
    ngram_ends = ((word, end) for word in words for end in range(2, len(word) + 1))
    n_ngrams = len(
        {
            word[start:end]
            for word, end in ngram_ends
            for start in range(max(0, end - 5), end)
        }
    )
    model = CharacterModel.fit(documents(spark, ["".join(words), "".join(words[::-1])]))
    assert len(model.ngrams) == n_ngrams > 1_000_000
