"""Small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

from swipesift.operators.frames import create_local_table

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "It's THEY'RE we'Ll 'S 1234 3.5% a_b ... ?! don''t",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße ǅ ẞ é e\u0301 \u0301x \u212b",
    "no\u00a0break\u0085next\u2003em\x1cfile\x00nul\u200bzero\ufeffmark",
    "漢字とかな。한국어 текст عربى ٣ Ⅷ ² 😀👩\u200d👩\u200d👧 \U000e0001 \U0001e4d0",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| x</w> </w>",
    "a" * 3000 + " " + "ab" * 500 + " " + "!" * 257 + " " + "the" * 14,
    "line\nline\n\n \n \nline\r\nother\nline",
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "an en ing ka lo mi né or ru ße ta the vo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_near_duplicates(text: str, n_copies: int) -> list[str]:
    """Return variants of a text, each with a unique number inserted at a random position."""
    words = text.split(" ")
    positions = (random.Random(n).randrange(len(words)) for n in range(n_copies))
    return [
        " ".join([*words[:pos], str(n), *words[pos:]])
        for n, pos in enumerate(positions)
    ]


def documents(spark, texts):
    return table(spark, enumerate(texts))


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_local_table(spark, rows, schema).repartition(3)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "computed found document place version measures n_rows row range_no score kept n_tokens "
        "token_ids fingerprint n_removed host rule content label start lists"
    )
    return df.selectExpr(
        "*", *(f"'x' AS {name}" for name in names.split()), "1 AS `odd.name`"
    )
