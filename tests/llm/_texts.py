"""Made-up documents for tests: random words, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def odd_rows(first_id: int) -> list[tuple]:
    """NULLs, blanks, one very long word, other scripts, and two equal texts; ``score`` clashes with a result column."""
    texts = [None, "", " \t\n", "x" * 30_000, "Wörter über ñ 日本語   ok", "12 34 !!", "same text", "same text"]
    return [(first_id + i, t, None, None, "extra") for i, t in enumerate(texts)]
