"""Random filler text for the built-in training examples, so that models learn structure rather than a language."""

from random import Random

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi zo an en in on ur é ü ño".split()


def random_word(rng: Random) -> str:
    """Generate a pseudo-word from random syllables."""
    return "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))


def words(rng: Random, min_words: int, max_words: int) -> str:
    """Generate between ``min_words`` and ``max_words`` random words, capitalising the first."""
    return " ".join(
        random_word(rng) for _ in range(rng.randint(min_words, max_words))
    ).capitalize()


def random_sentences(rng: Random, min_sentences: int, max_sentences: int) -> str:
    """Generate random sentences of varying length, some with a second clause after a comma."""

    def random_sentence() -> str:
        clause = f", {words(rng, 1, 9).lower()}" if rng.random() < 0.4 else ""
        return words(rng, 1, 14) + clause + rng.choice("......?!")

    return " ".join(
        random_sentence() for _ in range(rng.randint(min_sentences, max_sentences))
    )
