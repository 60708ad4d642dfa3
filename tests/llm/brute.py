"""Plain Python versions of what the corpus operations compute, for small inputs."""

import random
from itertools import combinations

SYLLABLES = ["an", "er", "in", "the", "on", "re", "st", "la", "que", "ich", "ver", "men", "ado", "eau", "ung", "ci"]


def sentence(rng: random.Random, words: int) -> str:
    """Invented words, so that two sentences share hardly anything."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def changed(rng: random.Random, text: str, words: int) -> str:
    """The text with some of its words replaced."""
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), words):
        parts[i] = sentence(rng, 1)
    return " ".join(parts)


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def groups(sets: list, percent: int = 80) -> list[int]:
    """For each set, the index of the first set that it is joined with through similar ones."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i, j in combinations(range(len(sets)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(sets))]
