"""A small labelled table of words for the personal-data tagger.

Sentences are put together by rule from invented words and random values, so
the table holds no real name, address or secret. Half of the sentences hold
numbers and codes that are nobody's data, to show what to leave alone.
"""

from __future__ import annotations

import random
import string

_ASSIGN = ("=", ":", "is", "->", ":=")
_SECRET_NAMES = ("token", "password", "secret", "api_key", "apikey", "key", "passwd", "credential", "access_token", "Authorization")
_SYLLABLES = ("an", "er", "in", "the", "on", "re", "st", "la", "que", "ich", "ver", "men", "ado", "eau", "ung", "ci")


def labelled_words(sentences: int = 1600, seed: int = 11) -> list[tuple[int, str, str]]:
    """(sentence, word, label) in reading order; labels as in ``personal_data.LABELS``."""
    rng = random.Random(seed)
    table = []
    for number in range(sentences):
        words = [(w, "none") for w in _filler(rng, rng.randint(0, 4))]
        words += _harmless(rng) if number % 2 else _private(rng)
        words += [(w, "none") for w in _filler(rng, rng.randint(0, 4))]
        noise = rng.choice(("", "", "", "", "***", "!!", "$$$", "%%%", " |"))
        case = rng.choice((str, str, str, str, str.upper))
        table += [(number, case(word) + noise.strip(), label) for word, label in words]
    return table


def _filler(rng: random.Random, n: int) -> list[str]:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return [w.capitalize() if rng.random() < 0.2 else w + rng.choice(("", "", "", ",", ".")) for w in words]


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choices(string.digits, k=n))


def _private(rng: random.Random) -> list[tuple[str, str]]:
    kind = rng.choice(("secret", "secret", "secret", "email", "ip", "card", "phone"))
    if kind == "email":
        return [(f"{_filler(rng, 1)[0].strip('.,')}.{_digits(rng, 2)}@mail{_digits(rng, 1)}.example.com", kind)]
    if kind == "ip":
        return [(".".join(str(rng.randint(0, 255)) for _ in range(4)), kind)]
    if kind == "card":
        whole = _digits(rng, 16)
        parts = [whole] if rng.random() < 0.6 else [whole[i : i + 4] for i in range(0, 16, 4)]
        return [(part, kind) for part in parts]
    if kind == "phone":
        return [(f"+{rng.randint(1, 99)}", kind), (f"({_digits(rng, 3)})", kind), (f"{_digits(rng, 3)}-{_digits(rng, 4)}", kind)]
    name, assign, quote = rng.choice(_SECRET_NAMES), rng.choice(_ASSIGN), rng.choice(('"', '"', "'", ""))
    value = f"{quote}{_secret(rng)}{quote}"
    form = rng.random()
    if form < 0.1:
        return [(f"{name}={value}", kind)]
    if form < 0.5:
        return [(name + rng.choice((":", ":", "=")), "none"), (value, kind)]
    return [(name, "none"), (assign, "none"), (value, kind)]


def _secret(rng: random.Random) -> str:
    """Random letters and digits, random letters alone, or several words written as one."""
    if rng.random() < 0.3:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(7, 12)))
    alphabet = rng.choice((string.hexdigits[:16], string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_letters, string.ascii_lowercase))
    return "".join(rng.choices(alphabet, k=rng.choice((12, 16, 24, 32, 40, 40, 64))))


def _harmless(rng: random.Random) -> list[tuple[str, str]]:
    """Versions, years, prices, times, ordinals, counts, names in code, links, long words, table rows, and talk about secrets."""
    form = rng.randrange(15)
    if form == 0:
        words = ["License,", "version", f"{rng.randint(1, 9)}." + rng.choice(("", "0.", "0"))]
    elif form == 1:
        words = ["in", str(rng.randint(1900, 2030)) + rng.choice(("", ",", "."))]
    elif form == 2:
        words = [rng.choice("$€") + f"{rng.randint(1, 999)}.{_digits(rng, 2)}"]
    elif form == 3:
        words = ["at", f"{rng.randint(0, 23)}:{_digits(rng, 2)}"]
    elif form == 4:
        words = ["BY-NC", f"{rng.randint(1, 9)}.{rng.randint(0, 9)}."]
    elif form == 5:
        words = [rng.choice("nxyk"), "=", str(rng.randint(0, 9999))]
    elif form == 6:
        words = [str(rng.randint(1, 31)) + rng.choice(("th", "st", "er", ".", "º")), *_filler(rng, 1)]
    elif form == 7:
        words = [rng.choice(("the", "a", "no")), rng.choice(_SECRET_NAMES), *_filler(rng, 2), str(rng.randint(2, 500))]
    elif form == 8:
        words = [*_filler(rng, 1), "".join(w.strip(".,").capitalize() for w in _filler(rng, rng.randint(2, 4)))]
    elif form == 9:
        words = ["https://" + "/".join(w.strip(".,") for w in _filler(rng, rng.randint(2, 5)))]
    elif form == 10:
        long = "".join(rng.choices(_SYLLABLES, k=rng.randint(5, 10)))
        words = [*_filler(rng, 1), *rng.choice(([], [rng.choice(_ASSIGN)])), rng.choice((long, long.capitalize()))]
    elif form == 11:
        words = [rng.choice(_SECRET_NAMES) + rng.choice(("", ":")), *_filler(rng, 3)]
    elif form == 12:
        words = [rng.choice(_SECRET_NAMES), rng.choice(_ASSIGN), *_filler(rng, 3)]
    elif form == 13:
        words = [w for word in _filler(rng, rng.randint(3, 8)) for w in (word, "|")]
    else:
        words = _filler(rng, rng.randint(6, 12))
    return [(word, "none") for word in words]
