"""The automaton against plain edit distance, on made-up words."""

import random

import numpy as np

from platewise.llm.lexicon import build_lexicon, find_terms
from platewise.llm.words import hashed_words, word_bytes


def near(a: str, b: str) -> bool:
    """Whether one edit, or none, turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return len(b) - len(a) <= 1 and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_finds_what_plain_comparison_finds():
    rnd = random.Random(3)
    word = lambda letters, least, most: "".join(rnd.choices(letters, k=rnd.randint(least, most)))
    for _ in range(20):
        terms = sorted({word("abc", 3, 5) for _ in range(4)})
        forms = sorted({*terms, *[rnd.choice(terms) + word("abc", 0, 3) for _ in range(6)]})
        texts = [word("abcd", 1, 9) for _ in range(1500)] + forms + [form[:-1] for form in forms]
        data = " ".join(texts).encode()
        words = hashed_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), word_bytes("[a-z]"))
        matched, found = find_terms(words, build_lexicon(terms, forms))
        got = dict(zip(matched.tolist(), found.tolist()))
        for k, text in enumerate(texts):
            if any(text.startswith(term) for term in terms):
                assert got[k] % 2 == 0 and text.startswith(terms[got[k] // 2])
            elif any(near(text, form) for form in forms):
                assert got[k] % 2 == 1 and near(text, forms[got[k] // 2])
            else:
                assert k not in got
