"""Finding lexicon terms and their misspellings in words, with one automaton.

The terms and their forms are a trie.  Walking it while allowing one edit (a byte
left out, put in or exchanged) gives the automaton of all words that start with a
term or are within distance one of a form; its states are built once, and tasks then run every word of a text block
through the table at the same time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from platewise.llm.words import Words


class Lexicon(NamedTuple):
    """``step[state, symbol]`` leads on, ``symbol`` is by byte.  ``found`` is,
    by state, 2 * term for a word that starts with the term, 2 * form + 1 for a
    misspelling, or -1.  State 0 matches nothing.  ``own`` has the hashes of words
    that only look like misspellings."""

    terms: list[str]
    symbol: np.ndarray
    step: np.ndarray
    found: np.ndarray
    ended: np.ndarray
    own: np.ndarray


def build_lexicon(terms: list[str], forms: list[str]) -> Lexicon:
    """``terms`` match words that start with them, ``forms`` match whole words at
    distance one."""
    children: list[dict[int, int]] = [{}]
    term_at: dict[int, int] = {}
    form_at: dict[int, int] = {}
    for words, at in ((terms, term_at), (forms, form_at)):
        for number, word in enumerate(words):
            node = 0
            for byte in word.encode():
                if byte not in children[node]:
                    children.append({})
                    children[node][byte] = len(children) - 1
                node = children[node][byte]
            at.setdefault(node, number)
    symbols = sorted({byte for node in children for byte in node})
    symbol = np.zeros(256, np.uint8)
    for number, byte in enumerate(symbols, 1):
        symbol[byte] = number
    symbol[ord("A"):ord("Z") + 1] = symbol[ord("a"):ord("z") + 1]

    def closed(exact: int | None, edited: set[int]) -> tuple:
        """Reaching ``exact`` without an edit also allows leaving out a byte."""
        if exact is not None:
            if exact in term_at:
                return "term", term_at[exact]
            edited = (edited | set(children[exact].values())) - {exact}
        return exact, frozenset(edited)

    nothing, start = (None, frozenset()), closed(0, set())
    states, steps = {nothing: 0, start: 1}, []
    queue = [nothing, start]
    for state in queue:
        row = []
        for byte in [None, *symbols]:
            if state[0] == "term":
                following = state
            else:
                exact, edited = state
                reached = {children[n][byte] for n in edited if byte in children[n]}
                if exact is not None:
                    reached |= {exact, *children[exact].values()}
                    exact = children[exact].get(byte)
                following = closed(exact, reached - {exact})
            if following not in states:
                states[following] = len(queue)
                queue.append(following)
            row.append(states[following])
        steps.append(row)
    found = np.full(len(queue), -1, np.int32)
    for state, number in states.items():
        if state[0] == "term":
            found[number] = 2 * state[1]
        else:
            near = [form_at[n] for n in state[1] if n in form_at]
            found[number] = 2 * min(near) + 1 if near else -1
    ended = np.array([state == nothing or state[0] == "term" for state in queue])
    return Lexicon(terms, symbol, np.array(steps, np.int32), found, ended, np.zeros(0, np.uint64))


def find_terms(words: Words, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """(word, found) for the words that match; see ``Lexicon.found``."""
    state = np.ones(len(words.starts), np.int32)
    active, place = np.arange(len(state)), 0
    while len(active):
        symbols = lexicon.symbol[words.data[words.starts[active] + place]]
        state[active] = lexicon.step[state[active], symbols]
        place += 1
        active = active[~lexicon.ended[state[active]] & (words.ends[active] - words.starts[active] > place)]
    found = lexicon.found[state]
    matched = np.flatnonzero(found >= 0)
    matched = matched[(found[matched] % 2 == 0) | ~np.isin(words.hashes[matched], lexicon.own)]
    return matched, found[matched]
