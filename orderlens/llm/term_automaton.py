"""Find misspelled terms: Levenshtein automata intersected with a lexicon trie.

The terms form a trie.  A position in it, with the number of edits made so far,
is a state of the Levenshtein automaton of every term below that position.
Following all such states at once gives one deterministic table for the whole
lexicon, which then reads all words of many texts in lockstep, one letter a
step; nearly every word leaves the table after two or three letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIGITS_AS_LETTERS = str.maketrans("013457", "oieast")
QUOTES = '"“”„«»‹›'


@dataclass(frozen=True)
class Term:
    text: str
    open_end: bool  # the term is a stem: any ending may follow
    edits: int  # insertions, deletions and substitutions allowed
    weight: float  # how likely a text with this term is toxic


class TermAutomaton:
    """Table of a lexicon's automaton: state 0 is dead, state 1 the start."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        ends: list[list[int]] = [[]]
        allowed = [0]
        for number, term in enumerate(terms):
            node = 0
            allowed[0] = max(allowed[0], term.edits)
            for letter in term.text:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append([])
                    allowed.append(0)
                node = children[node][letter]
                allowed[node] = max(allowed[node], term.edits)
            ends[node].append(number)

        def complete(found: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Add what deletions and finished stems reach; (-1 - term, edits) is a finished stem."""
            least: dict[int, int] = {}
            todo = list(found)
            while todo:
                node, edits = todo.pop()
                if least.get(node, 99) <= edits:
                    continue
                least[node] = edits
                if node < 0:
                    continue
                todo += [(-1 - t, edits) for t in ends[node] if terms[t].open_end and edits <= terms[t].edits]
                todo += [(child, edits + 1) for child in children[node].values() if edits < allowed[child]]
            return frozenset(least.items())

        def follow(state: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
            found = set()
            for node, edits in state:
                if node < 0:
                    found.add((node, edits))
                    continue
                if letter in children[node]:
                    found.add((children[node][letter], edits))
                if edits < allowed[node]:
                    found.add((node, edits + 1))
                found |= {(child, edits + 1) for child in children[node].values() if edits < allowed[child]}
            return complete(found)

        letters = sorted({c for term in terms for c in term.text})
        numbers = {frozenset(): 0, complete({(0, 0)}): 1}
        rows, todo = {0: [0] * (len(letters) + 2)}, [s for s in numbers if s]
        while todo:
            state = todo.pop()
            row = [0]
            for letter in [None, *letters]:
                reached = follow(state, letter)
                if reached not in numbers:
                    numbers[reached] = len(numbers)
                    todo.append(reached)
                row.append(numbers[reached])
            rows[numbers[state]] = row
        self.table = np.array([rows[i] for i in range(len(rows))], dtype=np.int32)
        self.accepts = np.full(len(rows), -1, dtype=np.int32)
        for state, number in numbers.items():
            met = [(e, -1 - n) for n, e in state if n < 0]
            met += [(e, t) for n, e in state if n >= 0 for t in ends[n] if e <= terms[t].edits]
            if met:
                self.accepts[number] = min(met)[1]
        # 0: no letter, 1: a letter of no term, then the terms' letters.
        self.classes = letter_table().astype(np.uint8)
        for place, letter in enumerate(letters):
            self.classes[ord(letter)] = place + 2
        for digit, letter in DIGITS_AS_LETTERS.items():
            self.classes[digit] = self.classes[letter]

    def find(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that meet a term, in order, and the term of each."""
        alive, state = np.arange(len(starts)), np.ones(len(starts), dtype=np.int32)
        words, terms, step = [], [], 0
        while len(alive):
            state = self.table[state, self.classes[codes[starts[alive] + step]]]
            step += 1
            ended = lengths[alive] == step
            hit = ended & (self.accepts[state] >= 0)
            words.append(alive[hit])
            terms.append(self.accepts[state[hit]])
            stay = ~ended & (state > 0)
            alive, state = alive[stay], state[stay]
        if not words:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        found, met = np.concatenate(words), np.concatenate(terms)
        order = np.argsort(found, kind="stable")
        return found[order], met[order]


def letter_table() -> np.ndarray:
    """Which of all code points are letters, or digits that stand for letters."""
    return np.fromiter((chr(i).isalpha() or i in DIGITS_AS_LETTERS for i in range(0x110000)), dtype=bool, count=0x110000)


@dataclass
class Letters:
    """Lower-case letters of consecutive texts, and the words that they form."""

    codes: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray  # of each word

    def quoted(self, words: np.ndarray, window: int) -> np.ndarray:
        """Whether a quotation is open at each word and its marks stand within `window` words on both sides."""
        marks = np.concatenate([[0], np.cumsum(np.isin(self.codes, [ord(q) for q in QUOTES]))])
        text = self.text[words]
        at, first, last = self.starts[words], self.text_bounds[text], self.text_bounds[text + 1]
        before = np.maximum(self.starts[np.maximum(words - window, 0)], first)
        end = self.starts + self.lengths
        after = np.minimum(end[np.minimum(words + window, len(end) - 1)] + 1, last)
        return ((marks[at] - marks[first]) % 2 == 1) & (marks[at] > marks[before]) & (marks[after] > marks[at])


def read_letters(texts: list[str], is_letter: np.ndarray) -> Letters:
    """Words as runs of letters; digits that stand for letters count as such."""
    lower = [text.lower() + "\n" for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in lower], dtype=np.int64)])
    inside = np.concatenate([[False], is_letter[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Letters(codes, bounds, starts, ends - starts, np.searchsorted(bounds, starts, side="right") - 1)
