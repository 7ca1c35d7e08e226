"""Probabilistic automata learned from example strings by merging states of their prefix tree.

Two states merge if their continuations, ends included, could come from one
distribution.  States at the same distance from the start are merged first:
few examples share a random beginning, but all of them together show what
follows at each place, and where strings end.  After that, whole places merge if
there is enough evidence that they don't differ.  So a format of fixed length keeps
a state for each place, and parts of any length become loops over their alphabet.
"""

from __future__ import annotations

import math
from collections import Counter

#: Tolerance of the comparison: the chance that equal distributions are taken for different ones.
CHANCE = 0.05
SPREAD = math.sqrt(0.5 * math.log(2 / CHANCE))
#: Visits that two states at different places need before they may merge.
EVIDENCE = 30
#: A state's probabilities lean on the whole automaton's as if it had been visited so many times more.
LEANING = 5.0
UNSEEN = math.log(1e-4)
END = ""


class Automaton:
    """Merged states; ``steps`` and ``missing`` hold log probabilities with the state that follows."""

    def __init__(self, examples: list[str]):
        self._merged_into, self._counts, self._targets = [0], [Counter()], [{}]
        places = [[0]]
        for text in examples:
            state = 0
            for place, symbol in enumerate(text, 1):
                self._counts[state][symbol] += 1
                if symbol not in self._targets[state]:
                    new = self._targets[state][symbol] = len(self._targets)
                    self._merged_into.append(new)
                    self._counts.append(Counter())
                    self._targets.append({})
                    places += [[]] if place == len(places) else []
                    places[place].append(new)
                state = self._targets[state][symbol]
            self._counts[state][END] += 1
        self._visits = [c.total() for c in self._counts]
        for place in places:
            self._merge_among(place, 1)
        self._merge_among([s for place in places for s in place], EVIDENCE)
        self._set_chances()

    def _state(self, number: int) -> int:
        while self._merged_into[number] != number:
            number = self._merged_into[number]
        return number

    def _compatible(self, one: int, two: int) -> bool:
        """Whether the two states and all that a merge would bring together could be the same."""
        pairs, seen = [(one, two)], set()
        while pairs:
            a, b = pair = pairs.pop()
            n, m = self._visits[a], self._visits[b]
            tolerance = SPREAD * (n ** -0.5 + m ** -0.5)
            if a == b or pair in seen or tolerance >= 1:
                continue
            seen.add(pair)
            ours, theirs = self._counts[a], self._counts[b]
            if any(abs(ours[s] / n - theirs[s] / m) >= tolerance for s in ours.keys() | theirs.keys()):
                return False
            pairs += [(self._state(t), self._state(self._targets[b][s])) for s, t in self._targets[a].items()
                      if s in self._targets[b]]
        return True

    def _merge(self, kept: int, gone: int) -> None:
        """Make the two states one, and with them the states that follow on the same symbol."""
        pairs = [(kept, gone)]
        while pairs:
            a, b = map(self._state, pairs.pop())
            if a != b:
                self._merged_into[b] = a
                self._visits[a] += self._visits[b]
                self._counts[a].update(self._counts[b])
                pairs += [(self._targets[a][s], t) for s, t in self._targets[b].items() if s in self._targets[a]]
                self._targets[a] = self._targets[b] | self._targets[a]

    def _merge_among(self, numbers: list[int], evidence: int) -> None:
        """Merge each state into the first compatible one before it; only states visited often enough take part."""
        settled: list[int] = []
        for number in sorted(numbers, key=lambda s: -self._visits[s]) if evidence == 1 else numbers:
            state = self._state(number)
            if self._visits[state] < evidence or state in settled:
                continue
            settled = [s for s in settled if self._state(s) == s]
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self._merge(match, state)

    def _set_chances(self) -> None:
        states = sorted({self._state(s) for s in range(len(self._merged_into))})
        total = sum((self._counts[s] for s in states), Counter())
        self.states = len(states)
        self.shares = {c: n / total.total() for c, n in total.items()}
        self.steps: dict[tuple[int, str], tuple[float, int]] = {}
        self.missing: dict[int, tuple[float, int]] = {}
        for s in states:
            weight = self._visits[s] + LEANING
            following = {c: self._state(t) for c, t in self._targets[s].items()}
            for c, n in self._counts[s].items():
                self.steps[s, c] = math.log((n + LEANING * self.shares[c]) / weight), following.get(c, s)
            usual = max(following, key=lambda c: (self._counts[s][c], c), default=None)
            self.missing[s] = math.log(LEANING / weight), following.get(usual, s)
        self.log_shares = {c: math.log(share) for c, share in self.shares.items()}
        del self._merged_into, self._counts, self._targets, self._visits

    def likelihood(self, text: str) -> float:
        """Mean log probability of the text's symbols and of its end.

        After a symbol that a state has not seen, the text goes on where most examples do.
        """
        state, total = 0, 0.0
        for symbol in (*text, END):
            step = self.steps.get((state, symbol))
            if step is None:
                chance, state = self.missing[state]
                total += max(UNSEEN, chance + self.log_shares.get(symbol, UNSEEN))
            else:
                total += step[0]
                state = step[1]
        return total / (len(text) + 1)
