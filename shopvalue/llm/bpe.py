"""One pass over a text that finds the last BPE token of each of its prefixes."""

from __future__ import annotations

from collections.abc import Callable
from math import inf

import ahocorasick

#: Pairs of tokens remembered; beyond that the memory starts anew.
REMEMBERED = 400_000


class PrefixTokens:
    """Tokens of a BPE vocabulary and which pairs of them merging leaves apart.

    ``rank(a, b)`` orders the merges, the least first, and is None where ``a`` and ``b`` don't
    merge.  Every character of a token must be a token itself.
    """

    def __init__(self, tokens: list[str], rank: Callable[[str, str], float | None]):
        self.tokens, self.rank = tokens, rank
        self.start = len(tokens)  # stands for what is before the first token
        self.automaton = ahocorasick.Automaton()
        for number, token in enumerate(tokens):
            self.automaton.add_word(token, (number, len(token)))
        self.automaton.make_automaton()
        #: For each token, and for the start, whether it stays apart from the tokens that may follow.
        self.apart: list[dict[int, bool]] = [{} for _ in range(self.start + 1)]
        self.remembered = 0
        self.borders: dict[int, tuple[list, list, bool]] = {}

    def _borders(self, token: int) -> tuple[list, list, bool]:
        """How merging builds ``token``, seen from its first and from its last character.

        Each side lists the parts that lie there one after another, with the rank of the merge
        that takes the part up; the token itself is last, without end.  The third value is
        true if the merges came in the order of their ranks.
        """
        if token not in self.borders:
            parts, first, last, ranks = list(self.tokens[token]), [], [], []
            while ranked := self._merges(parts):
                rank, i = min(ranked)
                ranks.append(rank)
                if i == 0:
                    first.append((parts[0], rank))
                if i == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            whole = [("".join(parts), inf)] if len(parts) == 1 else []  # else merging never gives this token
            self.borders[token] = first + whole, last + whole, ranks == sorted(ranks)
        return self.borders[token]

    def _merges(self, parts: list[str]) -> list[tuple[float, int]]:
        return [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank(*pair)) is not None]

    def merge(self, text: str) -> list[str]:
        """``text`` merged pair by pair in the order of the ranks."""
        parts = list(text)
        while ranked := self._merges(parts):
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        if self.remembered >= REMEMBERED:
            for known in self.apart:
                known.clear()
            self.remembered = 0
        self.apart[left][right] = found = self._no_merge_across(left, right)
        self.remembered += 1
        return found

    def _no_merge_across(self, left: int, right: int) -> bool:
        """Whether merging both tokens' text gives these two tokens.

        Follows the two parts that meet at the border while either token is built: of equal
        ranks the merge further left comes first.
        """
        starts, _, in_order = self._borders(right)
        if not starts or starts[-1][1] < inf:
            return False
        if left == self.start:
            return True
        _, ends, also_in_order = self._borders(left)
        if not (in_order and also_in_order):
            return self.merge(self.tokens[left] + self.tokens[right]) == [self.tokens[left], self.tokens[right]]
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            across = self.rank(a, b)
            if across is not None and across < a_taken and across <= b_taken:
                return False
            if a_taken == b_taken == inf:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1

    def last_tokens(self, text: str) -> list[int]:
        """The last token's number for the prefixes of 0, 1, 2, ... characters of ``text``.

        The automaton names all tokens that end at a position.  Exactly one of them stays apart
        from the last token of the prefix before it, and that is the one merging arrives at.
        """
        last, apart, done = [self.start] * (len(text) + 1), self.apart, -1
        for end, (token, size) in self.automaton.iter(text):
            if end != done:
                before = last[end + 1 - size]
                found = apart[before].get(token)
                if self._stay_apart(before, token) if found is None else found:
                    last[end + 1], done = token, end
        return last
