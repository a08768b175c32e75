"""Byte-pair encoding as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same two tokens (Berglund, Martens and van der Merwe, 2024). This defines a
nondeterministic transducer: traverse the token trie, and at a token that is compatible with the
previous one either continue, or emit it and return to the root.

A state of the deterministic transducer is the set of active trie paths, each with its pending
output tokens. Tokens common to all paths are emitted and dropped from the state, so a state is
identified by its remaining lookahead bytes. The merge rules bound the lookahead length for any
input (Berglund and van der Merwe, 2023). States are only built when the input reaches them.
"""

import math
from itertools import pairwise

MAX_TRANSITIONS = 1_000_000
STATE_BITS = 32
STATE_MASK = (1 << STATE_BITS) - 1


class MergeTable:
    """Merge rules derived from token ranks: each token's two parts, and which can be adjacent.

    The adjacent pair whose concatenation has the lowest rank merges first, the leftmost on a tie.
    Every byte must have a rank, and a token must rank after the tokens it is merged from.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        # Maps each prefix of a token reachable by merging to whether a longer token extends it.
        self.trie = {bytes([byte]): False for byte in range(256)}
        for token, rank in ranks.items():
            if len(parts := self._last_parts(token)) != 2:
                continue
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(f"the token {token!r} ranks before one of its parts")
            self.parts[rank] = (ranks[parts[0]], ranks[parts[1]])
            self.trie.setdefault(token, False)
            self.trie.update((token[:end], True) for end in range(1, len(token)))

    def _last_parts(self, token: bytes) -> list[bytes]:
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if min(pair_ranks) == math.inf:
                break
            index = pair_ranks.index(min(pair_ranks))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def may_adjoin(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a valid encoding.

        Undoes their merges in reverse order, checking that no merge across the token boundary
        would have taken priority.
        """
        ranks = self.ranks
        tokens = self.tokens
        parts = self.parts
        rank_limit = math.inf
        while ranks.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


class Transducer:
    """Encodes bytes in a single pass, with one table lookup per byte.

    The transition cache is cleared at ``max_transitions`` entries, which only affects performance.
    """

    def __init__(self, merges: MergeTable, max_transitions: int = MAX_TRANSITIONS):
        self._merges = merges
        self._max_transitions = max_transitions
        # Maps ``state << 8 | byte`` to ``output_id << STATE_BITS | next_state``.
        self._transitions: dict[int, int] = {}
        self._outputs: list[tuple[int, ...]] = []
        self._forget()

    def encode(self, data: bytes) -> list[int]:
        """Return the BPE token ids (ranks) for ``data``."""
        transitions = self._transitions
        outputs = self._outputs
        ids, state = [], 0
        for byte in data:
            transition = transitions.get(state << 8 | byte)
            if transition is None:
                transition = self._determinise(state, byte)
            state = transition & STATE_MASK
            if transition != state:
                ids += outputs[transition >> STATE_BITS]
        lookahead, last_tokens = self._states[state]
        return ids + self._unwind(last_tokens, len(lookahead))

    def longest_lookahead(self) -> int:
        """Return the maximum lookahead, in bytes, of the states built so far."""
        return max(map(len, self._state_numbers))

    def _forget(self) -> None:
        self._transitions.clear()
        self._outputs[:] = [()]
        self._output_numbers = {(): 0}
        # Each state holds its lookahead and the last token of each lookahead prefix's encoding.
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", ())]
        self._state_numbers = {b"": 0}

    def _determinise(self, state: int, byte: int) -> int:
        lookahead, last_tokens = self._states[state]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._state(lookahead, last_tokens)
        lookahead += bytes([byte])
        last_token, active_starts = self._advance(lookahead, last_tokens)
        last_tokens += (last_token,)
        boundary = self._agreed(last_tokens, active_starts)
        emitted = tuple(self._unwind(last_tokens, boundary))
        output_id = self._output_numbers.setdefault(emitted, len(self._outputs))
        if output_id == len(self._outputs):
            self._outputs.append(emitted)
        transition = output_id << STATE_BITS | self._state(
            lookahead[boundary:], last_tokens[boundary:]
        )
        self._transitions[state << 8 | byte] = transition
        return transition

    def _advance(
        self, lookahead: bytes, last_tokens: tuple[int, ...]
    ) -> tuple[int, set[int]]:
        """Return the only token that can end at the last byte, and the active paths' start offsets."""
        merges = self._merges
        last_token, active_starts = None, {len(lookahead)}
        for start in range(len(lookahead)):
            suffix = lookahead[start:]
            has_children = merges.trie.get(suffix)
            if has_children:
                active_starts.add(start)
            if has_children is None or last_token is not None:
                continue
            token = merges.ranks.get(suffix)
            is_token = token in merges.parts or len(suffix) == 1
            if is_token and (
                start == 0 or merges.may_adjoin(last_tokens[start - 1], token)
            ):
                last_token = token
        return last_token, active_starts

    def _agreed(self, last_tokens: tuple[int, ...], ends: set[int]) -> int:
        """Return the last token boundary shared by the encodings of the prefixes ending at ``ends``."""
        while len(ends) > 1:
            ends.remove(end := max(ends))
            ends.add(end - len(self._merges.tokens[last_tokens[end - 1]]))
        return ends.pop()

    def _unwind(self, last_tokens: tuple[int, ...], end: int) -> list[int]:
        ids = []
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self._merges.tokens[ids[-1]])
        return ids[::-1]

    def _state(self, lookahead: bytes, last_tokens: tuple[int, ...]) -> int:
        state_id = self._state_numbers.setdefault(lookahead, len(self._states))
        if state_id == len(self._states):
            self._states.append((lookahead, last_tokens))
        return state_id
