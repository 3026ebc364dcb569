"""Merkle trees whose parent nodes cache the SHA-256 midstate before each child.

A hex-encoded digest is 64 bytes, exactly one SHA-256 block. The midstate before a slot therefore
covers all left siblings, so replacing a child only requires resuming from that midstate and hashing
the new child and its right siblings.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256

DIGEST_BYTES = 64


class ParentNode:
    """An internal node that hashes `children`, the concatenated digests of its child nodes."""

    def __init__(self, children: bytes) -> None:
        self.children = children
        self._before = []
        state = sha256()
        for offset in range(0, len(children), DIGEST_BYTES):
            self._before.append(state.copy())
            state.update(children[offset : offset + DIGEST_BYTES])
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return this node's digest recomputed with `replacement` as the child at `slot`."""
        state = self._before[slot].copy()
        state.update(replacement + self.children[(slot + 1) * DIGEST_BYTES :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        """Return the concatenated child digests, excluding the one at `slot`."""
        return (
            self.children[: slot * DIGEST_BYTES]
            + self.children[(slot + 1) * DIGEST_BYTES :]
        )


# A node's path to the root, as (ancestor, child slot) pairs from the bottom up.
Path = Sequence[tuple[ParentNode, int]]


class Subtree:
    """A Merkle subtree over concatenated `digests`; `num_levels` must suffice to reach one root."""

    def __init__(self, digests: bytes, fan_out: int, num_levels: int) -> None:
        self._fan_out = fan_out
        self._levels = []
        chunk_bytes = fan_out * DIGEST_BYTES
        for _ in range(num_levels):
            parents = [
                ParentNode(digests[offset : offset + chunk_bytes])
                for offset in range(0, len(digests), chunk_bytes)
            ]
            self._levels.append(parents)
            digests = b"".join(parent.digest for parent in parents)
        self.top = digests

    def path(self, index: int) -> list[tuple[ParentNode, int]]:
        """Return the path from the leaf at `index` to the subtree root."""
        steps = []
        for parents in self._levels:
            index, slot = divmod(index, self._fan_out)
            steps.append((parents[index], slot))
        return steps


def fold(path: Iterable[tuple[ParentNode, int]], replacement: bytes) -> bytes:
    """Recompute the root digest of `path` with `replacement` in place of its starting node."""
    for parent, slot in path:
        replacement = parent.fold(slot, replacement)
    return replacement
