"""Byte-pair encoding (BPE) of one piece of text in O(n log n), using a segment tree.

Leaf ``i`` stores the rank of the pair whose left token starts at byte ``i``, and each internal node
stores the minimum of its subtree. Rank and position are packed into one integer, with rank most
significant, so the minimum breaks ties by leftmost position. The root identifies the next merge,
which updates three leaves.
"""

from array import array
from collections.abc import Mapping, MutableSequence, Sequence
from functools import partial

_NO_RANK = 2**31
# Lists are faster, but take five times the memory of typed arrays.
_MAX_LIST_PIECE_BYTES = 2**12


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> Sequence[int]:
    """Apply BPE merges until no adjacent pair forms a token, and return the final token ranks."""
    length = len(piece)
    # The root holds the minimum of all leaves even if the leaf count is not a power of two.
    n_leaves = length + 1
    get_rank, no_pair = ranks.get, _NO_RANK * n_leaves
    long_array = int_array = list
    if length > _MAX_LIST_PIECE_BYTES:
        long_array = partial(array, "q")
        int_array = partial(array, "i")
    tree = long_array([no_pair]) * (2 * n_leaves)
    for start in range(length - 1):
        tree[n_leaves + start] = (
            get_rank(piece[start : start + 2], _NO_RANK) * n_leaves + start
        )
    for node in range((n_leaves + length) // 2 - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    # Track the current tokens in a doubly linked list of start offsets.
    next_start = int_array(range(1, length + 2))
    prev_start = int_array(range(-1, length))
    while tree[1] < no_pair:
        start = tree[1] % n_leaves
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        _update_min_tree(tree, n_leaves + right_start, no_pair)
        rank = (
            get_rank(piece[start : next_start[end]], _NO_RANK)
            if end < length
            else _NO_RANK
        )
        _update_min_tree(tree, n_leaves + start, rank * n_leaves + start)
        if start:
            prev = prev_start[start]
            _update_min_tree(
                tree,
                n_leaves + prev,
                get_rank(piece[prev:end], _NO_RANK) * n_leaves + prev,
            )

    tokens, start = int_array(), 0
    while start < length:
        tokens.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return tokens


def _update_min_tree(tree: MutableSequence[int], node: int, value: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if (sibling := tree[node ^ 1]) < value:
            value = sibling
        node //= 2
