"""Deep-shallow string sorting (Manzini and Ferragina, 2004) with longest common prefix (LCP) computation."""

from collections.abc import Iterator, Sequence

SHALLOW_DEPTH = 32

# Number of bytes compared per quicksort partitioning step.
_KEY_BYTES = 8


def deep_shallow_sort(
    strings: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> Iterator[tuple[int, int]]:
    """Yield ``(string index, LCP length with the previous string)`` in sorted order.

    Multikey quicksort orders most strings within ``shallow_depth`` bytes. Groups still tied at that depth likely
    share a much longer prefix, so they are sorted with a blind trie, which reads that prefix only once per string.
    """
    stack = [(list(range(len(strings))), 0)]
    previous = b""
    while stack:
        indices, depth = stack.pop()
        if len(indices) > 1 and depth < shallow_depth:
            keys = [strings[index][depth : depth + _KEY_BYTES] for index in indices]
            pivot = sorted([keys[0], keys[len(keys) // 2], keys[-1]])[1]
            lower, equal, higher = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else lower if key < pivot else higher).append(
                    index
                )
            stack += [(higher, depth), (equal, depth + _KEY_BYTES), (lower, depth)]
            continue
        for index in (
            _blind_trie_sort(strings, indices) if len(indices) > 1 else indices
        ):
            yield index, _common_prefix_length(previous, strings[index])
            previous = strings[index]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _blind_trie_sort(strings: Sequence[bytes], indices: list[int]) -> Iterator[int]:
    """Sort ``indices`` by their strings, using a trie that stores only branching depths and one byte per edge.

    An internal node is ``(depth, children)`` and a leaf is a list of indices of equal strings. Insertion descends to
    a leaf without checking the skipped bytes, then compares against that leaf once to find the actual branch point.
    """
    root = {b"": indices[:1]}
    for index in indices[1:]:
        string, path, node = strings[index], [(root, b"")], root[b""]
        while isinstance(node, tuple):
            depth, children = node
            byte = string[depth : depth + 1]
            path.append((children, byte if byte in children else next(iter(children))))
            node = children[path[-1][1]]
        leaf_string = strings[node[0]]
        if leaf_string == string:
            node.append(index)
            continue
        depth = _common_prefix_length(string, leaf_string)
        for children, byte in path:
            node = children[byte]
            if isinstance(node, list) or node[0] >= depth:
                break
        if isinstance(node, list) or node[0] > depth:
            node = children[byte] = (depth, {leaf_string[depth : depth + 1]: node})
        node[1][string[depth : depth + 1]] = [index]

    stack = [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            yield from node
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
