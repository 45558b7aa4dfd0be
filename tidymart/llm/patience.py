"""Patience diff: align two sequences of lines, anchored on lines that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence

Match = tuple[int, int]


def _longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Given matches sorted by left index, return the longest subsequence with increasing right indices."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [match[1]], [
            (match, chains[pile - 1] if pile else None)
        ]
    node = chains[-1] if chains else None
    subsequence = []
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Find the longest common subsequence of lines unique on both sides, or of first occurrences if there are none."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    common = [line for line in left_counts if line in right_counts]
    unique = [line for line in common if left_counts[line] == right_counts[line] == 1]
    left_index, right_index = (
        {line: i for i, line in reversed(list(enumerate(side)))}
        for side in (left, right)
    )
    return _longest_increasing_subsequence(
        [(left_index[line], right_index[line]) for line in unique or common]
    )


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the (left, right) index pairs of matching lines, increasing in both indices."""
    matches = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        i, i_end, j, j_end = pending_ranges.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if (
            i < i_end
            and j < j_end
            and (relative_anchors := _find_anchors(left[i:i_end], right[j:j_end]))
        ):
            anchors = [(i + a, j + b) for a, b in relative_anchors]
            matches += anchors
            gaps = zip(
                [(i - 1, j - 1), *anchors], [*anchors, (i_end, j_end)], strict=True
            )
            pending_ranges += [
                (a + 1, a_end, b + 1, b_end) for (a, b), (a_end, b_end) in gaps
            ]
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the index range in ``left`` of each run of aligned lines that is contiguous on both sides."""
    blocks, expected = [], None
    for i, j in align(left, right):
        blocks.append(range(blocks.pop().start if (i, j) == expected else i, i + 1))
        expected = i + 1, j + 1
    return blocks


def find_copied_blocks(
    target: Sequence[Hashable],
    source: Sequence[Hashable],
    is_valid_block: Callable[[Sequence[Hashable]], bool],
) -> Iterator[range]:
    """Yield the index ranges of blocks in ``target`` that are copied from ``source`` and satisfy ``is_valid_block``.

    A single alignment preserves order and matches each line at most once. To catch repeated and moved blocks, every
    occurrence of a matched block is yielded and masked, and the remaining lines are aligned again.
    """
    remaining = list(target)
    positions = defaultdict(list)
    for position, line in enumerate(target):
        positions[line].append(position)
    while True:
        blocks = [
            remaining[block.start : block.stop]
            for block in find_common_blocks(remaining, source)
        ]
        if not (blocks := list(filter(is_valid_block, blocks))):
            return
        for lines in blocks:
            for start in positions[lines[0]]:
                if (
                    remaining[start] == lines[0]
                    and remaining[start : start + len(lines)] == lines
                ):
                    remaining[start : start + len(lines)] = [object()] * len(lines)
                    yield range(start, start + len(lines))
            positions[lines[0]] = [
                start for start in positions[lines[0]] if remaining[start] == lines[0]
            ]
