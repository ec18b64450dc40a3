"""K-way merge of sorted runs using a loser tree (Knuth, TAOCP volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield the items of all runs in sorted order, with one comparison per item per tree level.

    Runs are read lazily: each advances only after its previous item has been yielded. Items must
    not be None.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    if not heads:
        return

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    # Node n has children 2n and 2n + 1, and run r is the leaf at len(runs) + r.
    losers = [0] * len(runs)
    winners = [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = len(runs) + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
