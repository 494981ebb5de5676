"""K-way merge of front-coded string runs using an LCP-aware loser tree.

Each run tracks the length of the longest common prefix (LCP) between its head and the last string
emitted. Of two heads, the one with the longer LCP sorts first, so most comparisons read no bytes.
On a tie, the comparison starts after the common prefix, and the resulting LCP is stored with the
loser (Bingmann, Eberle and Sanders, "Engineering parallel string sorting", 2017).
"""

from collections.abc import Sequence

_EXHAUSTED = -1


def merge_runs(
    shared: Sequence[int], tails: Sequence[bytes], offsets: Sequence[int]
) -> tuple[list[int], list[bytes], list[int]]:
    """Merge the sorted runs delimited by consecutive ``offsets``.

    String ``i`` is the first ``shared[i]`` bytes of its predecessor in the run (their full LCP),
    followed by ``tails[i]``. Returns, in sorted order, each string's index, the decoded string,
    and its LCP length with the previous string.
    """
    n_runs = len(offsets) - 1
    cursors = list(offsets[:-1])
    ends = offsets[1:]
    heads = [tails[pos] if pos < end else b"" for pos, end in zip(cursors, ends)]
    head_lcps = [0 if pos < end else _EXHAUSTED for pos, end in zip(cursors, ends)]
    losers: list[int | None] = [None] * n_runs

    def sift_up(candidate: int) -> int | None:
        """Return the winner from leaf to root, or store the candidate in the first empty node."""
        node = (candidate + n_runs) >> 1
        lcp = head_lcps[candidate]
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = candidate
                return None
            opponent_lcp = head_lcps[opponent]
            if opponent_lcp > lcp:
                losers[node], candidate, lcp = candidate, opponent, opponent_lcp
            elif opponent_lcp == lcp != _EXHAUSTED:
                candidate_head = heads[candidate]
                opponent_head = heads[opponent]
                pos = _common_prefix_length(candidate_head, opponent_head, lcp)
                if opponent_head[pos : pos + 1] < candidate_head[pos : pos + 1]:
                    candidate, opponent = opponent, candidate
                losers[node], head_lcps[opponent] = opponent, pos
            node >>= 1
        return candidate

    winner = None
    for run in range(n_runs):
        winner = sift_up(run)

    order, strings, lcps = [], [], []
    for _ in range(len(tails)):
        pos, string = cursors[winner], heads[winner]
        order.append(pos)
        strings.append(string)
        lcps.append(head_lcps[winner])
        cursors[winner] = pos = pos + 1
        if pos < ends[winner]:
            head_lcps[winner], heads[winner] = (
                shared[pos],
                string[: shared[pos]] + tails[pos],
            )
        else:
            head_lcps[winner] = _EXHAUSTED
        winner = sift_up(winner)
    return order, strings, lcps


def _common_prefix_length(a: bytes, b: bytes, start: int) -> int:
    """Return the LCP length of two strings that are known to match before ``start``."""
    end = min(len(a), len(b))
    if start == end or a[start] != b[start]:
        return start
    diff_bits = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - ((diff_bits.bit_length() + 7) >> 3)
