"""Task-local knapsack search that improves a greedy selection over a bounded core of offers.

Offers with the same segment, price and value form a lot, and only the number selected from each lot
matters. A flip adds or drops one offer. Binary splitting turns each lot into items of 1, 2, 4, ...
offers, so a million tied offers take only a few dozen steps. Lots with the same segment, price and
flip direction form a chain, which is best flipped in order.

The search is a dynamic program over the items. It keeps only the non-dominated states (partial
selections, compared by spend and value) that could still beat the best known solution (Pisinger
1997 and 2000). The first pass takes the lowest-regret items first and usually terminates early. If
it exceeds its state limit, a second pass takes the largest items first. A state then survives only
if the smaller items can still correct its spend, which leaves a few states per cent of the prices.
"""

from itertools import repeat
from typing import NamedTuple

import numpy as np

# State limits for the first and second passes. The second corresponds to about 1 GB of memory.
FIRST_STATES = 300_000
MAX_STATES = 3_000_000
# Net values that differ by less than this many dollars are treated as equal.
TOLERANCE = 1e-9

# Maximum number of bound updates per pass. A stale bound is still valid, but looser.
_BOUND_UPDATES = 1_000


class SearchTooLarge(Exception):
    """Raised when the search states do not fit in a task's memory."""


class Lots(NamedTuple):
    """Lots sorted by ascending `doubt`, the reduced cost (minimum loss) of flipping one offer.

    Offers in a `favoured` lot are already selected and may be dropped; others may be added.
    """

    segment: np.ndarray
    cents: np.ndarray
    net: np.ndarray
    favoured: np.ndarray
    offers: np.ndarray
    doubt: np.ndarray


class InitialSolution(NamedTuple):
    """The selection that the search starts from.

    Attributes:
        slack: Remaining budget in cents, negative if over budget.
        rate: Net value per cent, used to compute reduced costs.
        spare: Selected offers above each segment's minimum, negative if below it.
        bonus: Shadow price per offer of each segment's minimum, as assumed by the reduced costs.
    """

    slack: int
    rate: float
    spare: np.ndarray
    bonus: np.ndarray

    @property
    def ceiling(self) -> float:
        """Upper bound on the gain. Flips fall short of it by at least their total reduced cost."""
        return self.rate * self.slack + self.bonus @ self.spare


def reach(max_price, cheapest, slack, minimums):
    """Return an upper bound on the flips needed to reach an optimum. Accepts numbers or columns.

    With integer prices of at most w, any set of more than 2w flips contains added and dropped
    offers of equal total cost, which can be reverted without loss (Polak et al. 2021). The other
    terms cover offers that use up the slack and offers that segment minimums force or displace.
    """
    return (
        2 * max_price
        + (slack + (2 * minimums + 1) * max_price) / cheapest
        + 2 * minimums
        + 1
    )


def find_best_flips(
    lots: Lots, start: InitialSolution, minimums: int
) -> tuple[np.ndarray, float] | None:
    """Return the number of offers to flip in each lot and the total gain, or None if infeasible.

    `minimums` is the sum of all segments' minimums.
    """
    # Rescale by the GCD of the prices. No combination of offers can spend the remainder.
    price_gcd = max(int(np.gcd.reduce(lots.cents)), 1)
    start = start._replace(slack=start.slack // price_gcd, rate=start.rate * price_gcd)
    prices = lots.cents // price_gcd
    max_price = int(prices.max(initial=1))
    max_flips = int(
        reach(max_price, prices.min(initial=max_price), abs(start.slack), minimums)
    )
    items = _Pieces.of(
        lots._replace(cents=prices, offers=np.minimum(lots.offers, max_flips))
    )

    search = _KnapsackSearch(start, max_flips * max_price)
    if not search.run(items.likeliest_first(), min(FIRST_STATES, MAX_STATES)):
        items = items.take(items.regret < search.room)
        if not search.run(
            items.take(np.lexsort((items.regret, -items.offers))), MAX_STATES
        ):
            raise SearchTooLarge
    if search.best_gain == -np.inf:
        return None
    flip_counts = np.zeros(len(prices), int)
    node = search.best
    while node:
        (lot, offers), node = node
        flip_counts[lot] += offers
    return flip_counts, float(search.best_gain)


class _Pieces(NamedTuple):
    """0/1 knapsack items, each a batch of flips that is applied in full or not at all.

    An item's `regret` is its reduced cost (`doubt`) plus that of all earlier lots in its chain.
    """

    lot: np.ndarray
    segment: np.ndarray
    offers: np.ndarray
    spend: np.ndarray
    gain: np.ndarray
    doubt: np.ndarray
    regret: np.ndarray

    @classmethod
    def of(cls, lots: Lots) -> "_Pieces":
        """Split lots into powers of two, each used once or twice, so any count can be formed."""
        rows, chain_losses = [], {}
        for lot, (segment, cents, net, selected, remaining, unit_loss) in enumerate(
            zip(*lots, strict=True)
        ):
            chain_key = (segment, cents, selected)
            sign = -1 if selected else 1
            size = 1
            prior_loss = chain_losses.get(chain_key, 0.0)
            chain_losses[chain_key] = prior_loss + remaining * unit_loss
            while remaining:
                delta, loss = sign * size, size * unit_loss
                rows.append(
                    (
                        lot,
                        segment,
                        size,
                        delta * cents,
                        delta * net,
                        loss,
                        prior_loss + loss,
                    )
                )
                remaining -= size
                size *= 1 if remaining & size else 2
        table = np.array(rows, "i8, i8, i8, i8, f8, f8, f8")
        return cls(*(table[name] for name in table.dtype.names))

    def take(self, indices: np.ndarray) -> "_Pieces":
        return _Pieces(*(column[indices] for column in self))

    def likeliest_first(self) -> "_Pieces":
        """Sort by ascending regret, then size, alternating adds and drops among ties."""
        regret = np.rint(self.regret / TOLERANCE)
        order = np.lexsort((self.offers, regret))
        is_add = self.spend[order] > 0
        direction_rank = np.where(is_add, np.cumsum(is_add), np.cumsum(~is_add))
        return self.take(
            order[np.lexsort((direction_rank, self.offers[order], regret[order]))]
        )


class _Settling(NamedTuple):
    """LP relaxation lower bound on the reduced cost of spending slack or repaying an overspend.

    The bound is piecewise linear. Each unspent cent costs `rate`.
    """

    slacks: np.ndarray
    doubts: np.ndarray
    rate: float

    @classmethod
    def by(cls, items: _Pieces, rate: float) -> "_Settling":
        loss_per_cent = items.doubt / np.abs(items.spend)
        order = loss_per_cent.argsort()
        drops = order[items.spend[order] < 0]
        adds = order[(items.spend[order] > 0) & (loss_per_cent[order] < rate)]
        breakpoints = (
            np.concatenate(
                [np.cumsum(values[drops])[::-1], [0], np.cumsum(values[adds])]
            )
            for values in (items.spend, items.doubt)
        )
        return cls(*breakpoints, rate)

    def cost(self, slack: np.ndarray) -> np.ndarray:
        unspent = np.maximum(slack - self.slacks[-1], 0)
        return (
            np.interp(slack, self.slacks, self.doubts, left=np.inf)
            + self.rate * unspent
        )


class _States(NamedTuple):
    """Partial selections, each storing its applied items as a linked list in `chosen`.

    `secured` counts the selected offers per segment among the items processed so far.
    """

    slack: np.ndarray
    gain: np.ndarray
    doubt: np.ndarray
    secured: np.ndarray
    chosen: np.ndarray

    def take(self, indices: np.ndarray) -> "_States":
        return _States(*(column[indices] for column in self))

    def with_and_without(self, items: _Pieces, place: int) -> "_States":
        """Return all states unchanged, followed by all states with the item at `place` applied."""
        offers = items.offers[place] * (
            np.arange(self.secured.shape[1]) == items.segment[place]
        )
        unflipped, flipped = (0, offers) if items.spend[place] > 0 else (offers, 0)
        return _States(
            np.concatenate([self.slack, self.slack - items.spend[place]]),
            np.concatenate([self.gain, self.gain + items.gain[place]]),
            np.concatenate([self.doubt, self.doubt + items.doubt[place]]),
            np.concatenate([self.secured + unflipped, self.secured + flipped]),
            np.tile(self.chosen, 2),
        )

    def undominated(self, indices: np.ndarray) -> np.ndarray:
        """Filter `indices` to the spend/gain Pareto frontier for each distinct `secured` vector."""
        indices = indices[np.argsort(-self.slack[indices], kind="stable")]
        groups = [indices]
        if (self.secured != self.secured[:1]).any():
            indices = indices[np.lexsort(self.secured[indices].T)]
            is_boundary = np.diff(self.secured[indices], axis=0).any(axis=1)
            groups = np.split(indices, np.flatnonzero(is_boundary) + 1)
        frontiers = []
        for group in groups:
            improving = group[
                np.diff(np.maximum.accumulate(self.gain[group]), prepend=-np.inf) > 0
            ]
            frontiers.append(
                improving[np.diff(self.slack[improving], append=np.inf) != 0]
            )
        return np.concatenate(frontiers)


class _KnapsackSearch:
    """Knapsack search that retains the best solution across calls to `run`."""

    def __init__(self, start: InitialSolution, max_added_spend: int):
        self._start = start
        self._least_slack = start.slack - max_added_spend
        self.best_gain, self.best = -np.inf, None

    @property
    def room(self) -> float:
        """Optimality gap: a better solution must be closer than this to the upper bound."""
        return self._start.ceiling - self.best_gain - TOLERANCE

    def run(self, items: _Pieces, max_states: int) -> bool:
        """Process the items in order. Return False if the state count exceeds `max_states`."""
        start = self._start
        num_items = len(items.lot)
        drops = np.flatnonzero(items.spend < 0)
        suffix_min_regret = np.minimum.accumulate(items.regret[::-1])[::-1].copy()
        droppable = np.zeros((num_items + 1, len(start.spare)), int)
        droppable[drops, items.segment[drops]] = items.offers[drops]
        # Offers required from the items before each index, assuming no further drops.
        required = np.cumsum(droppable, axis=0) - droppable - start.spare

        zero = np.zeros(1)
        zero_counts = np.zeros_like(required[:1])
        states = _States(
            np.array([start.slack]), zero, zero, zero_counts, np.full(1, None)
        )
        for index in range(num_items + 1):
            self._note_the_best(states, required[index])
            cutoff = np.searchsorted(suffix_min_regret, self.room)
            if index >= cutoff or len(states.gain) == 0:
                return True
            if index % (num_items // _BOUND_UPDATES + 1) == 0:
                lower_bound = _Settling.by(items.take(np.s_[index + 1 :]), start.rate)

            # Cap the counts, since exceeding what a minimum can still require is no advantage.
            expanded = states.with_and_without(items, index)
            np.minimum(expanded.secured, required[cutoff].clip(0), out=expanded.secured)
            can_improve = expanded.doubt + lower_bound.cost(expanded.slack) < self.room
            frontier = expanded.undominated(
                np.flatnonzero(can_improve & (expanded.slack >= self._least_slack))
            )
            if len(frontier) > max_states:
                return False
            is_flipped = frontier >= len(states.gain)
            states = expanded.take(frontier)
            nodes = zip(
                repeat((items.lot[index], items.offers[index])),
                states.chosen[is_flipped],
            )
            states.chosen[is_flipped] = np.fromiter(nodes, object)

    def _note_the_best(self, states: _States, required: np.ndarray) -> None:
        is_feasible = (states.slack >= 0) & (states.secured >= required).all(axis=1)
        gains = np.where(is_feasible, states.gain, -np.inf)
        if gains.max(initial=-np.inf) > self.best_gain + TOLERANCE:
            self.best_gain, self.best = gains.max(), states.chosen[gains.argmax()]
